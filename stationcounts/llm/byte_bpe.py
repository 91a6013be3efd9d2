"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are short, the parts are encoded, and neighbours are joined up
the tree. Only tokens near a joint can differ from those of the whole text. The split pattern
looks at most one character ahead, never back, and no match of it goes from a non-space
character on to a space; so a match always starts where white space follows another character.
A window around the joint grows to the next such place on either side and is encoded again;
the tokens outside it are final.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from stationcounts.llm.common import map_slices, read_columns

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters of a part that is encoded in one go.
PART = 4096
#: A space after a non-space character: always the start of a match.
SAFE = re.compile(r"(?<=\S) ")


class TreeCodec:
    """Encodes and decodes texts by the ranks of a ``.tiktoken`` file's contents.

    A codec that is sent to an executor travels as those contents and is built anew there.
    """

    def __init__(self, ranks: bytes, split: str = SPLIT, part: int = PART):
        self.source = ranks, split, part
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.part = part
        self.leaf = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=self.ranks,
                                      special_tokens={}).encode_ordinary

    def __reduce__(self):
        return TreeCodec, self.source

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.part:
            return self.leaf(text)
        half = len(text) // 2
        return self.join(text[:half], self.encode(text[:half]),
                         text[half:], self.encode(text[half:]))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The ids of ``left + right`` from the ids of both."""
        size, start = 64, None
        while not (start := SAFE.search(left[-size:])) and size < len(left):
            size *= 4
        tail = left[-size:][start.start():] if start else left
        size, stop = 64, None
        while not (stop := SAFE.search(right[:size])) and size < len(right):
            size *= 4
        head = right[:stop.start()] if stop else right
        return (self._before(left_ids, len(tail.encode())) + self.leaf(tail + head)
                + self._after(right_ids, len(head.encode())))

    def _before(self, ids: list[int], size: int) -> list[int]:
        """``ids`` without the last tokens, which hold ``size`` bytes."""
        end = len(ids)
        while size > 0:
            end -= 1
            size -= len(self.tokens[ids[end]])
        return ids[:end]

    def _after(self, ids: list[int], size: int) -> list[int]:
        """``ids`` without the first tokens, which hold ``size`` bytes."""
        start = 0
        while size > 0:
            size -= len(self.tokens[ids[start]])
            start += 1
        return ids[start:]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``: both halves decoded and concatenated."""
        if len(ids) <= self.part:
            return b"".join([self.tokens[i] for i in ids])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def load_codec(path: str | None = None) -> TreeCodec:
    """The codec of a rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return TreeCodec(file.read())


def encode_texts(docs: DataFrame, codec: TreeCodec) -> DataFrame:
    """doc_id and token_ids of every row's whole text; a null text has no tokens."""
    def run(ids, texts):
        return ids, [codec.encode(t or "") for t in texts]

    return map_slices(docs.select("doc_id", "text"), run,
                      f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                      "token_ids array<int>")


def decode_tokens(encoded: DataFrame, codec: TreeCodec) -> DataFrame:
    """doc_id, the number and digest of the tokens, and the digest of the bytes they decode to."""
    def run(ids, tokens):
        return (ids, [len(t) for t in tokens],
                [hashlib.sha256(np.asarray(t, "<u4").tobytes()).hexdigest() for t in tokens],
                [hashlib.sha256(codec.decode(t)).hexdigest() for t in tokens])

    return map_slices(encoded.select("doc_id", "token_ids"), run,
                      f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, "
                      "n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes the tokens again."""
    codec = load_codec()
    return decode_tokens(
        encode_texts(read_columns(spark, folder, "documents", "doc_id", "text"), codec), codec)
