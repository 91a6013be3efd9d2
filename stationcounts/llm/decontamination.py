"""Benchmark decontamination: which documents contain the text of a test item.

An item counts as contained when a document holds at least 80 % of its distinct five-word
shingles. A MinHash sketch finds candidates: of an item's shingle hashes, the smallest are kept,
one more than may be missing, so a document that contains the item holds at least one of them.
Sketch sizes thus follow the items' sizes, from one hash for short items upward, and no
contained item is lost however long the document. Candidates are verified on the shingles.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stationcounts.llm.common import keep_texts, map_slices, read_columns

WORD = re.compile(r"\w+")
#: Bytes of benchmark text that are sent to the executors at once.
BLOCK_BYTES = 16 << 20


def shingles(text: str | None, words: int = 5) -> set[str]:
    """Distinct shingles of lower-case words; the whole sequence if it has fewer words."""
    return _shingles(WORD.findall((text or "").lower()), words)


def _shingles(tokens: list[str], words: int) -> set[str]:
    if len(tokens) <= words:
        return {" ".join(tokens)} if tokens else set()
    return set(map(" ".join, zip(*(tokens[i:] for i in range(words)))))


class ItemBlock:
    """A part of the benchmark: sketches by size, and the shingles for verification."""

    def __init__(self, items: list[tuple], containment: float, words: int):
        self.items, self.lengths = {}, set()  # lengths in words of the items' shingles
        self.sketch: dict[str, list] = defaultdict(list)
        by_size = defaultdict(list)
        for item, text in items:
            if found := shingles(text, words):
                by_size[len(found)].append((item, found))
        for size, members in by_size.items():
            needed = math.ceil(round(containment * size, 9))
            for item, found in members:
                key = len(self.items)
                self.items[key] = item, found, needed
                self.lengths.add(min(words, next(iter(found)).count(" ") + 1))
                ranked = sorted(found, key=lambda s: (xxh64_intdigest(s.encode()), s))
                for s in ranked[:size - needed + 1]:
                    self.sketch[s].append(key)

    def contained(self, text: str | None) -> list[tuple]:
        """Item id and containment of every item that ``text`` holds."""
        tokens = WORD.findall((text or "").lower())
        own = set().union(*(_shingles(tokens, n) for n in self.lengths))
        candidates = {k for s in own & self.sketch.keys() for k in self.sketch[s]}
        out = []
        for key in sorted(candidates):
            item, found, needed = self.items[key]
            if (shared := len(found & own)) >= needed:
                out.append((item, shared / len(found)))
        return out


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple]]:
    """The benchmark's rows in lists of about ``size`` bytes of text."""
    block, held = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        block.append((item, text))
        held += len(text or "")
        if held >= size:
            yield block
            block, held = [], 0
    yield block


def contained_items(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8,
                    words: int = 5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, item_id and containment for every item that a document contains.

    The benchmark is the query set: it is compared with all documents in blocks of bounded
    size, one pass over the documents for each. An item of fewer than ``words`` words is one
    shingle, which a document contains if these words follow each other in it. Null and empty
    texts contain nothing and are contained in nothing.
    Repeated rows give repeated results.
    """
    source = docs.select("doc_id", "text")
    kinds = [table.schema[c].dataType.simpleString()
             for table, c in ((docs, "doc_id"), (benchmark, "item_id"))]

    def search(block: ItemBlock) -> DataFrame:
        def run(ids, texts):
            rows = [(i, *hit) for i, t in zip(ids, texts) for hit in block.contained(t)]
            return tuple(zip(*rows)) or ([], [], [])

        return map_slices(source, run,
                          f"doc_id {kinds[0]}, item_id {kinds[1]}, containment double")

    found = None
    for items in _blocks(benchmark, block_bytes):
        part = search(ItemBlock(items, containment, words))
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return contained_items(read_columns(spark, folder, "documents", "doc_id", "text"),
                           read_columns(spark, folder, "benchmark", "item_id", "text"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8,
                  words: int = 5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item.

    Items of fewer than ``words`` words also occur by chance, so they drop no document.
    """
    for items in _blocks(benchmark, block_bytes):
        block = ItemBlock([(i, t) for i, t in items if len(WORD.findall(t or "")) >= words],
                          containment, words)
        docs = keep_texts(docs, lambda texts, block=block: [not block.contained(t) for t in texts])
    return docs
