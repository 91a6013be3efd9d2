"""Secret scan: patterns, and the guess cost of values in a credential context.

The guess cost of a value is the least work that cuts it into common words, dates, repeats,
keyboard walks and spans tried by brute force. It tells a real password from a placeholder. The
common words are those of the corpus itself, besides a few that are typical of placeholders.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xxhash import xxh64_intdigest

from stationcounts.llm.common import map_slices, read_columns, stage

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A value after a credential's name or after the user in a URL, which may be empty. Blanks and
#: users of any length are matched without backtracking, so long runs of them stay cheap.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api_?key|credentials?)["']?\s*+"""
    r"""(?:[:=]|=>|:=)\s*+["']?([^\s"'<>,;]{6,})|://[^\s/:@]*+:([^\s/@]{6,}+)@""",
    re.IGNORECASE | re.ASCII)
HINTS = ("passw", "passp", "passc", "pwd", "secret", "token", "apikey", "api_key", "credential")
KINDS = ("assign", "access", "hex", "password")

#: Words common in passwords and placeholders, most common first.
COMMON = (
    "password admin user test example welcome login letmein secret token changeme default guest "
    "root master monkey dragon qwerty hello love sunshine princess football baseball iloveyou "
    "shadow superman batman michael jordan summer winter spring autumn monday friday january "
    "june july august october november december your here value none null true false string "
    "enter insert replace change this that the and with pass word key api my new old temp demo "
    "sample dummy fake redacted removed hidden required missing invalid unknown empty").split()
#: Corpus words that count as common; the rarest of them costs 15 bits.
DICTIONARY_WORDS = 2 ** 15
#: Different texts that a word must stand in, at least, to count as common.
LEAST_TEXTS = 20
#: Shorter words turn up in random strings by chance.
WORD = re.compile(r"[^\W\d_]{3,}")
KEYBOARD = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?[01]?\d(?:[-./]?[0-3]?\d)?)?|"
                  r"[0-3]?\d[-./]?[01]?\d[-./]?(?:19|20)\d\d", re.ASCII)
#: Bits for a date of the last century, and the bits from which a value counts as a secret.
DATE_BITS, STRONG_BITS = log2(365 * 100), 27.0


def _walks() -> set[str]:
    """Pairs of neighbouring characters on the rows above, in either direction."""
    return {pair for row in KEYBOARD for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}


def word_ranks(words: Iterable[str]) -> dict[str, int]:
    """Rank of each word, COMMON and ``words`` side by side; 0 for other beginnings of words."""
    ranks = {word: rank for rank, word in enumerate(COMMON, 2)}
    for rank, word in enumerate(words, 2):
        ranks[word] = min(rank, ranks.get(word, rank))
    for word in list(ranks):
        for end in range(1, len(word)):
            ranks.setdefault(word[:end], 0)
    return ranks


WALKS = _walks()
RANKS = word_ranks([])


def guess_bits(value: str, ranks: dict[str, int] = RANKS) -> float:
    """Binary logarithm of the guesses that the cheapest segmentation of ``value`` needs.

    ``ranks`` comes from word_ranks.
    """
    low, n = value.lower(), len(value)
    best = [0.0] + [float("inf")] * n

    def offer(start: int, end: int, bits: float) -> None:
        best[end] = min(best[end], best[start] + bits)

    repeat = walk = 0  # ends of the runs that hold the current position
    for i in range(n):
        char = value[i]
        offer(i, i + 1, log2(10) if char.isdigit() else log2(26) if char.islower() else log2(60))
        for end in range(i + 1, n + 1):
            rank = ranks.get(low[i:end])
            if rank is None:  # no word begins like this
                break
            if rank:
                offer(i, end, log2(rank) + (value[i:end] != low[i:end]))
        if (date := DATE.match(value, i)) and date.end() - i >= 4:
            offer(i, date.end(), DATE_BITS)
        if i >= repeat:
            repeat = i + 1
            while repeat < n and value[repeat] == char:
                repeat += 1
            if repeat - i >= 3:
                offer(i, repeat, log2(60 * (repeat - i)))
        if i >= walk - 1:
            walk = i + 1
            while walk < n and low[walk - 1:walk + 1] in WALKS:
                walk += 1
            if walk - i >= 3:
                offer(i, walk, log2(60) + log2(walk - i) + 1)
    return best[n]


def has_context(text: str) -> bool:
    """Whether ASSIGN or CONTEXT can match at all."""
    low = text.lower()
    return "://" in text or any(hint in low for hint in HINTS)


def find_secrets(text: str | None, ranks: dict[str, int] = RANKS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then kind.

    The kinds of one place may overlap. An assignment counts with a value of six characters or
    more; ``password`` marks the value alone and needs a guess cost of STRONG_BITS.
    """
    text = text or ""
    spans = [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if has_context(text):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        for m in CONTEXT.finditer(text):
            if guess_bits(m[m.lastindex], ranks) >= STRONG_BITS:
                spans.append(("password", *m.span(m.lastindex)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The ``size`` words that most texts hold, most common first.

    A leaked password must not become a word. So values in a credential context do not count, and
    a word must stand in LEAST_TEXTS different texts. These are told apart by one of 64 marks
    that each text gets by its hash; copies of a text get the same one.
    """
    def run(texts):
        counts, marks = Counter(), defaultdict(int)
        for text in filter(None, texts):
            mark = 1 << xxh64_intdigest(text.encode()) % 64
            if has_context(text):
                text = CONTEXT.sub(" ", text)
            words = set(WORD.findall(text.lower()))
            counts.update(words)
            for word in words:
                marks[word] |= mark
        signed = [marks[w] - (marks[w] >> 63 << 64) for w in counts]
        return list(counts), list(counts.values()), signed

    words = map_slices(docs.select("text"), run, "word string, texts long, marks long")
    words = stage(words.groupBy("word").agg(
        F.sum("texts").alias("texts"), F.bit_count(F.bit_or("marks")).alias("different"))
        .where(F.col("different") >= LEAST_TEXTS).select("word", "texts"), "common-words")
    # Only words with about as many texts as the last one wanted are sorted and collected.
    digits, found, least = F.length(F.bin("texts")), 0, 0
    for least, count in sorted(words.groupBy(digits).count().collect(), reverse=True):
        found += count
        if found >= size:
            break
    top = words.where(digits >= least).orderBy(F.desc("texts"), "word").limit(size)
    return [row.word for row in top.collect()]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Numbers and places of the secrets in every row's whole text.

    Null and empty texts have none; repeated rows give repeated results.

    Passwords are told from ordinary words by the common words of all texts in ``docs``.
    """
    ranks = word_ranks(common_words(docs))

    def joined(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def run(ids, texts):
        rows = []
        for doc, text in zip(ids, texts):
            spans = find_secrets(text, ranks)
            base = [s for s in spans if s[0] != "password"]
            counts = [sum(s[0] == kind for s in spans) for kind in KINDS]
            rows.append((doc, *counts[:3], hashlib.sha256(joined(base).encode()).hexdigest(),
                         joined(spans), counts[3]))
        return tuple(zip(*rows))

    return map_slices(docs.select("doc_id", "text"), run,
                      f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, "
                      "n_access long, n_hex long, base_sha256 string, spans string, "
                      "n_password long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_columns(spark, folder, "documents", "doc_id", "text"))
