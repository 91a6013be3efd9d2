"""Removal of lines and sentences that an earlier document already holds.

Lines and the sentences inside them are normalised to lower-case words and hashed. A line that
repeats as a whole goes, whatever its length. Sentences find a passage that stands inside another
line. Short sentences repeat by chance, so theirs is a hash of the sentence together with the one
before it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
import zstandard
from xxhash import xxh128_digest

from stationcounts.llm.common import join_groups, map_slices, read_columns

LINE = re.compile(r"[^\n]*\n|[^\n]+\Z")
SENTENCE = re.compile(r"[^\n]*?[.!?]+(?=\s)[^\S\n]*\n?|[^\n]*\n|[^\n]+\Z")
WORD = re.compile(r"\w+")
#: Words from which a sentence counts as repeated without regard to the sentence before it.
ENOUGH_WORDS = 8


def hashed_units(text: str | None) -> list[tuple[bytes, int, int]]:
    """Digest, start and end of every line with words, and of its sentences if it has several."""
    text = text or ""
    found, before = [], ""
    for line in LINE.finditer(text):
        sentences = [(words, *part.span()) for part in SENTENCE.finditer(text, *line.span())
                     if (words := WORD.findall(part[0].lower()))]
        if sentences:
            whole = " ".join(word for words, _, _ in sentences for word in words)
            found.append((xxh128_digest(whole.encode()), *line.span()))
        for words, start, end in sentences:
            own = " ".join(words)
            if len(sentences) > 1:
                key = own if len(words) >= ENOUGH_WORDS else f"{before}\n{own}"
                found.append((xxh128_digest(key.encode()), start, end))
            before = own
    return found


def repeated_units(docs: DataFrame) -> DataFrame:
    """doc_id, start and end of each unit that occurs earlier, by doc_id and then place."""
    def run(ids, texts):
        rows = [(i, *unit) for i, t in zip(ids, texts) for unit in hashed_units(t)]
        return tuple(zip(*rows)) or ([],) * 4

    units = map_slices(docs.select("doc_id", "text"), run,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary, "
                       "start long, end long")
    groups = units.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                         F.count("*").alias("units")).where("units > 1")
    return join_groups(units, groups, "digest", "units").where(
        F.col("first").isNotNull() & ~F.struct("doc_id", "start").eqNullSafe(F.col("first"))
    ).select("doc_id", "start", "end")


def remove_repeated_units(docs: DataFrame) -> DataFrame:
    """Every document with its remaining text and the removed spans of the original.

    Returns doc_id, text, removed (start and end in characters, in order) and n_removed, the
    number of characters removed. A null text counts as empty. Rows that share a doc_id lose
    the same spans; a row repeated in full counts as one document. Other columns are ignored.
    """
    spans = repeated_units(docs).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("removed"))
    spans = spans.withColumnRenamed("doc_id", "_id")
    # Texts cross the join compressed, which takes less than half the shuffle space.
    kind = docs.schema["doc_id"].dataType.simpleString()
    source = map_slices(
        docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary")),
        lambda ids, texts: (ids, [zstandard.compress(t, 6) for t in texts]),
        f"doc_id {kind}, text binary")
    marked = source.join(spans, source["doc_id"].eqNullSafe(spans["_id"]), "left").drop("_id")

    def run(ids, packs, removed):
        kept, spans, sizes = [], [], []
        for pack, found in zip(packs, removed):
            text, parts, gone, at = zstandard.decompress(pack).decode(), [], [], 0
            for span in sorted(found or [], key=lambda s: (s["start"], -s["end"])):
                if span["end"] > at:  # else a sentence of a line that goes as a whole
                    parts.append(text[at:span["start"]])
                    gone.append(span)
                    at = span["end"]
            kept.append("".join([*parts, text[at:]]))
            spans.append(gone)
            sizes.append(len(text) - len(kept[-1]))
        return ids, kept, spans, sizes

    return map_slices(marked, run,
                      f"doc_id {kind}, text string, "
                      "removed array<struct<start: long, end: long>>, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and sentences that earlier documents hold."""
    return remove_repeated_units(read_columns(spark, folder, "documents", "doc_id", "text"))
