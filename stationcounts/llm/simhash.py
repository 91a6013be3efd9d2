"""SimHash near-duplicates: tiled exact comparison of 64-bit fingerprints.

Fingerprints within ``radius`` bits agree in full on at least one of ``radius + 1`` bands, so
only fingerprints that share a band are compared, without loss. Each such block is compared in
tiles by exclusive-or and bit counts; a large block is cut by population count, and tile pairs
whose counts differ by more than the radius are skipped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stationcounts.llm.common import join_groups, map_slices, read_columns, stage
from stationcounts.llm.components import connected_components

#: Fingerprints in one tile; a tile pair is one numpy comparison of TILE x TILE.
TILE = 1024


def simhash(text: str | None, words: int = 3) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    ones = np.zeros(64, np.int64)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    for at in range(0, n, 65536):
        part = hashes[at:at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > n)
    return int(bits.view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, digest of the text, and fingerprint of every row."""
    return map_slices(docs.select("doc_id", _digest(), "text"),
                      lambda ids, digests, texts: (ids, digests, [simhash(t, words) for t in texts]),
                      f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                      "text_digest binary, fingerprint long")


def _digest():
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("text_digest")


def _forest(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray,
            radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the tile pair connects: at most one for each fingerprint."""
    near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
    i, j = np.nonzero(near)
    nodes, at = np.unique(np.concatenate((na[i], nb[j])), return_inverse=True)
    i, j = at[:len(i)], at[len(i):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def near_links(nodes: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links a, b between ``node`` ids that join all ``fingerprint`` values within ``radius``.

    ``nodes`` has one row per distinct fingerprint. Not every close pair is listed: the links
    connect exactly the nodes that close pairs connect, directly or in steps.
    """
    width = 64 // (radius + 1)
    bands = [F.struct(F.lit(k).alias("band"),
                      F.shiftrightunsigned("fingerprint", k * width)
                      .bitwiseAND(F.lit((1 << width) - 1)).alias("bits"))
             for k in range(radius)]
    bands.append(F.struct(F.lit(radius).alias("band"),
                          F.shiftrightunsigned("fingerprint", radius * width).alias("bits")))
    rows = nodes.select("fingerprint", "node", F.bit_count("fingerprint").alias("ones"),
                        F.explode(F.array(*bands)).alias("block")).select(
        "block.*", "ones", "fingerprint", "node")
    block = ["band", "bits"]
    large = (rows.groupBy(*block, "ones").count().groupBy(*block)
             .agg(F.sum("count").alias("n"),
                  F.map_from_entries(F.collect_list(F.struct("ones", "count"))).alias("by_ones"))
             .where(F.col("n") > tile).drop("n"))
    parts = F.ceil(F.col("by_ones")[F.col("ones")] / tile)
    cut = F.col("by_ones").isNotNull()
    tiles = (rows.join(large, block, "left")
             .select(*block, F.when(cut, F.col("ones")).otherwise(-1).alias("ones"),
                     F.when(cut, F.pmod(F.xxhash64("fingerprint"), parts)).otherwise(0)
                     .alias("part"), "fingerprint", "node")
             .groupBy(*block, "ones", "part")
             .agg(F.collect_list(F.struct("fingerprint", "node")).alias("items")))
    tiles = stage(tiles.where((F.size("items") > 1) | (F.col("ones") >= 0)), "simhash-tiles")
    names = tiles.where("ones >= 0").select(*block, "ones", "part")
    left = names.toDF("band", "bits", "ones", "part")
    right = names.toDF("band", "bits", "ones2", "part2")
    pairs = left.join(right, block).where(
        (F.col("ones2") - F.col("ones")).between(0, radius)
        & ((F.col("ones2") > F.col("ones")) | (F.col("part2") > F.col("part"))))
    other = tiles.toDF("band", "bits", "ones2", "part2", "others")
    across = (pairs.join(tiles, [*block, "ones", "part"])
              .join(other, [*block, "ones2", "part2"]).select("items", "others"))
    within = tiles.select("items", F.col("items").alias("others"))

    def compare(items, others):
        found = []
        for x, y in zip(items, others):
            (a, na), (b, nb) = (
                np.array([(r["fingerprint"], r["node"]) for r in side], np.int64).T
                for side in (x, y))
            found.append(_forest(a, na, b, nb, radius))
        return [np.concatenate(column) for column in zip(*found)]

    return map_slices(within.union(across), compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    Two texts are linked if their fingerprints differ in at most ``radius`` bits; component_id
    is the smallest doc_id that links reach. Null and empty texts have fingerprint zero and are
    linked like any other. Rows without a doc_id are linked through rows that have one with the
    same fingerprint; else their component_id is null.
    """
    return _grouped(docs, words, radius).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, words: int, radius: int) -> DataFrame:
    marked = stage(fingerprints(docs, words), "simhash-fingerprints")
    same = stage(marked.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("node"), F.count("*").alias("size")), "simhash-nodes")
    roots = connected_components(near_links(same.where("node IS NOT NULL"), radius))
    groups = same.join(roots, "node", "left").select(
        F.hex("fingerprint").alias("key"), "size",
        F.coalesce("root", "node").alias("component_id"))
    return join_groups(marked.withColumn("key", F.hex("fingerprint")), groups, "key",
                       "size").select(
        "doc_id", "text_digest", F.lower(F.lpad("key", 16, "0")).alias("fingerprint"),
        "component_id")


def one_of_each_group(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near-duplicates.

    Other texts that share the id of a dropped row stay.
    """
    gone = (_grouped(docs, words, radius).where("doc_id <> component_id")
            .select(F.col("doc_id").alias("_id"), F.col("text_digest").alias("_digest")).distinct())
    return docs.join(gone, (docs["doc_id"] == gone["_id"]) & (_digest() == gone["_digest"]),
                     "left_anti")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_columns(spark, folder, "documents", "doc_id", "text"))
