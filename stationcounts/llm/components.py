"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcounts.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (its smallest reachable node) from links ``a``, ``b``.

    Each round hangs a node's larger neighbours, then its smaller ones, on its smallest
    neighbour; the rounds needed grow with the logarithm of the longest chain. Roots are not
    listed. All state is in DataFrames, checkpointed each round to the shared folder.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"),
                                                          F.col("m").alias("v"))
        larger = larger.distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").where("v <> m").select(F.col("v").alias("u"),
                                                             F.col("m").alias("v"))
        edges = smaller.union(low.select("u", "m")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
