"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced to one row per
distinct digest before anything is shuffled, compared with the index by an anti-join that does not
shuffle the index, and appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcounts.llm.common import join_groups, read_columns, stage
from stationcounts.session import scratch_dir


class DigestIndex:
    """Digests of all texts seen so far, with the document that stays for each.

    ``table`` is a catalog name and ``path`` a shared folder; an index that exists there is
    used on. ``buckets`` should grow with the corpus: about one for every million texts.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 32):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets

    def append(self, docs: DataFrame) -> None:
        """Adds the texts of ``docs``: those not seen before with the document that stays.

        Of equal texts in one batch the largest doc_id stays; a text that an earlier batch
        brought keeps that batch's document, and only the number of new copies is added.
        """
        groups = (_hashed(docs).groupBy("text_sha256")
                  .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
                  .withColumn("first", F.lit(True)))
        if self.spark.catalog.tableExists(self.table):
            groups = stage(groups, "text-digests-batch")
            known = self.spark.table(self.table).where("first").select("text_sha256")
            groups = groups.join(known, "text_sha256", "left_anti").unionByName(
                groups.join(known, "text_sha256", "left_semi").withColumns({
                    "keep_id": F.lit(None).cast(groups.schema["keep_id"].dataType),
                    "first": F.lit(False)}))
        (groups.repartition(self.buckets, "text_sha256").write.format("parquet")
         .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256")
         .option("path", self.path).mode("append").saveAsTable(self.table))

    def decide(self, docs: DataFrame) -> DataFrame:
        """doc_id, keep_id, group_size, kept and text_sha256 for each row of added documents.

        group_size counts all rows with that text that were ever added.
        """
        groups = self.spark.table(self.table).groupBy("text_sha256").agg(
            F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        found = join_groups(_hashed(docs), groups, "text_sha256", "group_size")
        return found.select("doc_id", "keep_id", "group_size",
                            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                            "text_sha256")

    def add(self, docs: DataFrame) -> DataFrame:
        """Appends ``docs`` and decides on each of its rows.

        A null text counts as empty. Repeated rows with one doc_id are all marked kept. Adding the
        same batch again keeps the same documents, but counts its rows again. Columns other than
        doc_id and text are ignored; an empty table gives no rows.
        """
        self.append(docs)
        return self.decide(docs)


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared checkpoint folder."""
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}",
                       scratch_dir(spark, "text-digests"))


def distinct_texts(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; one for each text.

    Rows repeated with the same doc_id and text are reduced to one.
    """
    decisions = stage(index.add(docs), "exact-decisions")
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)

    def among(keys: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
        return rows.join(keys, rows["doc_id"].eqNullSafe(keys["_id"])
                         & (digest == keys["_digest"]), how)

    dropped = decisions.where(~F.col("kept")).select("doc_id", "text_sha256").distinct()
    kept = among(dropped, "left_anti", docs)
    repeated = (decisions.where("kept").groupBy("doc_id", "text_sha256").count()
                .where("count > 1"))
    if repeated.isEmpty():
        return kept
    return among(repeated, "left_anti", kept).union(
        among(repeated, "left_semi", kept).dropDuplicates(["doc_id", "text"]))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays for its text and the number of equal texts.

    The documents enter the index in two batches, larger ids first, so that the newest document
    of each text stays.
    """
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    index = new_index(spark)
    middle = docs.agg((F.min("doc_id") / 2 + F.max("doc_id") / 2).alias("id")).first()["id"]
    newer = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    index.append(docs.where(newer))
    index.append(docs.where(~newer))
    return index.decide(docs)
