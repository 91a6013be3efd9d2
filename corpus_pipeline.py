"""Cleans and tokenizes a document corpus, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before it kept and
``folder`` holds the labels and benchmark tables. All stages but the last return the columns of
``docs``. A stage works on Parquet files, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcounts.llm.byte_bpe import encode_texts, load_codec
from stationcounts.llm.common import read_columns, stage
from stationcounts.llm.decontamination import without_leaks
from stationcounts.llm.exact_dedup import distinct_texts, new_index
from stationcounts.llm.simhash import one_of_each_group
from stationcounts.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the toxicity score rejects."""
    return without_toxic(docs, read_columns(spark, folder, "labels", "doc_id", "toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return distinct_texts(docs, new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group with close SimHash fingerprints."""
    return one_of_each_group(docs, words=3, radius=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return without_leaks(docs, read_columns(spark, folder, "benchmark", "item_id", "text"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and token ids of the documents that remain."""
    return encode_texts(docs, load_codec())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
