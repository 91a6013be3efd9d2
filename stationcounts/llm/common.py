"""Shared pieces: reading columns, mapping text slices, staging tables, skew-proof joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcounts.session import scratch_dir

#: Groups that are joined by broadcast. Every group beyond the largest 1,000 holds less than a
#: thousandth of the rows, so the rest can be shuffled by key without a hot partition.
HOT_GROUPS = 1000


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def map_slices(df: DataFrame, fn: Callable[..., Sequence], ddl: str,
               rows: int = 256) -> DataFrame:
    """Applies ``fn`` to slices of at most ``rows`` rows, so Python holds few texts at a time.

    ``fn`` takes one list per column of ``df`` and returns one sequence per column of ``ddl``;
    the number of rows may differ.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                out = fn(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(out, schema)],
                    schema=schema)

    return df.mapInArrow(run, ddl)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back.

    Later steps then start from files that every executor can read, whichever executors have
    been lost since.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left-joins each row to its group; ``groups`` has one row per ``key``, a string or binary.

    The largest groups are broadcast: at most HOT_GROUPS rows, whatever the data. Their rows
    get keys of their own for the shuffled join with all other groups, which spreads them.
    """
    values = [c for c in groups.columns if c != key]
    hot = groups.orderBy(F.desc(size), key).limit(HOT_GROUPS).select(
        F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot"))
    cold = groups.select(F.col(key).alias("_cold_key"), F.struct(*values).alias("_cold"))
    # A hash of the row, unlike a random number, sends it to the same task if one is repeated.
    spread = F.when(F.col("_hot").isNull(), F.col(key)).otherwise(
        F.concat(F.lit("spread "), F.xxhash64(*rows.columns).cast("string"))
        .cast(rows.schema[key].dataType))
    found = F.coalesce("_hot", "_cold")
    return (rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
            .withColumn("_spread_key", spread)
            .join(cold, F.col("_spread_key") == F.col("_cold_key"), "left")
            .select(*rows.columns, *(found[v].alias(v) for v in values)))


def keep_texts(docs: DataFrame, keep: Callable[[list], Sequence[bool]],
               rows: int = 256) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text ``keep`` accepts.

    ``keep`` takes a list of texts. Each row is judged by its own text, so rows that share an id,
    or have none, don't fall with each other.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield part.filter(pa.array(keep(part.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
