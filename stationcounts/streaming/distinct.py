"""Streaming ingest that stores each reading once, although files repeat rows and arrive twice.

The table itself is the memory: a micro-batch is compared with the copies kept in the last days
before it, in the range of timestamps that it brings. Older files are not opened, so the cost of a
batch does not grow with the age of the table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcounts.profile import DEFAULT_PROFILE, Profile
from stationcounts.schemas import READINGS_SCHEMA, ROLLUP_COLUMNS
from stationcounts.sources.versions import Versions
from stationcounts.streaming.ingest import IngestLayout, path_exists
from stationcounts.streaming.totals import run_batches

COLUMNS = [*ROLLUP_COLUMNS, "source_file", "landed_at"]
SCHEMA = StructType([READINGS_SCHEMA[c] for c in COLUMNS])


def kept_copies(copies: Column, memory: dt.timedelta) -> Column:
    """Of copies in order of landing, those that landed over ``memory`` after the last kept one.

    ``copies`` is a sorted array of (landed_at, fresh, source_file); copies that are not fresh are
    in the table already. Returns the fresh ones to keep.
    """
    def step(state: Column, copy: Column) -> Column:
        keep = state["last"].isNull() | (copy["landed_at"] > state["last"] + F.lit(memory))
        return F.when(~copy["fresh"] | keep, F.struct(
            copy["landed_at"].alias("last"),
            F.when(copy["fresh"], F.array_append(state["kept"], copy))
            .otherwise(state["kept"]).alias("kept"))).otherwise(state)

    start = F.struct(F.lit(None).cast("timestamp_ntz").alias("last"),
                     F.filter(copies, lambda _: F.lit(False)).alias("kept"))
    return F.aggregate(copies, start, step, lambda state: state["kept"])


class DistinctReadings:
    """A table below ``root`` that is appended to and holds one copy of each reading.

    Rows with the same ten columns, timestamp and station not NULL, are copies (NULL equals NULL,
    NaN equals NaN). The first to land stays, ties by file name. A copy that lands over ``memory``
    after the last kept one is kept again. Rows without timestamp or station are all kept.
    """

    def __init__(self, spark: SparkSession, root: str, memory: dt.timedelta):
        self.spark, self.table, self.memory = spark, Versions(spark, root), memory

    def read(self, landed_from: str = "") -> DataFrame:
        """The table; without the parts that landed wholly before an ISO time, if one is given."""
        paths = [p["rows"] for p in self.table.read().get("parts", [])
                 if (p["landed"] or "") >= landed_from]
        return (self.spark.read.schema(SCHEMA).parquet(*paths) if paths
                else self.spark.createDataFrame([], SCHEMA))

    def add(self, batch: DataFrame, number: int) -> None:
        """Appends the rows of a micro-batch that are no copies of remembered ones."""
        stored = self.table.read().get("parts", [])
        if stored and stored[-1]["batch"] >= number:
            return
        # One row for each file of the batch. Its number tells the order of landing.
        files = batch.groupBy("landed_at", "source_file").agg(
            F.min("timestamp").alias("low"), F.max("timestamp").alias("high")).orderBy(
            "landed_at", "source_file").collect()
        low, high, since, landed = [
            pick((f[c] for f in files if f[c] is not None), default=None)
            for pick, c in ((min, "low"), (max, "high"), (min, "landed_at"), (max, "landed_at"))]
        rows = batch.select(*COLUMNS)
        named = F.col("timestamp").isNotNull() & F.col("station").isNotNull()
        fresh = rows.where(named).withColumn("fresh", F.lit(True))
        if since and low:
            since -= self.memory
            known = self.read(since.isoformat(" ")).where(
                named & (F.col("landed_at") >= F.lit(since).cast("timestamp_ntz"))
                & F.col("timestamp").between(*[F.lit(end).cast("timestamp_ntz")
                                               for end in (low, high)]))
            fresh = fresh.union(known.withColumn("fresh", F.lit(False)))
        numbers = self.spark.createDataFrame(
            [(n, f["landed_at"], f["source_file"]) for n, f in enumerate(files)],
            "number long, landed_at timestamp_ntz, source_file string")
        folder = self.table.new_folder()
        (self._first_copies(fresh, numbers).union(rows.where(~named).withColumn("walk", F.lit(False)))
         .write.partitionBy("walk").parquet(folder))
        written = [f"{folder}/walk=false"]
        if path_exists(self.spark, f"{folder}/walk=true"):
            written.append(self.table.new_folder())
            self._walk(fresh, self.spark.read.schema(SCHEMA).parquet(f"{folder}/walk=true")
                       ).write.parquet(written[-1])
        parts = [{"batch": number, "rows": path, "landed": landed and landed.isoformat(" ")}
                 for path in written if path_exists(self.spark, path)]
        self.table.commit(lambda now: {"parts": [*now.get("parts", []), *parts]})

    def _first_copies(self, copies: DataFrame, numbers: DataFrame) -> DataFrame:
        """The first fresh copy of each reading that the table lacks.

        Nearly all readings are settled by the first and last landing of their copies, which are
        numbers and so need no sorting. ``walk`` marks those whose copies must be walked through.
        """
        same_file = [copies[c].eqNullSafe(numbers[c]) for c in ("landed_at", "source_file")]
        fresh, known = F.col("fresh"), ~F.col("fresh")
        landed = copies["landed_at"]
        groups = copies.join(F.broadcast(numbers), same_file, "left").groupBy(*ROLLUP_COLUMNS).agg(
            F.min(F.when(fresh, F.col("number"))).alias("number"),
            F.min(F.when(fresh, landed)).alias("first"), F.max(F.when(fresh, landed)).alias("last"),
            F.min(F.when(known, landed)).alias("known_first"),
            F.max(F.when(known, landed)).alias("known_last")).where("number IS NOT NULL")
        first, last, known_first, known_last = map(
            F.col, ("first", "last", "known_first", "known_last"))
        memory = F.lit(self.memory)
        held = reduce(or_, [(first >= at) & (last <= at + memory) for at in (known_first, known_last)])
        new = (known_last.isNull() | (first > known_last + memory)) & (last <= first + memory)
        return (groups.where(~F.coalesce(held, F.lit(False)))
                .withColumn("walk", ~F.coalesce(new, F.lit(False)))
                .join(F.broadcast(numbers), "number").select(*COLUMNS, "walk"))

    def _walk(self, copies: DataFrame, readings: DataFrame) -> DataFrame:
        """The copies to keep of the given readings, whose copies landed far apart."""
        same = reduce(and_, [copies[c].eqNullSafe(readings[c]) for c in ROLLUP_COLUMNS])
        # A set holds at most one entry for each file of the batch that repeats the reading.
        landings = F.sort_array(F.collect_set(F.struct("landed_at", "fresh", "source_file")))
        return copies.join(readings, same, "left_semi").groupBy(*ROLLUP_COLUMNS).agg(
            landings.alias("copies")).select(
            *ROLLUP_COLUMNS, F.explode(kept_copies(F.col("copies"), self.memory)).alias("copy")
        ).select(*ROLLUP_COLUMNS, "copy.source_file", "copy.landed_at")


def ingest_distinct(spark: SparkSession, layout: IngestLayout, out_path: str,
                    profile: Profile = DEFAULT_PROFILE,
                    memory: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Appends the new readings of all files not yet read, then returns the table.

    All waiting files form one batch: files that landed at the same time are then taken by name.
    """
    readings = DistinctReadings(spark, out_path, memory)
    run_batches(spark, layout, profile, "distinct_readings", readings.add, COLUMNS,
                max_files_per_trigger=None)
    return readings.read()
