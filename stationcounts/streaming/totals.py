"""Running and final totals of the reading stream.

Each micro-batch is aggregated by itself and then added to a stored table (see
``sources.merged``), which notes the number of the batch in the same step. A batch that is run
again after a failure finds itself there and adds nothing, so no file is counted twice, and the
work of a batch depends on what arrived, not on how much is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from stationcounts.functions import time as tf
from stationcounts.functions.validity import is_valid
from stationcounts.profile import DEFAULT_PROFILE, Profile
from stationcounts.sources.merged import MergedTable
from stationcounts.sources.versions import Versions
from stationcounts.streaming.ingest import IngestLayout, await_all, reading_stream


def folders_glob(layout: IngestLayout, profile: Profile) -> str:
    """One glob over all delivery folders (``parent/{09,10}``).

    A single source keeps the checkpoint valid whichever folders exist yet; a union of one
    source per folder would change its number of sources when a folder first appears.
    """
    parents = {f.strip("/").rsplit("/", 1)[0] for f in profile.ingest_folders}
    if len(parents) != 1:
        raise ValueError("delivery folders must share one parent folder")
    leaves = ",".join(f.strip("/").rsplit("/", 1)[1] for f in profile.ingest_folders)
    return f"{layout.feed_root.rstrip('/')}/{parents.pop()}/{{{leaves}}}"


def run_batches(spark: SparkSession, layout: IngestLayout, profile: Profile, name: str,
                write, columns: list[str], **options) -> None:
    """Gives every file not yet read to ``write``, in micro-batches in the order of landing.

    Each use of a micro-batch decodes all of its columns, so it holds only the named ``columns``.
    """
    await_all([reading_stream(spark, folders_glob(layout, profile), **options)
               .select(*columns).writeStream.queryName(name).foreachBatch(write)
               .option("checkpointLocation", layout.checkpoint(name, name))
               .trigger(availableNow=True).start()])


def daily_totals(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rows, flow, samples and latest landing time of the valid readings of each station-day."""
    return readings.filter(is_valid()).groupBy(
        "station", tf.service_date("timestamp", profile).alias("service_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("total_flow").alias("flow"),
        F.sum("samples").alias("samples"),
        F.max("landed_at").alias("last_landed_at"))


def streaming_daily_totals(spark: SparkSession, layout: IngestLayout, out_path: str,
                           profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds the files not yet read to the totals table, then returns it."""
    table = MergedTable(
        spark, out_path, "station bigint, service_date date, readings bigint, flow double, "
        "samples bigint, last_landed_at timestamp_ntz",
        {"readings": "sum", "flow": "sum", "samples": "sum", "last_landed_at": "max"})

    def write(batch: DataFrame, number: int) -> None:
        if table.mark(-1) < number:
            table.add(daily_totals(batch, profile), F.col("service_date"), number)

    run_batches(spark, layout, profile, "station_day_totals", write,
                ["station", "timestamp", "total_flow", "samples", "landed_at"])
    return table.read()


class HourlyWindows:
    """Hourly flow per district, published once no more rows can count.

    A reading counts in its clock hour if it landed at most ``lateness`` after the hour's end. An
    hour is final as soon as a file lands after that. Until then its totals are kept in ``open``;
    then they move to ``final`` and never change. Later rows are only counted, in ``late``. So
    the open hours are bounded by the lateness, however long the stream runs.
    """

    def __init__(self, spark: SparkSession, root: str, lateness: dt.timedelta):
        hour = "district int, window_start timestamp_ntz"
        totals = f"{hour}, flow double, samples bigint, readings bigint"
        sums = dict.fromkeys(["flow", "samples", "readings"], "sum")
        self.spark = spark
        self.open = Versions(spark, f"{root}/open")
        self.final = MergedTable(spark, f"{root}/final", totals, sums)
        self.late = MergedTable(spark, f"{root}/late", f"{hour}, late_rows bigint",
                                {"late_rows": "sum"})
        self.deadline = F.col("window_start") + F.lit(dt.timedelta(hours=1) + lateness)

    def add(self, batch: DataFrame, number: int) -> None:
        """Counts a micro-batch and publishes the hours that it makes final."""
        state = self.open.read()
        if state.get("mark", -1) >= number:
            return
        before = state.get("clock")
        # Invalid readings move the clock too, so they form a group of their own.
        valid = F.coalesce(is_valid(), F.lit(False))
        rows = batch.select(
            valid.alias("valid"), F.when(valid, F.col("district")).alias("district"),
            F.when(valid, tf.truncate_to("timestamp", 60)).alias("window_start"),
            "total_flow", "samples", "landed_at")
        late = F.col("landed_at") > self.deadline
        if before:
            # A published hour stays as it is, even if a file is seen after its turn.
            late |= self.deadline < F.lit(before).cast("timestamp_ntz")
        counted = rows.groupBy("valid", "district", "window_start", late.alias("late")).agg(
            F.sum("total_flow").alias("flow"), F.sum("samples").alias("samples"),
            F.count("*").alias("readings"), F.max("landed_at").alias("landed_at"))
        folder = self.open.new_folder()
        counted.write.parquet(folder)
        counted = self.spark.read.schema(counted.schema).parquet(folder)
        clock = max(filter(None, [before, counted.agg(
            F.max("landed_at").cast("string")).first()[0]]), default=None)
        counted = counted.where("valid").drop("valid", "landed_at")
        day = F.to_date("window_start")
        if self.late.mark(-1) < number:
            self.late.add(counted.where("late").withColumnRenamed("readings", "late_rows"), day,
                          number)
        self._publish(counted.where("NOT late").drop("late"), clock, number)

    def finish(self) -> None:
        """Publishes the hours still open, because the feed has ended."""
        state = self.open.read()
        if state:
            self._publish(self.spark.createDataFrame([], self.final.schema), "9999-12-31",
                          state["mark"] + 1)

    def _publish(self, fresh: DataFrame, clock: str | None, number: int) -> None:
        """Adds ``fresh`` to the open hours and moves those to ``final`` that ended by ``clock``."""
        folder = self.open.new_folder()
        final = self.deadline < F.lit(clock).cast("timestamp_ntz")
        (self.final.combine(self._open_hours().union(fresh.select(*self.final.schema.names)))
         .withColumn("_final", F.coalesce(final, F.lit(False)))
         .write.partitionBy("_final").parquet(folder))
        if self.final.mark(-1) < number:
            self.final.add(self._hours(folder, final=True), F.to_date("window_start"), number)
        self.open.commit(lambda _: {"hours": folder, "clock": clock, "mark": number})

    def _open_hours(self) -> DataFrame:
        folder = self.open.read().get("hours")
        return (self._hours(folder, final=False) if folder
                else self.spark.createDataFrame([], self.final.schema))

    def _hours(self, folder: str, final: bool) -> DataFrame:
        schema = StructType([*self.final.schema, StructField("_final", BooleanType())])
        return (self.spark.read.schema(schema).parquet(folder)
                .where(F.col("_final") == final).drop("_final"))

    def read(self) -> DataFrame:
        """The published hours with the number of rows that came too late for each."""
        both = self.final.read().withColumn("late_rows", F.lit(0).cast("long")).unionByName(
            self.late.read(), allowMissingColumns=True)
        return both.groupBy("district", "window_start").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c)
              for c in ("flow", "samples", "readings", "late_rows")])


def hourly_district_flow_stream(spark: SparkSession, layout: IngestLayout, out_path: str,
                                profile: Profile = DEFAULT_PROFILE,
                                allowed_lateness_hours: int = 48,
                                finish: bool = False) -> DataFrame:
    """Counts the files not yet read, then returns the hours that are final.

    ``finish`` says that no more files will come, which makes every hour final.
    """
    hours = HourlyWindows(spark, out_path, dt.timedelta(hours=allowed_lateness_hours))
    run_batches(spark, layout, profile, "hourly_windows", hours.add,
                ["district", "station", "timestamp", "total_flow", "samples", "landed_at"])
    if finish:
        hours.finish()
    return hours.read()
