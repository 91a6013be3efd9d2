"""Incremental ingest of delivered reading files with Structured Streaming.

Each delivery folder is one *flow*: a file-source stream under the declared reading schema, with
its own name, checkpoint and table folder. Every micro-batch writes its rows and a log of its
files to new folders, and one version switch adds both to the flow's table (see
``sources.versions``). A batch that is run again after a failure finds itself in the table and
adds nothing, so every file is stored exactly once. The readings table is the union of the flows.

Runs use ``trigger(availableNow=True)``: each call processes every file not yet read and
stops, which makes a restart, a rerun with no new files, or a daily schedule all the same
operation. ``compact`` rewrites the stored files while the checkpoints stay as they are.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationcounts.functions import time as tf
from stationcounts.profile import DEFAULT_PROFILE, Profile
from stationcounts.schemas import READINGS_SCHEMA
from stationcounts.sources.versions import Versions

# Files per micro-batch. ``availableNow`` still processes the whole backlog, but in batches
# of bounded size, so a catch-up after an outage does not become one huge batch.
MAX_FILES_PER_TRIGGER = 1000

#: What opening a file costs a task, as bytes read, and how many tasks large input gets.
FILE_COST = 64 << 10
TASKS_PER_CORE = 3

#: Size of the files that compaction writes, in bytes.
COMPACTED_FILE = 256 << 20


def flow_name(folder: str) -> str:
    """``.../2025/09`` is the flow ``sept_2025``; other folders keep their own name."""
    parts = folder.strip("/").split("/")
    if len(parts) > 1 and parts[-1].isdigit() and 1 <= int(parts[-1]) <= 12:
        month = "sept" if int(parts[-1]) == 9 else calendar.month_abbr[int(parts[-1])].lower()
        return f"{month}_{parts[-2]}"
    return "_".join(parts)


@dataclass(frozen=True)
class IngestLayout:
    """Where the feed lands and where the ingest keeps its table and checkpoints."""

    feed_root: str
    table_root: str
    checkpoint_root: str

    def source(self, folder: str) -> str:
        return f"{self.feed_root.rstrip('/')}/{folder.strip('/')}"

    def sink(self, folder: str) -> str:
        return f"{self.table_root.rstrip('/')}/{flow_name(folder)}"

    def checkpoint(self, folder: str, kind: str = "readings") -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{kind}/{flow_name(folder)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so local paths, ``file:`` URIs and
    cluster storage behave alike."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def even_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark``, except that it deals files to tasks by their size alone.

    By default Spark counts every file as 4 MB larger than it is. Delivered files are mostly
    smaller than that, so a task with large ones would get several times the rows of another. Also,
    each core gets a few tasks, so that none waits for long while others end.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.openCostInBytes", FILE_COST)
    session.conf.set("spark.sql.files.minPartitionNum",
                     TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return session


def reading_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER):
    """File-source stream of one delivery folder under the declared schema."""
    reader = even_session(spark).readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def spread(batch: DataFrame) -> DataFrame:
    """Deals the rows of a few large files over all cores; many files fill them anyway."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() >= cores:
        return batch
    return batch.repartition(cores, "station", "timestamp")


def _append_batch(spark: SparkSession, table: Versions):
    """foreachBatch writer: adds the rows and the file log of a micro-batch to ``table``.

    The log is made in the caller's session, because that of a stream can't adapt the number of
    tasks to the few rows of a log.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if last_batch(table.read()) >= batch_id:
            return
        rows, log = table.new_folder(), table.new_folder()
        spread(batch).write.parquet(rows)
        span = Observation()
        # A file source reads whole files inside one micro-batch, so the log is complete.
        (spark.read.schema(batch.schema).parquet(rows).groupBy("source_file")
         .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_timestamp"),
              F.max("timestamp").alias("last_timestamp"), F.max("landed_at").alias("landed_at"))
         .withColumn("batch_id", F.lit(batch_id))
         .observe(span, F.min(tf.ntz_micros("first_timestamp")).alias("from"),
                  F.max(tf.ntz_micros("last_timestamp")).alias("to"))
         .write.parquet(log))
        part = {"last": batch_id, "rows": rows, "log": log, **span.get}
        table.commit(lambda now: {"parts": [*now.get("parts", []), part]})

    return write


def last_batch(state: dict) -> int:
    """The number of the last micro-batch in a flow's table; -1 for none."""
    return max((part["last"] for part in state.get("parts", [])), default=-1)


def run_flows(spark: SparkSession, layout: IngestLayout, profile: Profile = DEFAULT_PROFILE,
              max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> None:
    """Run one named availableNow query per delivery folder and wait for all of them.

    Folders that do not exist yet are skipped until files arrive.
    """
    await_all([
        reading_stream(spark, layout.source(folder), max_files_per_trigger)
        .writeStream.queryName(flow_name(folder))
        .foreachBatch(_append_batch(spark, Versions(spark, layout.sink(folder))))
        .option("checkpointLocation", layout.checkpoint(folder))
        .trigger(availableNow=True)
        .start()
        for folder in profile.ingest_folders if path_exists(spark, layout.source(folder))])


def await_all(queries) -> None:
    """Wait for every query to finish before reporting the first failure, so that no
    query is left running when another one fails."""
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:
            errors.append(exc)
            continue
        if q.exception() is not None:
            errors.append(q.exception())
    if errors:
        raise errors[0]


def stored_parts(spark: SparkSession, layout: IngestLayout, kind: str = "rows",
                 profile: Profile = DEFAULT_PROFILE,
                 after: dict[str, int] | None = None,
                 dates: list[dt.date] | None = None) -> dict[str, list[str]]:
    """Delivery folder -> the folders that hold its ``rows`` or its ``log`` now.

    ``after`` leaves out folders whose batches are all up to the given one of their flow, and
    ``dates`` those without readings between the first and the last of any of these service dates.
    """
    found = {f: [part[kind] for part in Versions(spark, layout.sink(f)).read().get("parts", [])
                 if part["last"] > (after or {}).get(flow_name(f), -1)
                 and (dates is None or _holds_any(part, dates, profile))]
             for f in profile.ingest_folders}
    return {f: paths for f, paths in found.items() if paths}


def _holds_any(part: dict, dates: list[dt.date], profile: Profile) -> bool:
    """Whether the span of a part's timestamps meets one of the service dates."""
    if part["from"] is None:
        return False
    day = 24 * 60 * 60 * 1_000_000
    starts = [(d - dt.date(1970, 1, 1)).days * day + profile.day_start_minute * 60_000_000
              for d in dates]
    return any(part["from"] < start + day and part["to"] >= start for start in starts)


def read_ingested(spark: SparkSession, layout: IngestLayout, profile: Profile = DEFAULT_PROFILE,
                  after: dict[str, int] | None = None,
                  dates: list[dt.date] | None = None) -> DataFrame:
    """The readings table: every committed part of every flow, in one scan.

    ``after`` leaves out parts whose batches are all up to the given one of their flow, and
    ``dates`` those that hold no reading of these service dates.
    """
    parts = stored_parts(spark, layout, "rows", profile, after, dates).values()
    # Parts may share a folder.
    paths = sorted({p for part in parts for p in part})
    if not paths:
        return spark.createDataFrame([], READINGS_SCHEMA)
    return spark.read.schema(READINGS_SCHEMA).parquet(*paths)


FILE_LOG_SCHEMA = ("source_file string, rows bigint, first_timestamp timestamp_ntz, "
                   "last_timestamp timestamp_ntz, landed_at timestamp_ntz, batch_id int")


def read_file_log(spark: SparkSession, layout: IngestLayout, profile: Profile = DEFAULT_PROFILE,
                  after: dict[str, int] | None = None) -> DataFrame:
    """Per-file log of the ingest: one row per file read, with its folder and flow.

    ``after`` names the last batch of each flow that the caller has seen; only later ones are
    returned.
    """
    columns = "source_file, '{}' AS folder, rows, first_timestamp, last_timestamp, landed_at"
    logs = []
    for folder, paths in stored_parts(spark, layout, "log", profile, after).items():
        flow = flow_name(folder)
        log = spark.read.schema(FILE_LOG_SCHEMA).parquet(*paths)
        if after is not None:
            log = log.where(F.col("batch_id") > after.get(flow, -1))
        label = "/".join(folder.strip("/").split("/")[-2:])
        logs.append(log.selectExpr(*columns.format(label).split(", "), f"'{flow}' AS flow"))
    if not logs:
        return spark.createDataFrame([], FILE_LOG_SCHEMA).selectExpr(
            *columns.format("").split(", "), "'' AS flow")
    return reduce(DataFrame.union, logs)


def compact(spark: SparkSession, layout: IngestLayout, profile: Profile = DEFAULT_PROFILE,
            file_bytes: int = COMPACTED_FILE) -> None:
    """Rewrites each flow's files into fewer ones of about ``file_bytes``; no row changes.

    Runs beside readers and ingestion: batches that are added meanwhile stay in the table, and
    the checkpoints are not touched, so no delivered file is read again. A flow that is one part
    already is left alone. All flows are rewritten at the same time, because the few files of one
    would leave most cores idle.
    """
    def rewrite(folder: str) -> None:
        table = Versions(spark, layout.sink(folder))
        parts = table.read().get("parts", [])
        if len(parts) < 2:
            return
        ends = [p[end] for p in parts for end in ("from", "to") if p[end] is not None]
        merged = {"last": parts[-1]["last"], "from": min(ends, default=None),
                  "to": max(ends, default=None)}
        for kind, schema in (("rows", READINGS_SCHEMA), ("log", FILE_LOG_SCHEMA)):
            paths = [part[kind] for part in parts]
            files = max(1, math.ceil(sum(folder_bytes(spark, p) for p in paths) / file_bytes))
            merged[kind] = table.new_folder()
            spark.read.schema(schema).parquet(*paths).coalesce(files).write.parquet(merged[kind])

        def swap(now: dict) -> dict:
            if now["parts"][:len(parts)] != parts:
                raise RuntimeError(f"another compaction of {table.root} was faster")
            return {"parts": [merged, *now["parts"][len(parts):]]}

        table.commit(swap)

    with ThreadPoolExecutor(len(profile.ingest_folders)) as pool:
        list(pool.map(rewrite, profile.ingest_folders))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength()


def ingest(spark: SparkSession, layout: IngestLayout,
           profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Append every new file of the delivery folders, then return the readings table."""
    run_flows(spark, layout, profile)
    return read_ingested(spark, layout, profile)
