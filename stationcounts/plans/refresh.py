"""The published pipeline: ingest new files, rebuild the holiday table, station-days and the
summary, and store each as a named table under a caller-given warehouse folder.

``readings`` grows by append (streaming ingest); the three derived tables are recomputed in
full and replaced, so a refresh with no new files leaves every table with the same rows. Every
table switches to its new version in one step, once that is written.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcounts.functions import time as tf
from stationcounts.operators.calendar import eligible_readings
from stationcounts.operators.cleaning import valid_readings
from stationcounts.operators.metadata import history_with_snapshots, upsert_history
from stationcounts.operators.rollup import (
    completeness_rules,
    days_from_timestamps,
    per_timestamp,
    rule_passes,
)
from stationcounts.operators.summary import station_summary
from stationcounts.plans import pipeline
from stationcounts.profile import DEFAULT_PROFILE, STATION_KEY, Profile
from stationcounts.schemas import READINGS_SCHEMA
from stationcounts.sources.holidays import (
    declared_not_null,
    holiday_table,
    window_holiday_dates,
)
from stationcounts.sources.merged import MergedTable
from stationcounts.sources.tables import (
    check_name,
    materialize,
    parquet_relation,
    read_table,
    register_view,
    table_comment,
    table_properties,
)
from stationcounts.sources.versions import Versions
from stationcounts.streaming.ingest import (
    IngestLayout,
    even_session,
    flow_name,
    last_batch,
    read_file_log,
    read_ingested,
    run_flows,
    stored_parts,
)

READINGS_COMMENT = "Five-minute detector readings, appended once per delivered file"
HOLIDAYS_COMMENT = "Dates excluded from weekday analysis, typed from the calendar"
STATION_DAYS_COMMENT = ("Complete non-holiday weekday counts by station and 03:00-to-03:00 "
                        "service date")
STATION_HISTORY_COMMENT = "Versions of each station's attributes with the dates they hold for"
SUMMARY_COMMENT = "Typical non-holiday weekday count per station: sample-weighted average"

PUBLISHED = ("readings", "holidays", "station_days", "station_summary")


TOTALS_SCHEMA = ", ".join([
    *(f"{c} {READINGS_SCHEMA[c].dataType.simpleString()}" for c in (*STATION_KEY, "timestamp")),
    "flow double, samples bigint, pct_sum double, pct_n bigint, pct_min double"])
TOTALS_COLUMNS = (*STATION_KEY, "timestamp", "flow", "samples", "pct_sum", "pct_n", "pct_min")


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the published tables and the ingest checkpoints."""

    root: str
    prefix: str = ""  # catalog name prefix, e.g. "traffic_" (empty: plain names)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def name(self, table: str) -> str:
        return f"{self.prefix}{table}"

    def layout(self, feed_root: str) -> IngestLayout:
        return IngestLayout(feed_root, self.path("readings"), self.path("_checkpoints"))


def register_readings_view(spark: SparkSession, wh: Warehouse, layout: IngestLayout,
                           profile: Profile) -> None:
    """A catalog view over the current folders of every flow."""
    flows = stored_parts(spark, layout, profile=profile).values()
    if flows:
        register_view(spark, wh.name("readings"), " UNION ALL ".join(
            f"SELECT * FROM {parquet_relation(paths)}" for paths in flows), READINGS_COMMENT)


def refresh_all(spark: SparkSession, feed_root: str, calendar: DataFrame, warehouse: str,
                profile: Profile = DEFAULT_PROFILE, prefix: str = "") -> DataFrame:
    """Run the whole pipeline in dependency order and return the stored summary."""
    wh = Warehouse(warehouse, prefix)
    for table in PUBLISHED:
        check_name(spark, wh.name(table))
    holidays = declared_not_null(materialize(
        spark, holiday_table(calendar), wh.path("holidays"), wh.name("holidays"),
        HOLIDAYS_COMMENT))
    days = refresh_station_days(spark, feed_root, holidays, warehouse, profile, prefix,
                                incremental=False)
    register_readings_view(spark, wh, wh.layout(feed_root), profile)
    return materialize(spark, station_summary(days, profile), wh.path("station_summary"),
                       wh.name("station_summary"), SUMMARY_COMMENT, {"quality": "gold"})


def refresh_station_days(spark: SparkSession, feed_root: str, calendar: DataFrame,
                         warehouse: str, profile: Profile = DEFAULT_PROFILE,
                         prefix: str = "", incremental: bool = True,
                         keep_totals: bool = False) -> DataFrame:
    """Append newly arrived files, bring station-days up to date, and return them.

    A new file can only change service dates between its first and its last reading, and
    the ingest's file log holds those two timestamps per file. So after the first run only the
    service dates touched by files that the previous refresh did not see are recomputed, from
    every reading of those dates (a pushed-down timestamp range), and dates whose holiday status
    changed. The result equals a full recompute, which a changed profile brings about by itself.

    Station-days are stored by service date. A refresh writes the dates that it recomputed, and
    then one version switch replaces them, together with the list of ingested batches that they
    rest on. If a refresh breaks off, the old station-days stay readable and the next refresh
    does its work. Each version also keeps the figures that ``refresh_log`` returns.

    With ``keep_totals``, in this or any earlier call, the totals of each station and timestamp
    are stored too. A refresh then reads new files only and adds them to those totals, so
    ``purge_readings`` may drop the readings behind them.
    """
    wh = Warehouse(warehouse, prefix)
    layout = wh.layout(feed_root)
    check_name(spark, wh.name("station_days"))
    with ThreadPoolExecutor(1) as pool:
        # At most one row for each day of the analysis window, read while the files are ingested.
        holidays = pool.submit(window_holiday_dates(calendar, profile).collect)
        run_flows(spark, layout, profile)
    closed = {str(r["holiday_date"]) for r in holidays.result()}
    totals_kept = keep_totals or totals_table(spark, wh).mark() is not None
    if totals_kept:
        add_to_totals(spark, wh, layout, profile)
    table = Versions(spark, wh.path("station_days"))
    before = table.read()
    batches = ingested_batches(spark, layout, profile)
    arrived = arrivals(read_file_log(spark, layout, profile, after=before.get("batches", {})),
                       profile)
    if incremental and before.get("profile") == repr(profile):
        days, counts = dict(before["days"]), dict(before["counts"])
        touched = sorted({*(d for flow in arrived for d in flow["dates"]),
                          *map(dt.date.fromisoformat, closed ^ set(before["holidays"]))})
    else:
        days, counts = {}, {}
        span = (profile.last_date - profile.first_date).days + 1
        touched = [profile.first_date + dt.timedelta(days=n) for n in range(span)]
    for date in map(str, touched):
        days.pop(date, None)
        counts.pop(date, None)
    schema = before.get("schema")
    # Which of these dates count is known here, so the readings of the others are not even read.
    touched = [d for d in touched if d.isoweekday() in profile.weekdays and str(d) not in closed]
    if touched or not schema:
        wanted = service_days_filter(touched, profile)
        if totals_kept:
            fresh = days_from_timestamps(eligible_readings(
                timestamp_totals(spark, wh, touched).where(wanted), None, profile,
                columns=TOTALS_COLUMNS), profile)
        else:
            readings = read_ingested(even_session(spark), layout, profile, dates=touched)
            fresh = pipeline.candidates(readings.filter(wanted), None, profile, all_folders=True)
        schema = fresh.schema.json()
        stored, found = _store_days(spark, fresh, table.new_folder(), profile)
        days |= stored
        counts |= found
    totals = {k: sum(c[k] for c in counts.values()) for k in _count_names(profile)}
    table.commit(lambda _: {
        "days": days, "schema": schema, "counts": counts, "batches": batches, "holidays": sorted(closed),
        "profile": repr(profile), "refresh": {
            "refresh_date": max((r["landed"] for r in arrived), default=None),
            "appended": {r["flow"]: r["rows"] for r in arrived}, "totals": totals}})
    out = read_station_days(spark, warehouse, profile, prefix)
    source = (f"SELECT * FROM {parquet_relation(sorted(days.values()), table.root)}" if days else
              "SELECT " + ", ".join(f"CAST(NULL AS {t}) AS {c}" for c, t in out.dtypes)
              + " WHERE false")
    register_view(spark, wh.name("station_days"), source, STATION_DAYS_COMMENT, {
        "quality": "silver", "expectation.candidate_rows": str(totals["candidate_days"]),
        **{f"expectation.{rule}.failed": str(totals[rule])
           for rule, _ in completeness_rules(profile)}})
    return out


def totals_table(spark: SparkSession, wh: Warehouse) -> MergedTable:
    """Totals of all valid readings by station key and timestamp, stored by calendar date."""
    return MergedTable(spark, wh.path("timestamp_totals"), TOTALS_SCHEMA, {
        "flow": "sum", "samples": "sum", "pct_sum": "sum", "pct_n": "sum", "pct_min": "min"})


def add_to_totals(spark: SparkSession, wh: Warehouse, layout: IngestLayout,
                  profile: Profile) -> None:
    """Adds the ingested readings that the totals don't hold yet."""
    table = totals_table(spark, wh)
    seen = table.mark({})
    batches = ingested_batches(spark, layout, profile)
    if table.mark() is not None and batches == seen:
        return
    # Compaction may have put old and new files into one part, so files are matched by name.
    new_files = read_file_log(spark, layout, profile, after=seen).select(
        F.col("source_file").alias("_file"))
    readings = read_ingested(spark, layout, profile, after=seen)
    readings = readings.join(F.broadcast(new_files), readings["source_file"].eqNullSafe(new_files["_file"]),
                             "left_semi")
    table.add(per_timestamp(valid_readings(readings)), F.to_date("timestamp"), batches)


def timestamp_totals(spark: SparkSession, wh: Warehouse, dates: list[dt.date]) -> DataFrame:
    """The stored totals of service dates: a service day ends on the next calendar date."""
    return totals_table(spark, wh).read(
        {str(d + dt.timedelta(days=n)) for d in dates for n in (0, 1)})


def ingested_batches(spark: SparkSession, layout: IngestLayout, profile: Profile) -> dict[str, int]:
    """Flow -> number of the last micro-batch in its table."""
    return {flow_name(f): last_batch(Versions(spark, layout.sink(f)).read())
            for f in profile.ingest_folders}


def purge_readings(spark: SparkSession, warehouse: str, profile: Profile = DEFAULT_PROFILE,
                   prefix: str = "") -> list[str]:
    """Drops all stored readings that the kept totals hold; station-days stay right.

    Returns the folders that the readings table no longer uses. Their owner may delete them, and
    the delivered files too. The log of files stays.
    """
    wh = Warehouse(warehouse, prefix)
    held = totals_table(spark, wh).mark({})
    freed = []
    for folder in profile.ingest_folders:
        table = Versions(spark, wh.layout("").sink(folder))
        last = held.get(flow_name(folder), -1)
        # A part that also holds later batches stays.
        old = [p for p in table.read().get("parts", []) if p["last"] <= last]
        if not old:
            continue
        empty = table.new_folder()
        spark.createDataFrame([], READINGS_SCHEMA).write.parquet(empty)
        table.commit(lambda now, old=old, empty=empty: {"parts": [
            {**p, "rows": empty} if p in old else p for p in now["parts"]]})
        freed += [p["rows"] for p in old]
    return sorted(set(freed))


def _count_names(profile: Profile) -> list[str]:
    return ["candidate_days", *(rule for rule, _ in completeness_rules(profile)), "dropped_days"]


def _store_days(spark: SparkSession, candidates: DataFrame, folder: str,
                profile: Profile) -> tuple[dict[str, str], dict[str, dict[str, int]]]:
    """Writes candidate station-days by service date, the complete ones apart.

    Returns for each date the folder of its complete days, if it has any, and its counts of
    candidates, of failures of each drop rule, and of dropped days. A date's rows are at most
    one for each station key.
    """
    rules = {rule: rule_passes(sql) for rule, sql in completeness_rules(profile)}
    complete = reduce(and_, rules.values())
    (candidates.withColumns({"_complete": complete, "_day": F.col("service_date")})
     .hint("rebalance", "_complete", "_day").write.partitionBy("_complete", "_day")
     .parquet(folder))
    rows = spark.read.schema(candidates.schema).parquet(folder).groupBy("service_date").agg(
        F.count("*").alias("candidate_days"),
        *[F.count_if(~passes).alias(rule) for rule, passes in rules.items()],
        F.count_if(~complete).alias("dropped_days")).collect()
    counts = {str(r["service_date"]): {k: r[k] for k in _count_names(profile)} for r in rows}
    return ({d: f"{folder}/_complete=true/_day={d}" for d, c in counts.items()
             if c["candidate_days"] > c["dropped_days"]}, counts)


def read_station_days(spark: SparkSession, warehouse: str, profile: Profile = DEFAULT_PROFILE,
                      prefix: str = "") -> DataFrame:
    """The stored station-days of the last refresh that ended; empty before the first."""
    state = Versions(spark, Warehouse(warehouse, prefix).path("station_days")).read()
    if not state:
        return pipeline.candidates(spark.createDataFrame([], READINGS_SCHEMA), None, profile,
                                   all_folders=True)
    schema = StructType.fromJson(json.loads(state["schema"]))
    if not state["days"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(state["days"].values()))


def refresh_log(spark: SparkSession, warehouse: str, profile: Profile = DEFAULT_PROFILE,
                prefix: str = "") -> DataFrame:
    """One row per refresh that found new files, as stored with that refresh.

    ``refresh_date`` is the last landing date among these files. Each flow's ``..._rows`` counts
    the readings it appended. The other columns describe all readings up to then: candidate
    station-days, how many fail each drop rule, and how many fail at least one.
    """
    names = _count_names(profile)
    path = Warehouse(warehouse, prefix).path("station_days")
    kinds = ("refresh struct<refresh_date: date, appended: map<string, bigint>, "
             f"totals: struct<{', '.join(f'{n}: bigint' for n in names)}>>")
    log = spark.read.schema(kinds).json(f"{path}/_versions").select("refresh.*")
    flows = [flow_name(f) for f in profile.ingest_folders]
    return log.where("refresh_date IS NOT NULL").select(
        "refresh_date", *[F.coalesce(F.col("appended")[f], F.lit(0)).alias(f"{f}_rows")
                          for f in flows], "totals.*")


def refresh_station_history(spark: SparkSession, snapshots: DataFrame, warehouse: str,
                            prefix: str = "") -> DataFrame:
    """Merges delivered metadata snapshots into the stored station history and returns it.

    Deliveries may come in any order and more than once.
    """
    wh = Warehouse(warehouse, prefix)
    path = wh.path("station_history")
    if Versions(spark, path).read():
        history = upsert_history(read_table(spark, path), snapshots)
    else:
        history = history_with_snapshots(snapshots)
    return materialize(spark, history, path, wh.name("station_history"),
                       STATION_HISTORY_COMMENT).drop("snapshots")


def arrivals(new_files: DataFrame, profile: Profile = DEFAULT_PROFILE) -> list:
    """For each flow in the given file-log rows: its ``rows``, the last date on which a file
    ``landed``, and the service ``dates`` inside the analysis window that the files can touch.

    The dates are bounded by the window's day count, so collecting them is safe; they become a
    timestamp filter that the Parquet scan can use.
    """
    first = F.greatest(tf.service_date("first_timestamp", profile), F.lit(profile.first_date))
    last = F.least(tf.service_date("last_timestamp", profile), F.lit(profile.last_date))
    span = F.when(F.col("first_timestamp").isNotNull() & (first <= last), F.sequence(first, last))
    return new_files.groupBy("flow").agg(
        F.sum("rows").alias("rows"), F.max(F.to_date("landed_at")).cast("string").alias("landed"),
        F.array_distinct(F.flatten(F.collect_set(span))).alias("dates")).collect()


def service_days_filter(dates: list, profile: Profile = DEFAULT_PROFILE):
    """Readings of the given service dates, as ranges of the raw timestamp (consecutive
    dates merged into one range)."""
    runs, start, prev = [], None, None
    for d in dates:
        if start is None:
            start = prev = d
        elif (d - prev).days == 1:
            prev = d
        else:
            runs.append((start, prev))
            start = prev = d
    if start is not None:
        runs.append((start, prev))
    cond = None
    offset = dt.timedelta(minutes=profile.day_start_minute)
    for lo, hi in runs:
        lo_ts = dt.datetime.combine(lo, dt.time()) + offset
        hi_ts = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time()) + offset
        c = ((F.col("timestamp") >= F.lit(lo_ts).cast("timestamp_ntz"))
             & (F.col("timestamp") < F.lit(hi_ts).cast("timestamp_ntz")))
        cond = c if cond is None else cond | c
    return F.lit(False) if cond is None else cond


def publish_tables(spark: SparkSession, warehouse: str, prefix: str = "") -> DataFrame:
    """Row count, quality label and comment of each published table, from the catalog."""
    wh = Warehouse(warehouse, prefix)
    rows = []
    for table in PUBLISHED:
        name = wh.name(table)
        count = spark.table(name).count()
        quality = table_properties(spark, name).get("quality") if table != "readings" else None
        rows.append((table, count, quality, table_comment(spark, name) or ""))
    return spark.createDataFrame(
        rows, "table_name string, rows bigint, quality string, comment string")
