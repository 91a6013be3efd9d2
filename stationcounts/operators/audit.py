"""Feed audits: repeats, off-grid readings, gaps, attribute changes and file deliveries.

Per-file facts are aggregated per file first (landed_at is constant within a file) and
then rolled up, so no step needs a distinct count over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcounts.functions import text as tx
from stationcounts.functions import time as tf
from stationcounts.profile import DEFAULT_PROFILE, STATION_KEY, Profile
from stationcounts.schemas import READING_COLUMNS
from stationcounts.session import checkpoint_root


def duplicate_readings(valid_full: DataFrame) -> DataFrame:
    """Station timestamps delivered on two or more valid rows, and whether copies agree.

    Most timestamps have one row. These go right after the only shuffle, so no aggregation holds
    them. The others are first grouped by flow and file as well, so that the distinct values of a
    timestamp are counted among its few groups, without expanding every row once per distinct count.
    """
    same_time = Window.partitionBy("station", "timestamp")
    repeated = valid_full.select(
        "station", "timestamp", "total_flow", "source_file", "landed_at",
        F.count(F.lit(1)).over(same_time).alias("copies")).filter(F.col("copies") >= 2)
    versions = repeated.groupBy("station", "timestamp", "total_flow", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    return versions.groupBy("station", "timestamp").agg(
        F.sum("rows").alias("copies"),
        F.size(F.collect_set("total_flow")).cast("long").alias("distinct_flows"),
        F.size(F.collect_set("source_file")).cast("long").alias("files"),
        F.min("first_landed").alias("first_landed_at"),
        F.max("last_landed").alias("last_landed_at"))


def off_grid_readings(valid_full: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Valid readings whose timestamp is not on the reading grid, with their grid slot."""
    off = valid_full.filter(~tf.on_grid("timestamp", profile))
    return off.select(
        "station", "timestamp",
        tf.service_date("timestamp", profile).alias("service_date"),
        tf.time_period(None, profile).alias("time_period"),
        tf.grid_slot("timestamp", profile).alias("grid_slot"),
        "source_file")


def missing_slots(eligible: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Grid slots of each eligible station-day (station alone) without a reading.

    One hash aggregation marks the filled slots of a station-day in a few 64-bit words, however
    many rows it has; the slots whose bit is missing are listed. Off-grid readings fill none.
    """
    n, step = profile.readings_per_day, profile.interval_minutes
    offset = F.pmod(tf.minute_of_day("timestamp") - profile.day_start_minute, F.lit(1440))
    rows = eligible.select(
        "station", "service_date",
        F.when(tf.on_grid("timestamp", profile), (offset / step).cast("int")).alias("filled"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("filled") % 64)
    words = [F.coalesce(F.bit_or(F.when(F.floor(F.col("filled") / 64) == k, bit)),
                        F.lit(0).cast("long")).alias(f"word_{k}") for k in range(-(-n // 64))]
    days = rows.groupBy("station", "service_date").agg(*words)

    def open_slots(k: int) -> Column:
        slots = F.sequence(F.lit(64 * k), F.lit(min(n, 64 * k + 64) - 1))
        return F.filter(slots, lambda i: F.getbit(F.col(f"word_{k}"), i - 64 * k) == 0)

    gaps = days.select("station", "service_date",
                       F.explode(F.concat(*map(open_slots, range(len(words))))).alias("i"))
    slot = tf.add_minutes(tf.day_start("service_date", profile), F.col("i") * step)
    return gaps.select("station", "service_date", slot.alias("slot")).select(
        "station", "service_date", "slot",
        tf.time_period(None, profile, ts="slot").alias("time_period"))


def station_coverage_report(eligible: DataFrame, days: DataFrame,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per station: eligible rows, candidate and complete days, days with repeats and days
    with off-grid readings; three aggregation levels and one join of aggregated rows."""
    per_ts = eligible.groupBy("station", "service_date", "timestamp").agg(
        F.count(F.lit(1)).alias("n"))
    per_ts = per_ts.withColumn("off", ~tf.on_grid("timestamp", profile))
    per_day = per_ts.groupBy("station", "service_date").agg(
        F.sum("n").alias("readings"),
        F.max(F.col("n") >= 2).alias("repeats"),
        F.max("off").alias("off_grid"))
    complete = days.select("station", "service_date").distinct().withColumn(
        "complete", F.lit(True))
    joined = per_day.join(complete, ["station", "service_date"], "left")
    return joined.groupBy("station").agg(
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("candidate_days"),
        F.count_if(F.col("complete").isNotNull()).alias("complete_days"),
        F.count_if("repeats").alias("days_with_repeats"),
        F.count_if("off_grid").alias("days_off_grid"))


def attribute_splits(eligible: DataFrame) -> DataFrame:
    """Station-days seen under more than one attribute combination (never complete)."""
    attrs = list(STATION_KEY[1:])
    per_version = eligible.groupBy("station", "service_date", *attrs).agg(
        F.count(F.lit(1)).alias("n"))
    out = per_version.groupBy("station", "service_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("readings"),
        F.array_sort(F.array_distinct(F.collect_list("station_length"))).alias("lengths"))
    return out.filter(F.col("versions") > 1)


def station_key_history(valid_full: DataFrame) -> DataFrame:
    """Each station key seen in valid readings with its reporting span."""
    return valid_full.groupBy(*STATION_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))


def per_file(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per delivered file: row count, landing time and timestamp span."""
    return readings.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("landed_at").alias("landed_at"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max(F.datediff(F.to_date("landed_at"), F.to_date("timestamp")))
        .alias("max_reading_age_days"))


def file_arrival_audit(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    files = per_file(readings, profile)
    fdate = tx.file_date("source_file")
    return files.select(
        "source_file",
        tx.file_folder("source_file").alias("folder"),
        tx.file_district("source_file").alias("district"),
        fdate.alias("file_date"),
        "rows", "landed_at",
        tf.hours_between(F.col("landed_at"),
                         F.date_add(fdate, 1).cast("timestamp_ntz")).alias("delay_hours"),
        tx.is_second_delivery("source_file").alias("second_delivery"),
        tx.in_folders(profile.ingest_folders, "source_file").alias("ingested"))


def arrivals_by_landing_day(readings: DataFrame,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Files and rows landing per day, split into first and second deliveries."""
    files = per_file(readings, profile).withColumn(
        "ingested", tx.in_folders(profile.ingest_folders, "source_file"))
    delivery = F.when(tx.is_second_delivery("source_file"), F.lit("second")).otherwise(
        F.lit("first"))
    out = files.groupBy(F.to_date("landed_at").alias("landing_date"),
                        delivery.alias("delivery")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("ingested"), F.col("rows")).otherwise(F.lit(0))).alias("ingested_rows"),
        F.max("max_reading_age_days").alias("max_reading_age_days"))
    return out.select("landing_date", "delivery", "files", "rows",
                      F.col("ingested_rows").cast("long"),
                      F.col("max_reading_age_days").cast("int"))


def folder_month_mismatch(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Delivery folders against the calendar month of the readings they hold."""
    rows = readings.filter(F.col("timestamp").isNotNull()).select(
        tx.file_folder("source_file").alias("folder"),
        F.date_format(tf.calendar_date("timestamp"), "yyyy-MM").alias("reading_month"),
        F.date_format(tf.service_date("timestamp", profile), "yyyy/MM").alias("service_month"))
    out = rows.groupBy("folder", "reading_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("service_month") == F.col("folder")).alias("service_rows"))
    return out.withColumn(
        "mismatched", F.col("reading_month") != F.regexp_replace("folder", "/", "-"))


def second_deliveries(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each second delivery paired with its first delivery, with an exact multiset test.

    Rows of both files are grouped by pair and all fourteen content columns (NULL equals
    NULL, lists element by element) and counted per side; the files hold the same readings
    exactly when every group has equal counts. Identical copies collapse in the map-side
    partial aggregate, so a large group of copies costs one row per task.

    The list of files is checkpointed, since both sides of every pair start from it: the
    readings are scanned once for that list and once for the contents.
    """
    checkpoint_root(readings.sparkSession)
    files = per_file(readings, profile).select(
        "source_file", "rows", "landed_at", tx.file_name("source_file").alias("name")).checkpoint()
    seconds = files.filter(tx.is_second_delivery("source_file")).select(
        F.col("source_file"), F.col("rows").alias("second_rows"),
        F.col("landed_at").alias("second_landed"),
        tx.first_delivery_name("source_file").alias("first_name"))
    firsts = files.filter(~tx.is_second_delivery("source_file")).select(
        F.col("source_file").alias("first_file"), F.col("rows").alias("first_rows"),
        F.col("landed_at").alias("first_landed"), F.col("name").alias("first_name"))
    pairs = seconds.join(firsts, "first_name", "left")

    content = [c for c in READING_COLUMNS if c not in ("source_file", "landed_at")]
    side_of = pairs.select(F.col("source_file").alias("file"),
                           F.col("source_file").alias("pair"), F.lit(2).alias("side"))
    side_of = side_of.unionByName(pairs.filter(F.col("first_file").isNotNull()).select(
        F.col("first_file").alias("file"), F.col("source_file").alias("pair"),
        F.lit(1).alias("side")))
    tagged = readings.select(F.col("source_file").alias("file"), *content).join(
        side_of, "file")
    groups = tagged.groupBy("pair", *content).agg(
        F.count_if(F.col("side") == 1).alias("c1"),
        F.count_if(F.col("side") == 2).alias("c2"))
    differs = groups.groupBy("pair").agg(
        F.count_if(F.col("c1") != F.col("c2")).alias("differing"))
    out = pairs.join(differs, pairs["source_file"] == differs["pair"], "left")
    return out.select(
        "source_file", "first_file",
        F.coalesce(F.col("first_rows"), F.lit(0)).cast("long").alias("first_rows"),
        F.col("second_rows").cast("long"),
        (F.col("first_file").isNotNull() & (F.coalesce(F.col("differing"), F.lit(0)) == 0))
        .alias("same_readings"),
        tf.hours_between(F.col("second_landed"), F.col("first_landed")).alias("lag_hours"))

