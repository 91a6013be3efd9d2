"""Change tracking between refreshes: station-day change feed, keyed summary merge and
the time at which each station-day became complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcounts.functions import time as tf
from stationcounts.operators.analytics import null_safe_on
from stationcounts.operators.rollup import (
    Measure,
    complete_days,
    days_from_timestamps,
    per_timestamp,
    station_day_columns,
)
from stationcounts.operators.summary import station_summary
from stationcounts.profile import DEFAULT_PROFILE, STATION_KEY, Profile
from stationcounts.sources.tables import materialize, read_table

DAY_KEY = ["service_date", *STATION_KEY]


def station_day_versions(eligible_full: DataFrame, cutoff: str,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Complete station-days ``before`` (files landed before ``cutoff``) and ``after`` (all files).

    One scan and one rollup make both: each timestamp carries its measures over all rows and over
    the early ones, and is counted for the versions that hold it. ``late`` tells whether rows of
    the day landed at the cutoff or later.
    """
    early = F.coalesce(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))

    def measures(version: str, among) -> Column:
        def of(name: str) -> Column:
            return F.when(among, F.col(name))

        return F.struct(
            F.lit(version).alias("version"),
            F.sum(of("total_flow")).alias("flow"),
            F.sum(of("samples")).alias("samples"),
            F.sum(of("percent_observed")).alias("pct_sum"),
            F.count(of("percent_observed")).alias("pct_n"),
            F.min(of("percent_observed")).alias("pct_min"),
            F.count_if(among).alias("rows")).alias(version)

    level1 = eligible_full.groupBy(*STATION_KEY, "timestamp").agg(
        measures("before", early), measures("after", F.lit(True)))
    level1 = level1.select(
        *STATION_KEY, "timestamp",
        (F.col("after.rows") > F.col("before.rows")).alias("late"),
        F.inline(F.array("before", "after"))).filter("rows > 0")
    late = Measure("late", F.col("late"), "max")
    return complete_days(days_from_timestamps(level1, profile, measures=(late,), by=("version",)),
                         profile)


def station_days_changes(versions: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Keys added, removed or changed between the two ``station_day_versions``.

    Only a day with late rows can be ``changed``; sums of the others may differ in their last
    digits, as the order of adding varies.
    """
    day = F.struct(*[c for c in station_day_columns(profile) if c not in DAY_KEY])
    both = versions.groupBy(*DAY_KEY).agg(
        F.max(F.when(F.col("version") == "before", day)).alias("b"),
        F.max(F.when(F.col("version") == "after", day)).alias("a"),
        F.max("late").alias("late"))
    change = (F.when(F.col("b").isNull(), F.lit("added"))
              .when(F.col("a").isNull(), F.lit("removed"))
              .when(F.col("late") & ~F.col("b").eqNullSafe(F.col("a")), F.lit("changed")))
    return both.select(
        *DAY_KEY, change.alias("change"),
        F.col("b.count_day").alias("count_day_before"),
        F.col("a.count_day").alias("count_day_after")).filter(F.col("change").isNotNull())


def summary_merge(spark: SparkSession, stored_path: str, changes: DataFrame,
                  after_days: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Upsert recomputed summary rows for the station keys that changed, delete keys left
    without complete days, and keep every other stored row as it is.

    The merged rows become the table's next version, so readers never see a partial merge.
    """
    stored = read_table(spark, stored_path)
    touched = changes.select(*STATION_KEY).distinct()
    recomputed = station_summary(
        after_days.alias("d").join(touched.alias("t"), null_safe_on("d", "t", STATION_KEY),
                                   "left_semi"), profile)
    kept = stored.alias("s").join(touched.alias("t"), null_safe_on("s", "t", STATION_KEY),
                                  "left_anti")
    return materialize(spark, kept.unionByName(recomputed.select(*stored.columns)), stored_path)


def day_completion_times(eligible_full: DataFrame,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """When each complete station-day first became complete, and how late that was.

    Coverage only grows as files land and a complete day holds exactly its final set of
    timestamps, so the day became complete when the last of its timestamps first arrived:
    the maximum over timestamps of their earliest landing time. That measure rides along in
    the station-day rollup (min per timestamp, then max per day); only the count of
    distinct files needs its own aggregation, joined on the day key.
    """
    first_landed = Measure("completed_at", F.min("landed_at"), "max")
    level1 = per_timestamp(eligible_full, (first_landed,))
    days = complete_days(days_from_timestamps(level1, profile, measures=(first_landed,)),
                         profile).select(*DAY_KEY, "completed_at")
    files = eligible_full.select(*DAY_KEY, "source_file").distinct().groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("files"))
    out = days.alias("k").join(files.alias("f"), null_safe_on("k", "f", DAY_KEY))
    completed_at = F.col("k.completed_at")
    return out.select(
        *[F.col(f"k.{c}").alias(c) for c in DAY_KEY],
        completed_at.alias("completed_at"),
        F.col("f.files"),
        tf.hours_between(completed_at, tf.day_start(F.col("k.service_date"), profile, days=1))
        .alias("lag_hours"))
