"""Reports built on complete station-days and on the station summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcounts.functions import time as tf
from stationcounts.operators.rollup import (
    Measure,
    complete_days,
    days_from_timestamps,
    per_timestamp,
)
from stationcounts.profile import DEFAULT_PROFILE, STATION_KEY, Profile


def null_safe_on(left: str, right: str, cols) -> list:
    """Join condition on ``cols`` where NULL equals NULL (still an equi-join for Spark)."""
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]


def period_station_days(days: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Long form: one row per station-day and measure (DAY and each period)."""
    parts = []
    for m in profile.measures:
        parts.append(
            f"'{m.upper()}', count_{m}, CAST(samples_{m} AS DOUBLE), periods_{m}, "
            f"{profile.expected(m)}, {profile.start_minute(m)}")
    stacked = days.selectExpr(
        "service_date", *STATION_KEY,
        f"stack({len(parts)}, {', '.join(parts)}) AS "
        "(period, flow, samples, readings, expected, start_minute)")
    return stacked


def district_summary(summary: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Total typical volume per district and lane type; each summary row counts once."""
    aggs = [F.count(F.lit(1)).alias("stations")]
    aggs += [F.sum(f"count_{m}").alias(f"total_{m}") for m in profile.measures]
    return summary.groupBy("district", "lane_type").agg(*aggs)


def district_daily_totals(days: DataFrame) -> DataFrame:
    """Daily flow per district over complete station-days."""
    out = days.groupBy("district", "service_date").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("count_day").alias("count_day"),
        F.sum("samples_day").alias("samples_day"),
    )
    return out.withColumn("mean_count_day", F.col("count_day") / F.col("stations"))


def period_shares(summary: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Share of the typical daily count in each period; shares need not add to one."""
    shares = {}
    for p in profile.period_names:
        shares[f"share_{p}"] = F.when(
            F.col("count_day") != 0,
            F.col(f"count_{p}").cast("double") / F.col("count_day").cast("double"))
    out = summary.select("year", *STATION_KEY, *[v.alias(k) for k, v in shares.items()])
    total = None
    for k in shares:
        total = F.col(k) if total is None else total + F.col(k)
    return out.withColumn("share_sum", total)


def top_stations_by_period(summary: DataFrame, profile: Profile = DEFAULT_PROFILE,
                           k: int = 10) -> DataFrame:
    """The ``k`` busiest summary rows for the day and each period.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per period in every task before
    the shuffle, so the exchange carries at most ``k`` rows per period and task.
    """
    parts = ", ".join(f"'{m}', count_{m}" for m in profile.measures)
    long = summary.selectExpr(*STATION_KEY,
                              f"stack({len(profile.measures)}, {parts}) AS (period, count)")
    long = long.filter(F.col("count").isNotNull())
    w = Window.partitionBy("period").orderBy(
        F.col("count").desc(), F.col("station").asc(), F.col("station_length").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in STATION_KEY[1:5]])
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("period", F.col("rank").cast("int"), *STATION_KEY, "count")


def day_over_day_change(days: DataFrame) -> DataFrame:
    """Change of each station-day from the same key's previous complete day.

    The window is partitioned by station key, whose rows are at most one per service date.
    """
    w = Window.partitionBy(*STATION_KEY).orderBy("service_date")
    out = days.select(
        "service_date", *STATION_KEY, "count_day",
        F.lag("service_date").over(w).alias("previous_date"),
        F.lag("count_day").over(w).alias("previous_count_day"),
    )
    change = F.col("count_day") - F.col("previous_count_day")
    return out.withColumns({
        "change": change,
        "change_ratio": F.when(F.col("previous_count_day") != 0,
                               change / F.col("previous_count_day")),
    })


def weekly_station_totals(days: DataFrame) -> DataFrame:
    """Per station key and ISO week (starting Monday): days, total, mean and extremes."""
    week = tf.week_start("service_date")
    out = days.groupBy(*STATION_KEY, week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("count_day").alias("total_count"),
        F.min("count_day").alias("min_count_day"),
        F.max("count_day").alias("max_count_day"),
    )
    return out.select(*STATION_KEY, "week_start", "days", "total_count",
                      (F.col("total_count") / F.col("days")).alias("mean_count_day"),
                      "min_count_day", "max_count_day")


def station_day_variability(days: DataFrame) -> DataFrame:
    """Spread of complete daily counts per station key.

    The exact median keeps each key's values in memory; a key has at most one row per
    service date, so that buffer is bounded by the window's length.
    """
    out = days.groupBy(*STATION_KEY).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("count_day").alias("mean_count_day"),
        F.stddev_samp("count_day").alias("stddev_count_day"),
        F.median("count_day").alias("median_count_day"),
        F.min("count_day").alias("min_count_day"),
        F.max("count_day").alias("max_count_day"),
    )
    return out.withColumn("cv", F.when(F.col("mean_count_day") != 0,
                                       F.col("stddev_count_day") / F.col("mean_count_day")))


def anomalous_station_days(days: DataFrame, min_days: int = 5,
                           threshold: float = 3.5) -> DataFrame:
    """Complete days far from their key's median by a robust (MAD) score.

    Both medians use one window partitioned by station key (one row per service date), so
    the second reuses the first one's partitioning without another shuffle.
    """
    w = Window.partitionBy(*STATION_KEY)
    scored = days.select("service_date", *STATION_KEY, "count_day",
                         F.count(F.lit(1)).over(w).alias("n"),
                         F.median("count_day").over(w).alias("median_count_day"))
    scored = scored.withColumn("dev", F.abs(F.col("count_day") - F.col("median_count_day")))
    scored = scored.withColumn("mad", F.median("dev").over(w))
    scored = scored.withColumn("score", F.when(
        F.col("mad") != 0,
        (F.col("count_day") - F.col("median_count_day")) / (F.lit(1.4826) * F.col("mad"))))
    return scored.filter((F.col("n") >= min_days) & (F.abs(F.col("score")) > threshold)).select(
        "service_date", *STATION_KEY, "count_day", "median_count_day", "score")


def holiday_vs_typical(holiday_days: DataFrame, summary: DataFrame,
                       calendar_dates_names: DataFrame) -> DataFrame:
    """Complete holiday weekdays against the station's typical weekday count.

    ``calendar_dates_names`` holds one row per holiday date with its sorted names.
    """
    joined = holiday_days.alias("d").join(
        summary.alias("s"), null_safe_on("d", "s", STATION_KEY), "left")
    out = joined.select(
        "d.service_date", *[F.col(f"d.{c}").alias(c) for c in STATION_KEY],
        F.col("d.count_day"), F.col("s.count_day").alias("typical"))
    out = out.withColumn("ratio", F.when(F.col("typical") != 0,
                                         F.col("count_day") / F.col("typical")))
    return out.join(calendar_dates_names, "service_date", "left").select(
        "service_date", *STATION_KEY, "count_day", "typical", "ratio", "holiday_names")


def hourly_weekday_profile(eligible: DataFrame,
                           profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Sample-weighted typical flow per station key and clock hour over complete days.

    The station-day pass carries each hour's flow and samples as a fixed-width pivot, so the
    completeness test and the hourly sums come from one scan and one rollup, with no join
    back to the readings; the complete days are then unpivoted to one row per hour.
    """
    level1 = per_timestamp(eligible.select(
        *STATION_KEY, "timestamp", "total_flow", "samples", "percent_observed"))
    days = complete_days(days_from_timestamps(level1, profile, ("hourly",)), profile)
    parts = ", ".join(f"{h}, hour_flow_{h}, hour_samples_{h}" for h in range(24))
    hourly = days.selectExpr(*STATION_KEY, f"stack(24, {parts}) AS (hour, hour_flow, hour_samples)")
    weight = F.col("hour_samples").cast("double")
    return hourly.filter(F.col("hour_samples") > 0).groupBy(*STATION_KEY, "hour").agg(
        F.try_divide(F.sum(F.col("hour_flow") * weight), F.sum(weight)).alias("avg_flow"),
        F.count(F.lit(1)).alias("days"),
    ).select(*STATION_KEY, F.col("hour").cast("int"), "avg_flow", "days")


def peak_hour(profile_rows: DataFrame) -> DataFrame:
    """The hour of greatest typical flow per station key (earliest on ties)."""
    w = Window.partitionBy(*STATION_KEY)
    ranked = profile_rows.withColumns({
        "rn": F.row_number().over(w.orderBy(F.col("avg_flow").desc_nulls_last(), "hour")),
        "total": F.sum("avg_flow").over(w),
    })
    top = ranked.filter(F.col("rn") == 1)
    return top.select(*STATION_KEY, F.col("hour").alias("peak_hour"),
                      F.col("avg_flow").alias("peak_flow"),
                      F.when(F.col("total") != 0, F.col("avg_flow") / F.col("total"))
                      .alias("peak_share"))


def speed_occupancy_daily(eligible_full: DataFrame,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Daily speed and occupancy per complete station-day.

    The speed and occupancy sums ride along in the two rollup levels, so completeness and
    the measures come from one scan with no join back to the readings.
    """
    both = (F.col("avg_speed").isNotNull() & F.col("total_flow").isNotNull()
            & (F.col("total_flow") > 0))
    measures = (
        Measure("speed_sum", F.sum("avg_speed")),
        Measure("speed_n", F.count("avg_speed")),
        Measure("occ_sum", F.sum("avg_occupancy")),
        Measure("occ_n", F.count("avg_occupancy")),
        Measure("sw", F.sum(F.when(both, F.col("avg_speed") * F.col("total_flow")))),
        Measure("w", F.sum(F.when(both, F.col("total_flow")))),
        Measure("peak_occupancy", F.max("avg_occupancy"), "max"),
    )
    level1 = per_timestamp(eligible_full, measures)
    days = complete_days(days_from_timestamps(level1, profile, measures=measures), profile)
    return days.select(
        "service_date", *STATION_KEY,
        F.try_divide(F.col("speed_sum"), F.col("speed_n")).alias("mean_speed"),
        F.try_divide(F.col("occ_sum"), F.col("occ_n")).alias("mean_occupancy"),
        F.try_divide(F.col("sw"), F.nullif(F.col("w"), F.lit(0.0))).alias("flow_weighted_speed"),
        "peak_occupancy")


def lane_daily_flows(eligible_full: DataFrame, days: DataFrame) -> DataFrame:
    """Daily flow per lane position (1-based) for each complete station-day."""
    lanes = eligible_full.filter(F.col("lane_flows").isNotNull()).select(
        "service_date", *STATION_KEY, F.posexplode("lane_flows").alias("pos", "lane_value"))
    agg = lanes.groupBy("service_date", *STATION_KEY, (F.col("pos") + 1).alias("lane")).agg(
        F.sum("lane_value").alias("lane_flow"),
        F.count(F.lit(1)).alias("readings"))
    keys = ["service_date", *STATION_KEY]
    joined = agg.alias("a").join(days.select(*keys).alias("k"),
                                 null_safe_on("a", "k", keys), "left_semi")
    return joined.select(*keys, F.col("lane").cast("int"), "lane_flow", "readings")
