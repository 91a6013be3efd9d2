"""Typical counts per station: sample-weighted averages of complete station-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcounts.functions import time as tf
from stationcounts.functions.weighting import plain_average, weighted_average
from stationcounts.profile import DEFAULT_PROFILE, STATION_KEY, Profile


def summary_columns(profile: Profile = DEFAULT_PROFILE) -> list[str]:
    cols = ["year", "analysis_period", *STATION_KEY]
    cols += [f"count_{m}" for m in profile.measures]
    cols += ["number_of_weekdays", "first_service_date", "last_service_date"]
    return cols


def contributing_days() -> list:
    """Days behind a summary row: count, first and last service date. Station-day rows are
    unique per service date and station key, so the count needs no distinct aggregate."""
    return [F.count(F.lit(1)).alias("number_of_weekdays"),
            F.min("service_date").alias("first_service_date"),
            F.max("service_date").alias("last_service_date")]


def station_averages(
    days: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    extra_keys: tuple[str, ...] = (),
    label=None,
) -> DataFrame:
    """Group station-days by year, station key and ``extra_keys``; one weighted average for
    the day and for each period, each with its own weights, guard and rounding.

    Station-day rows are unique per service date and station key, so the number of days in
    a group is a plain row count (no distinct aggregate, no extra shuffle).
    """
    aggs = [
        weighted_average(f"count_{m}", f"samples_{m}", f"periods_{m}",
                         profile.expected(m)).alias(f"count_{m}")
        for m in profile.measures
    ]
    aggs += contributing_days()
    windowed = days.filter(tf.in_window("service_date", profile))
    out = windowed.groupBy("year", *extra_keys, *STATION_KEY).agg(*aggs)
    label_col = F.lit(profile.analysis_label) if label is None else label
    return out.withColumn("analysis_period", label_col).select(
        *summary_columns(profile), *extra_keys)


def station_summary(station_days: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Typical non-holiday weekday count per station for the day and each period."""
    return station_averages(station_days, profile)


def monthly_station_summary(station_days: DataFrame,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """As the summary, but each month of the window on its own ('September 2025')."""
    label = F.concat(
        F.date_format(F.make_date(F.col("year"), F.col("month_number"), F.lit(1)), "MMMM"),
        F.lit(" "), F.col("year").cast("string"))
    return station_averages(station_days, profile, ("month_number",), label)


def weekday_station_summary(station_days: DataFrame,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """As the summary, but one row per weekday name."""
    return station_averages(station_days, profile, ("day_of_week",))


def weekend_station_summary(weekend_days: DataFrame,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The summary of complete non-holiday weekend days."""
    return station_averages(weekend_days, profile,
                            label=F.lit(f"{profile.analysis_label} weekends"))


def summary_vs_unweighted(station_days: DataFrame,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """How far sample weighting moves each typical daily count from a plain mean over the
    same qualifying days. Both means come from one aggregation of the station-days."""
    expected = profile.expected("day")
    args = ("count_day", "samples_day", "periods_day", expected)
    out = station_days.filter(tf.in_window("service_date", profile)).groupBy(
        "year", *STATION_KEY).agg(
        weighted_average(*args).alias("weighted"),
        plain_average(*args).alias("unweighted"))
    return out.filter(F.col("weighted").isNotNull()).select(
        "year", *STATION_KEY, "weighted", "unweighted",
        (F.col("weighted") - F.col("unweighted")).alias("difference"))


def summary_confidence(station_days: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """How much each typical daily count can be trusted: the qualifying days behind it, the
    sample-weighted mean and standard deviation of their daily counts, the effective number
    of days (sum of weights squared over sum of squared weights) and the standard error of
    the weighted mean. All moments come from one aggregation; nothing is collected per key.
    """
    expected = profile.expected("day")
    ok = ((F.col("periods_day") == expected) & F.col("count_day").isNotNull()
          & (F.col("samples_day") > 0))
    w = F.when(ok, F.col("samples_day").cast("double"))
    x = F.col("count_day")
    out = station_days.filter(tf.in_window("service_date", profile)).groupBy(
        "year", *STATION_KEY).agg(
        F.count_if(ok).alias("qualifying_days"),
        F.sum(w).alias("sw"), F.sum(w * x).alias("swx"), F.sum(w * x * x).alias("swxx"),
        F.sum(w * w).alias("sww"))
    mean = F.col("swx") / F.col("sw")
    var = F.greatest(F.col("swxx") / F.col("sw") - mean * mean, F.lit(0.0))
    n_eff = F.col("sw") * F.col("sw") / F.col("sww")
    return out.filter(F.col("qualifying_days") > 0).select(
        "year", *STATION_KEY, "qualifying_days",
        mean.alias("weighted_mean"),
        F.sqrt(var).alias("weighted_stddev"),
        n_eff.alias("effective_days"),
        F.when(n_eff > 1, F.sqrt(var / (n_eff - 1))).alias("standard_error"))
