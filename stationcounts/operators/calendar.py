"""Service-day labelling and the calendar rules (window, weekdays, holidays)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcounts.functions import time as tf
from stationcounts.profile import DEFAULT_PROFILE, Profile
from stationcounts.schemas import ROLLUP_COLUMNS
from stationcounts.sources.holidays import window_holiday_dates


def reading_time_fields(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every reading with a timestamp, labelled with its service date, calendar fields and
    period. Wall-clock arithmetic only; no time-zone conversion."""
    minute = tf.minute_of_day("timestamp")
    sdate = tf.service_date("timestamp", profile)
    fields = tf.calendar_fields(sdate)
    return readings.filter(F.col("timestamp").isNotNull()).select(
        "station",
        "timestamp",
        tf.calendar_date("timestamp").alias("calendar_date"),
        minute.alias("minute_of_day"),
        sdate.alias("service_date"),
        fields["year"].alias("year"),
        fields["month_number"].alias("month_number"),
        fields["month"].alias("month"),
        fields["day_of_week"].alias("day_of_week"),
        tf.time_period(minute, profile).alias("time_period"),
    )


def with_service_time(df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Adds ``service_date`` and ``time_period`` of the ``timestamp`` column."""
    return df.withColumns({
        "service_date": tf.service_date("timestamp", profile),
        "time_period": tf.time_period(None, profile),
    })


def exclude_holidays(df: DataFrame, calendar: DataFrame, profile: Profile = DEFAULT_PROFILE,
                     date_col: str = "service_date") -> DataFrame:
    """Left anti join on the service date against the holiday dates of the window.

    That side holds distinct dates of the window only, so its size is bounded by the
    window's day count and it is broadcast; the large side is never shuffled for it.
    """
    dates = window_holiday_dates(calendar, profile).withColumnRenamed("holiday_date", date_col)
    return df.join(F.broadcast(dates), on=date_col, how="left_anti")


def eligible_readings(
    valid: DataFrame,
    calendar: DataFrame | None,
    profile: Profile = DEFAULT_PROFILE,
    weekdays_only: bool = True,
    exclude_holiday_dates: bool = True,
    columns: tuple[str, ...] = ROLLUP_COLUMNS,
) -> DataFrame:
    """Valid readings whose service date is in the window, a weekday and no holiday.

    Every rule uses the service date. The raw timestamp range is applied as well so that
    the window reaches the Parquet scan.
    """
    df = with_service_time(valid.filter(tf.window_timestamp_filter("timestamp", profile)), profile)
    if not tf.months_contiguous(profile):
        df = df.filter(tf.in_window("service_date", profile))
    if weekdays_only:
        df = df.filter(tf.is_weekday("service_date", profile))
    if exclude_holiday_dates and calendar is not None:
        df = exclude_holidays(df, calendar, profile)
    return df.select(*columns, "service_date", "time_period")


def only_holidays(df: DataFrame, calendar: DataFrame, profile: Profile = DEFAULT_PROFILE,
                  date_col: str = "service_date") -> DataFrame:
    """Left semi join: rows whose service date is a holiday of the window (same bounded
    broadcast side as ``exclude_holidays``)."""
    dates = window_holiday_dates(calendar, profile).withColumnRenamed("holiday_date", date_col)
    return df.join(F.broadcast(dates), on=date_col, how="left_semi")


def calendar_drop_report(valid: DataFrame, calendar: DataFrame,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per service date of the valid readings: its row count and which calendar rule, if
    any, drops it (first match wins: outside_window, weekend, holiday, kept)."""
    per_date = valid.groupBy(tf.service_date("timestamp", profile).alias("service_date")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    dates = window_holiday_dates(calendar, profile).select(
        F.col("holiday_date").alias("service_date"), F.lit(True).alias("is_holiday")
    )
    # Per-date rows are few (one per day), but the join key set is bounded by the window
    # all the same; broadcast the holiday side.
    joined = per_date.join(F.broadcast(dates), "service_date", "left")
    outcome = (
        F.when(~tf.in_window("service_date", profile), F.lit("outside_window"))
        .when(~tf.is_weekday("service_date", profile), F.lit("weekend"))
        .when(F.col("is_holiday").isNotNull(), F.lit("holiday"))
        .otherwise(F.lit("kept"))
    )
    return joined.select("service_date", outcome.alias("outcome"), "readings")
