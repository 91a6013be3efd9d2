"""Runnable jobs: each takes a session and the folder holding the delivered tables
(``detector_readings``, ``holiday_calendar``, ``station_meta``) and returns a DataFrame.

Jobs whose product is a stored table write it below the session's checkpoint root and
return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcounts.functions import time as tf
from stationcounts.operators import calendar as cal
from stationcounts.operators import (
    analytics,
    approx,
    audit,
    changes,
    cleaning,
    corridors,
    metadata,
    modeling,
    performance,
    reliability,
    rollup,
    summary,
)
from stationcounts.plans import pipeline
from stationcounts.profile import DEFAULT_PROFILE, Profile
from stationcounts.schemas import READING_COLUMNS
from stationcounts.session import checkpoint_root, scratch_dir
from stationcounts.sources import holidays as hol
from stationcounts.sources.readings import (
    ingested_rows,
    read_calendar,
    read_readings,
    read_station_meta,
)
from stationcounts.sources.tables import materialize

def _inputs(spark: SparkSession, tables_dir: str):
    return read_readings(spark, tables_dir), read_calendar(spark, tables_dir)


# --- readings and calendar -------------------------------------------------------------

def valid_readings(spark: SparkSession, tables_dir: str,
                   profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Usable readings of the streamed folders: timestamp, station, flow and samples > 0."""
    return cleaning.valid_readings(ingested_rows(read_readings(spark, tables_dir), profile))


def invalid_readings_quarantine(spark: SparkSession, tables_dir: str,
                                profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Readings failing validity, with the names of the failed tests, stored (none is lost)."""
    rows = cleaning.quarantine(ingested_rows(read_readings(spark, tables_dir), profile))
    return materialize(spark, rows, scratch_dir(spark, "quarantine"))


def validity_by_district(spark: SparkSession, tables_dir: str,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Daily validity rates per district: rows and failures of each test."""
    return cleaning.validity_by_district(ingested_rows(read_readings(spark, tables_dir), profile))


def reading_time_fields(spark: SparkSession, tables_dir: str,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every reading labelled with service date, calendar fields and time-of-day period."""
    return cal.reading_time_fields(read_readings(spark, tables_dir), profile)


def distinct_holiday_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each excluded date once, whatever its holiday name or type."""
    return hol.holiday_dates(read_calendar(spark, tables_dir))


def holiday_calendar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed holiday table (NOT NULL columns; a bad row fails the job), stored."""
    table = hol.holiday_table(read_calendar(spark, tables_dir))
    return hol.declared_not_null(materialize(spark, table, scratch_dir(spark, "holidays")))


def eligible_readings(spark: SparkSession, tables_dir: str,
                      profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Valid readings whose service date is a non-holiday weekday of the window."""
    return pipeline.eligible(*_inputs(spark, tables_dir), profile)


def calendar_drop_report(spark: SparkSession, tables_dir: str,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Valid readings per service date and the calendar rule that drops or keeps them."""
    readings, calendar = _inputs(spark, tables_dir)
    valid = cleaning.valid_readings(ingested_rows(readings, profile))
    return cal.calendar_drop_report(valid, calendar, profile)


# --- station-days -----------------------------------------------------------------------

def candidate_station_days(spark: SparkSession, tables_dir: str,
                           profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Station-day totals, coverage and quality before the completeness test."""
    return pipeline.candidates(*_inputs(spark, tables_dir), profile)


def station_days(spark: SparkSession, tables_dir: str,
                 profile: Profile = DEFAULT_PROFILE, target: str | None = None) -> DataFrame:
    """Complete station-days, stored at ``target`` (by default a new folder)."""
    return materialize(spark, _station_days(spark, tables_dir, profile),
                       target or scratch_dir(spark, "station_days"))


def expectation_report(spark: SparkSession, tables_dir: str,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per named drop rule, the candidate station-days it rejects, and the total dropped."""
    return rollup.expectation_report(pipeline.candidates(*_inputs(spark, tables_dir), profile),
                                     profile)


def all_days_station_days(spark: SparkSession, tables_dir: str,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Complete station-days of every service date in the window, weekends and holidays included."""
    readings, calendar = _inputs(spark, tables_dir)
    return pipeline.station_days(readings, calendar, profile, weekdays_only=False,
                                 exclude_holiday_dates=False)


def station_days_all_folders(spark: SparkSession, tables_dir: str,
                             profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Station-days reading every delivery folder, so the window's last day can complete."""
    return pipeline.station_days(*_inputs(spark, tables_dir), profile, all_folders=True)


# --- summaries --------------------------------------------------------------------------

def _station_days(spark, tables_dir, profile):
    return pipeline.station_days(*_inputs(spark, tables_dir), profile)


def station_summary(spark: SparkSession, tables_dir: str,
                    profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The flagship: typical weekday counts per station, stored (overwrite)."""
    out = summary.station_summary(_station_days(spark, tables_dir, profile), profile)
    return materialize(spark, out, scratch_dir(spark, "station_summary"))


def guarded_station_averages(spark: SparkSession, tables_dir: str,
                             profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The weighted averages over unfiltered candidate days: each average's own guard decides."""
    days = pipeline.candidates(*_inputs(spark, tables_dir), profile)
    return summary.station_summary(days, profile)


def monthly_station_summary(spark: SparkSession, tables_dir: str,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The typical weekday counts of each month of the window separately."""
    return summary.monthly_station_summary(_station_days(spark, tables_dir, profile), profile)


def weekday_station_summary(spark: SparkSession, tables_dir: str,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The typical counts per weekday name, Monday to Friday."""
    return summary.weekday_station_summary(_station_days(spark, tables_dir, profile), profile)


def weekend_station_summary(spark: SparkSession, tables_dir: str,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The typical count of complete non-holiday weekend days."""
    readings, calendar = _inputs(spark, tables_dir)
    days = pipeline.station_days(readings, calendar, profile, weekdays_only=False,
                                 exclude_holiday_dates=False)
    weekend = days.filter(~tf.is_weekday("service_date", profile))
    weekend = cal.exclude_holidays(weekend, calendar, profile)
    return summary.weekend_station_summary(weekend, profile)


def summary_vs_unweighted(spark: SparkSession, tables_dir: str,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """How far sample weighting moves each typical daily count from a plain mean."""
    return summary.summary_vs_unweighted(_station_days(spark, tables_dir, profile), profile)


def summary_confidence(spark: SparkSession, tables_dir: str,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Qualifying days, spread and standard error behind each typical daily count."""
    return summary.summary_confidence(_station_days(spark, tables_dir, profile), profile)


def vmt_daily(spark: SparkSession, tables_dir: str,
              profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Daily vehicle-miles traveled per district, freeway and direction."""
    return performance.vmt_daily(_station_days(spark, tables_dir, profile))


def delay_daily(spark: SparkSession, tables_dir: str,
                profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Vehicle-hours of delay below 60 mph per complete station-day."""
    readings, calendar = _inputs(spark, tables_dir)
    return performance.delay_daily(_eligible_full(readings, calendar, profile), profile)


def flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station summary without storing it: the lazy plan of the flagship query."""
    return summary.station_summary(_station_days(spark, tables_dir, DEFAULT_PROFILE))



# --- reports on station-days and the summary --------------------------------------------

def period_station_days(spark: SparkSession, tables_dir: str,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Station-days in long form: one row per day and period."""
    return analytics.period_station_days(_station_days(spark, tables_dir, profile), profile)


def district_summary(spark: SparkSession, tables_dir: str,
                     profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Total typical volume per district and lane type, for the day and each period."""
    days = _station_days(spark, tables_dir, profile)
    return analytics.district_summary(summary.station_summary(days, profile), profile)


def district_daily_totals(spark: SparkSession, tables_dir: str,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Daily flow per district over complete station-days."""
    return analytics.district_daily_totals(_station_days(spark, tables_dir, profile))


def period_shares(spark: SparkSession, tables_dir: str,
                  profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Share of the typical daily count that falls in each period."""
    days = _station_days(spark, tables_dir, profile)
    return analytics.period_shares(summary.station_summary(days, profile), profile)


def top_stations_by_period(spark: SparkSession, tables_dir: str,
                           profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The ten busiest summary stations for the day and each period."""
    days = _station_days(spark, tables_dir, profile)
    return analytics.top_stations_by_period(summary.station_summary(days, profile), profile)


def day_over_day_change(spark: SparkSession, tables_dir: str,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Change of each complete day from the same station key's previous complete day."""
    return analytics.day_over_day_change(_station_days(spark, tables_dir, profile))


def weekly_station_totals(spark: SparkSession, tables_dir: str,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Complete days and mean daily count per station key and ISO week."""
    return analytics.weekly_station_totals(_station_days(spark, tables_dir, profile))


def station_day_variability(spark: SparkSession, tables_dir: str,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Mean, standard deviation, median and extremes of complete daily counts per key."""
    return analytics.station_day_variability(_station_days(spark, tables_dir, profile))


def anomalous_station_days(spark: SparkSession, tables_dir: str,
                           profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Complete days far from their key's median by a robust (MAD) score."""
    return analytics.anomalous_station_days(_station_days(spark, tables_dir, profile))


def holiday_vs_typical(spark: SparkSession, tables_dir: str,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Complete holiday weekdays against the typical weekday count. One rollup over every
    service date, checkpointed as station-days, serves both sides: holidays are kept by a semi
    join, the typical days by the usual anti join with the bounded window holiday list."""
    checkpoint_root(spark)
    readings, calendar = _inputs(spark, tables_dir)
    all_days = pipeline.station_days(readings, calendar, profile, weekdays_only=False,
                                     exclude_holiday_dates=False)
    weekdays = all_days.filter(tf.is_weekday("service_date", profile)).checkpoint()
    holiday_days = cal.only_holidays(weekdays, calendar, profile)
    typical = summary.station_summary(cal.exclude_holidays(weekdays, calendar, profile), profile)
    names = calendar.select(hol.parse_iso_date("holiday_date").alias("service_date"),
                            "holiday_name").groupBy("service_date").agg(
        F.array_sort(F.collect_set("holiday_name")).alias("holiday_names"))
    return analytics.holiday_vs_typical(holiday_days, typical, names)


def _eligible_full(readings, calendar, profile):
    rows = cleaning.valid_full_readings(ingested_rows(readings, profile))
    return cal.eligible_readings(rows, calendar, profile, columns=READING_COLUMNS)


def hourly_weekday_profile(spark: SparkSession, tables_dir: str,
                           profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Sample-weighted typical flow per station key and clock hour."""
    return analytics.hourly_weekday_profile(
        pipeline.eligible(*_inputs(spark, tables_dir), profile), profile)


def peak_hour(spark: SparkSession, tables_dir: str,
              profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The clock hour of greatest typical flow per station key and its share."""
    return analytics.peak_hour(hourly_weekday_profile(spark, tables_dir, profile))


def speed_occupancy_daily(spark: SparkSession, tables_dir: str,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Daily speed and occupancy per complete station-day."""
    readings, calendar = _inputs(spark, tables_dir)
    return analytics.speed_occupancy_daily(_eligible_full(readings, calendar, profile), profile)


def lane_daily_flows(spark: SparkSession, tables_dir: str,
                     profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Daily flow per lane position for each complete station-day."""
    readings, calendar = _inputs(spark, tables_dir)
    days = pipeline.station_days(readings, calendar, profile)
    return analytics.lane_daily_flows(_eligible_full(readings, calendar, profile), days)


def station_days_deduplicated(spark: SparkSession, tables_dir: str,
                              profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Station-days with exactly repeated eligible readings counted once."""
    elig = pipeline.eligible(*_inputs(spark, tables_dir), profile).dropDuplicates()
    return rollup.complete_days(rollup.candidate_station_days(elig, profile), profile)


# --- feed audits -------------------------------------------------------------------------

def _valid_full(spark, tables_dir, profile):
    return cleaning.valid_full_readings(ingested_rows(read_readings(spark, tables_dir), profile))


def duplicate_readings(spark: SparkSession, tables_dir: str,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Station timestamps delivered on several rows, and whether the copies agree."""
    return audit.duplicate_readings(_valid_full(spark, tables_dir, profile))


def off_grid_readings(spark: SparkSession, tables_dir: str,
                      profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Valid readings off the five-minute grid, with the slot they fall in."""
    return audit.off_grid_readings(_valid_full(spark, tables_dir, profile), profile)


def missing_slots(spark: SparkSession, tables_dir: str,
                  profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Grid slots of each eligible station-day without a reading."""
    return audit.missing_slots(pipeline.eligible(*_inputs(spark, tables_dir), profile), profile)


def station_coverage_report(spark: SparkSession, tables_dir: str,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per station: eligible, complete, repeated and off-grid days."""
    readings, calendar = _inputs(spark, tables_dir)
    elig = pipeline.eligible(readings, calendar, profile)
    days = pipeline.station_days(readings, calendar, profile)
    return audit.station_coverage_report(elig, days, profile)


def attribute_splits(spark: SparkSession, tables_dir: str,
                     profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Station-days split by an attribute change, which can never be complete."""
    return audit.attribute_splits(pipeline.eligible(*_inputs(spark, tables_dir), profile))


def station_key_history(spark: SparkSession, tables_dir: str,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each station key seen in valid readings with its reporting span."""
    return audit.station_key_history(_valid_full(spark, tables_dir, profile))


def file_arrival_audit(spark: SparkSession, tables_dir: str,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per delivered file: folder, date, rows, delay, second delivery, ingested."""
    return audit.file_arrival_audit(read_readings(spark, tables_dir), profile)


def second_deliveries(spark: SparkSession, tables_dir: str,
                      profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each second delivery paired with its first and an exact same-readings test."""
    return audit.second_deliveries(read_readings(spark, tables_dir), profile)


def folder_month_mismatch(spark: SparkSession, tables_dir: str,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Delivery folders against the calendar months of the readings they hold."""
    return audit.folder_month_mismatch(read_readings(spark, tables_dir), profile)


def arrivals_by_landing_day(spark: SparkSession, tables_dir: str,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Files and rows landing per day, first and second deliveries apart."""
    return audit.arrivals_by_landing_day(read_readings(spark, tables_dir), profile)


# --- station metadata ---------------------------------------------------------------------

def station_meta_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest metadata snapshot of each station."""
    return metadata.station_meta_current(read_station_meta(spark, tables_dir))


def station_meta_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata snapshots merged into validity intervals per attribute version."""
    return metadata.station_meta_history(read_station_meta(spark, tables_dir))


def meta_mismatch(spark: SparkSession, tables_dir: str,
                  profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Station-dates whose readings disagree with the metadata version in force."""
    history = metadata.station_meta_history(read_station_meta(spark, tables_dir))
    valid = cleaning.valid_readings(ingested_rows(read_readings(spark, tables_dir), profile))
    return metadata.meta_mismatch(valid, history)


def summary_with_location(spark: SparkSession, tables_dir: str,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The station summary with the latest location and cleaned name."""
    days = _station_days(spark, tables_dir, profile)
    current = metadata.station_meta_current(read_station_meta(spark, tables_dir))
    return metadata.summary_with_location(summary.station_summary(days, profile), current)


def corridor_profile(spark: SparkSession, tables_dir: str,
                     profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Summary stations ordered along each freeway direction with neighbour changes."""
    return metadata.corridor_profile(summary_with_location(spark, tables_dir, profile))


# --- approximate monitors ----------------------------------------------------------------

def approx_distinct_stations(spark: SparkSession, tables_dir: str,
                             profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Exact rows and approximate distinct stations per service date."""
    valid = cleaning.valid_readings(ingested_rows(read_readings(spark, tables_dir), profile))
    return approx.approx_distinct_stations(valid, tf.service_date("timestamp", profile))


def approx_count_day_quantiles(spark: SparkSession, tables_dir: str,
                               profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily counts per district."""
    return approx.approx_count_day_quantiles(_station_days(spark, tables_dir, profile))


def approx_daily_coverage(spark: SparkSession, tables_dir: str,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Approximate distinct timestamps per station and service date."""
    return approx.approx_daily_coverage(pipeline.eligible(*_inputs(spark, tables_dir), profile))


# --- change tracking and storage ---------------------------------------------------------

REFRESH_CUTOFF = "2025-10-15 00:00:00"


def _versions(spark, tables_dir, profile, cutoff):
    readings, calendar = _inputs(spark, tables_dir)
    return changes.station_day_versions(_eligible_full(readings, calendar, profile), cutoff,
                                        profile)


def station_days_changes(spark: SparkSession, tables_dir: str,
                         profile: Profile = DEFAULT_PROFILE,
                         cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Station-days added, removed or changed by the files that landed after ``cutoff``."""
    return changes.station_days_changes(_versions(spark, tables_dir, profile, cutoff), profile)


def summary_merge(spark: SparkSession, tables_dir: str, profile: Profile = DEFAULT_PROFILE,
                  cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Store the summary as of ``cutoff``, then merge in only the keys later files touched."""
    checkpoint_root(spark)
    versions = _versions(spark, tables_dir, profile, cutoff).checkpoint()
    path = scratch_dir(spark, "station_summary")
    before = versions.filter("version = 'before'")
    materialize(spark, summary.station_summary(before, profile), path)
    return changes.summary_merge(spark, path, changes.station_days_changes(versions, profile),
                                 versions.filter("version = 'after'"), profile)


def day_completion_times(spark: SparkSession, tables_dir: str,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """When each complete station-day became complete as files landed, and how late."""
    readings, calendar = _inputs(spark, tables_dir)
    return changes.day_completion_times(_eligible_full(readings, calendar, profile), profile)


def partitioned_station_days(spark: SparkSession, tables_dir: str,
                             profile: Profile = DEFAULT_PROFILE,
                             target: str | None = None) -> DataFrame:
    """Station-days partitioned by year and month_number, replacing those at ``target``."""
    days = _station_days(spark, tables_dir, profile)
    return materialize(spark, days, target or scratch_dir(spark, "station_days_by_month"),
                       partition_by=("year", "month_number"))


# --- reliability of counts and speeds ------------------------------------------------------

def stuck_detector_check(spark: SparkSession, tables_dir: str,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """For how long the flow stood still on each complete station-day."""
    return reliability.stuck_detector_check(
        pipeline.eligible(*_inputs(spark, tables_dir), profile), profile)


def travel_time_reliability(spark: SparkSession, tables_dir: str,
                            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Slow-day travel time against the usual one, per station key and period."""
    readings, calendar = _inputs(spark, tables_dir)
    return reliability.travel_time_reliability(_eligible_full(readings, calendar, profile))


def count_level_shifts(spark: SparkSession, tables_dir: str,
                       profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The date at which each station key's daily count shifted most."""
    return reliability.count_level_shifts(_station_days(spark, tables_dir, profile))


def corridor_flow_balance(spark: SparkSession, tables_dir: str,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Typical mainline counts against the previous station's and the ramps between them."""
    return reliability.corridor_flow_balance(summary_with_location(spark, tables_dir, profile))


def _corridor_speeds(spark: SparkSession, tables_dir: str,
                     profile: Profile) -> tuple[DataFrame, DataFrame]:
    """Speeds by station and slot, and the stations of each corridor."""
    return (corridors.slot_speeds(_valid_full(spark, tables_dir, profile), profile),
            corridors.corridor_stations(station_meta_current(spark, tables_dir)))


def corridor_trip_times(spark: SparkSession, tables_dir: str,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """How long a drive along each freeway takes, for every departure time."""
    def store(df: DataFrame) -> DataFrame:
        return materialize(spark, df, scratch_dir(spark, "corridor-trips"))

    return corridors.corridor_trip_times(*_corridor_speeds(spark, tables_dir, profile), store,
                                         profile)


def bottleneck_episodes(spark: SparkSession, tables_dir: str,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Where and when traffic queues at one station while it runs freely at the next."""
    return corridors.bottleneck_episodes(*_corridor_speeds(spark, tables_dir, profile), profile)


# --- modelling ----------------------------------------------------------------------------

def interpolated_station_days(spark: SparkSession, tables_dir: str,
                              profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Complete station-days after filling gaps of one or two slots."""
    return modeling.interpolated_station_days(
        pipeline.eligible(*_inputs(spark, tables_dir), profile), profile)


def station_profile_clusters(spark: SparkSession, tables_dir: str,
                             profile: Profile = DEFAULT_PROFILE, k: int = 4) -> DataFrame:
    """Stations grouped by the shape of their period shares (k-means).

    The shares are stored first, because k-means reads them many times.
    """
    shares = materialize(spark, period_shares(spark, tables_dir, profile),
                         scratch_dir(spark, "period-shares"))
    return modeling.station_profile_clusters(shares, k=k)


def daily_count_forecast(spark: SparkSession, tables_dir: str,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Next eligible weekday and a forecast of its daily count per station key."""
    readings, calendar = _inputs(spark, tables_dir)
    days = pipeline.station_days(readings, calendar, profile)
    return modeling.daily_count_forecast(days, hol.holiday_dates(calendar), profile)
