"""The weekday-count pipeline as composable DataFrame plans.

readings -> valid -> eligible (window, weekdays, holidays) -> candidate station-days
-> complete station-days -> station summary.
Each function returns a lazy DataFrame; nothing runs until the caller writes or collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from stationcounts.operators.calendar import eligible_readings
from stationcounts.operators.cleaning import valid_readings
from stationcounts.operators.rollup import candidate_station_days, complete_days
from stationcounts.operators.summary import station_summary
from stationcounts.profile import DEFAULT_PROFILE, Profile
from stationcounts.sources.readings import ingested_rows


def eligible(readings: DataFrame, calendar: DataFrame, profile: Profile = DEFAULT_PROFILE,
             all_folders: bool = False, weekdays_only: bool = True,
             exclude_holiday_dates: bool = True) -> DataFrame:
    rows = readings if all_folders else ingested_rows(readings, profile)
    return eligible_readings(valid_readings(rows), calendar, profile,
                             weekdays_only=weekdays_only,
                             exclude_holiday_dates=exclude_holiday_dates)


def candidates(readings: DataFrame, calendar: DataFrame, profile: Profile = DEFAULT_PROFILE,
               **kw) -> DataFrame:
    return candidate_station_days(eligible(readings, calendar, profile, **kw), profile)


def station_days(readings: DataFrame, calendar: DataFrame, profile: Profile = DEFAULT_PROFILE,
                 observation: Observation | None = None, **kw) -> DataFrame:
    """Complete non-holiday weekday station-days of the window."""
    return complete_days(candidates(readings, calendar, profile, **kw), profile, observation)


def summary(readings: DataFrame, calendar: DataFrame,
            profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return station_summary(station_days(readings, calendar, profile), profile)
