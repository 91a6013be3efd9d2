"""Wall-clock time derivations on ``TIMESTAMP_NTZ`` readings.

All of these are built-in Column expressions, so they stay inside whole-stage code
generation. Only dates are ever formatted: formatting a timestamp would go through the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcounts.profile import DEFAULT_PROFILE, MINUTES_PER_DAY, Profile


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: str | Column = "timestamp") -> Column:
    """The calendar date of a reading."""
    return F.to_date(_col(ts))


def minute_of_day(ts: str | Column = "timestamp") -> Column:
    """Minutes since midnight, 0-1439; seconds and fractions are ignored."""
    ts = _col(ts)
    return F.hour(ts) * 60 + F.minute(ts)


def service_date(ts: str | Column = "timestamp", profile: Profile = DEFAULT_PROFILE) -> Column:
    """The service day a reading belongs to: readings before the day start count for the
    previous date, so 2025-09-04 01:00 belongs to 2025-09-03.

    Wall-clock arithmetic on ``TIMESTAMP_NTZ`` (no zone, so no daylight-saving shift):
    the date of the timestamp moved back by the day start.
    """
    ts = _col(ts)
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(profile.day_start_minute))
    return F.to_date(ts - shift)


def time_period(
    minute: str | Column | None = None,
    profile: Profile = DEFAULT_PROFILE,
    ts: str | Column = "timestamp",
) -> Column:
    """Upper-case period label of a minute of day; the last period wraps midnight."""
    m = minute_of_day(ts) if minute is None else _col(minute)
    offset = F.pmod(m - profile.day_start_minute, F.lit(MINUTES_PER_DAY))
    periods = profile.periods
    label: Column | None = None
    # Walk the periods from the last one back, so each test only needs a lower bound.
    for p in reversed(periods[1:]):
        bound = profile.offset(p.start_minute)
        label = (F.when(offset >= bound, F.lit(p.label)) if label is None
                 else label.when(offset >= bound, F.lit(p.label)))
    first = F.lit(periods[0].label)
    return first if label is None else label.otherwise(first)


def period_index(
    minute: str | Column | None = None,
    profile: Profile = DEFAULT_PROFILE,
    ts: str | Column = "timestamp",
) -> Column:
    """Position (0, 1, ...) of a minute's period in the profile's period list; integer
    comparisons are cheaper than label comparisons inside the rollup's aggregates."""
    m = minute_of_day(ts) if minute is None else _col(minute)
    offset = F.pmod(m - profile.day_start_minute, F.lit(MINUTES_PER_DAY))
    periods = profile.periods
    index: Column | None = None
    for i in range(len(periods) - 1, 0, -1):
        bound = profile.offset(periods[i].start_minute)
        index = (F.when(offset >= bound, F.lit(i)) if index is None
                 else index.when(offset >= bound, F.lit(i)))
    return F.lit(0) if index is None else index.otherwise(F.lit(0))


def calendar_fields(date: str | Column = "service_date") -> dict[str, Column]:
    """Year, month number, English month name and weekday name of a date."""
    d = _col(date)
    return {
        "year": F.year(d),
        "month_number": F.month(d),
        "month": F.date_format(d, "MMMM"),
        "day_of_week": F.date_format(d, "EEEE"),
    }


def iso_weekday(date: str | Column = "service_date") -> Column:
    """ISO day number: Monday 1 ... Sunday 7."""
    return F.weekday(_col(date)) + 1


def in_window(date: str | Column = "service_date", profile: Profile = DEFAULT_PROFILE) -> Column:
    """True when a date falls in the profile's year and months."""
    d = _col(date)
    return (F.year(d) == profile.year) & F.month(d).isin(list(profile.months))


def months_contiguous(profile: Profile = DEFAULT_PROFILE) -> bool:
    """True when the window's months form one run, so that the raw timestamp range of
    ``window_timestamp_filter`` already selects exactly the window's service dates."""
    months = sorted(set(profile.months))
    return months == list(range(months[0], months[-1] + 1))


def is_weekday(date: str | Column = "service_date", profile: Profile = DEFAULT_PROFILE) -> Column:
    return iso_weekday(date).isin(list(profile.weekdays))


def window_timestamp_filter(
    ts: str | Column = "timestamp", profile: Profile = DEFAULT_PROFILE
) -> Column:
    """A raw timestamp range implied by the window; it reaches the Parquet scan, unlike a
    filter on the derived service date."""
    lo, hi = profile.timestamp_range
    ts = _col(ts)
    return (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))


_EPOCH_DATE = dt.date(1970, 1, 1)
_MICROS_PER_DAY = 86_400_000_000


def micros_of_day(ts: str | Column = "timestamp") -> Column:
    """Microseconds since midnight of a wall-clock timestamp.

    Built from the time fields, which read ``TIMESTAMP_NTZ`` without any zone; casts to a
    zoned timestamp (and ``timestamp_diff``) would shift with the session time zone.
    """
    ts = _col(ts)
    secs = F.date_part(F.lit("SECOND"), ts)
    return (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (secs * 1_000_000).cast("long"))


def ntz_micros(ts: str | Column = "timestamp") -> Column:
    """Microseconds of a wall-clock timestamp since 1970-01-01 00:00, zone-free."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DATE)).cast("long")
    return days * _MICROS_PER_DAY + micros_of_day(ts)


def on_grid(ts: str | Column = "timestamp", profile: Profile = DEFAULT_PROFILE) -> Column:
    """True when a timestamp is a whole multiple of the reading interval."""
    return micros_of_day(ts) % F.lit(profile.interval_minutes * 60 * 1_000_000) == 0


def truncate_to(ts: str | Column, step_minutes: int) -> Column:
    """The timestamp truncated down to a multiple of ``step_minutes`` (which divides a day),
    as midnight plus a whole number of steps: zone-free."""
    ts = _col(ts)
    minutes = F.hour(ts) * 60 + F.minute(ts)
    floored = minutes - F.pmod(minutes, F.lit(step_minutes))
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), floored)


def grid_slot(ts: str | Column = "timestamp", profile: Profile = DEFAULT_PROFILE) -> Column:
    """The timestamp truncated down to the reading grid."""
    return truncate_to(ts, profile.interval_minutes)


def add_minutes(ts: str | Column, minutes) -> Column:
    """Wall-clock timestamp plus a whole number of minutes (a column or an int)."""
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), m)


def day_start(date: str | Column, profile: Profile = DEFAULT_PROFILE, days: int = 0) -> Column:
    """Wall-clock start of the service day ``date`` (shifted by ``days``)."""
    d = _col(date)
    if days:
        d = F.date_add(d, days)
    return (d.cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(profile.day_start_minute))).cast("timestamp_ntz")


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (both wall-clock timestamps)."""
    return (ntz_micros(later) - ntz_micros(earlier)) / F.lit(3_600_000_000.0)


def week_start(date: str | Column) -> Column:
    """Monday of the ISO week of a date."""
    d = _col(date)
    return F.date_sub(d, F.weekday(d))
