"""The analysis profile: every rule constant of the weekday-count pipeline in one place.

A service day runs from ``day_start_minute`` to the same clock time the next morning and is
cut into named periods. Readings arrive every ``interval_minutes``; the number of readings a
complete day or period must hold is derived from the period lengths, never typed twice.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

MINUTES_PER_DAY = 1440


@dataclass(frozen=True)
class Period:
    """One time-of-day period of the service day."""

    name: str  # lower-case column suffix, e.g. "ea"
    start_minute: int  # minutes after midnight, 0-1439
    expected: int  # readings a complete period holds

    @property
    def label(self) -> str:
        """Upper-case label used in reading-level output, e.g. "EA"."""
        return self.name.upper()


@dataclass(frozen=True)
class Profile:
    """Calendar window, day model and ingest folders of one analysis.

    The defaults describe September and October 2025 with five-minute readings and the
    periods EA 03:00, AM 06:00, MD 09:00, PM 15:30 and EV 19:00 (EV wraps midnight).
    """

    day_start_minute: int = 180
    interval_minutes: int = 5
    period_starts: tuple[tuple[str, int], ...] = (
        ("ea", 180),
        ("am", 360),
        ("md", 540),
        ("pm", 930),
        ("ev", 1140),
    )
    year: int = 2025
    months: tuple[int, ...] = (9, 10)
    # ISO day numbers that count as weekdays: Monday 1 ... Friday 5.
    weekdays: tuple[int, ...] = (1, 2, 3, 4, 5)
    # Delivery folders the ingest streams, relative to the feed root.
    ingest_folders: tuple[str, ...] = ("station_5min/2025/09", "station_5min/2025/10")
    analysis_label: str = "September-October 2025"

    def __post_init__(self) -> None:
        if MINUTES_PER_DAY % self.interval_minutes:
            raise ValueError("interval_minutes must divide a day")
        if not self.period_starts:
            raise ValueError("at least one period is required")
        offsets = [self.offset(start) for _, start in self.period_starts]
        if offsets[0] != 0:
            raise ValueError("the first period must start at day_start_minute")
        if offsets != sorted(offsets) or len(set(offsets)) != len(offsets):
            raise ValueError("periods must be in day order without repeats")
        for name, start in self.period_starts:
            if (start - self.day_start_minute) % self.interval_minutes:
                raise ValueError(f"period {name} does not start on the reading grid")
        names = [name for name, _ in self.period_starts]
        if "day" in names or len(set(names)) != len(names):
            raise ValueError("period names must be unique and not 'day'")

    def offset(self, minute: int) -> int:
        """Minutes since the start of the service day for a clock minute."""
        return (minute - self.day_start_minute) % MINUTES_PER_DAY

    @property
    def periods(self) -> tuple[Period, ...]:
        out = []
        bounds = [self.offset(s) for _, s in self.period_starts] + [MINUTES_PER_DAY]
        for i, (name, start) in enumerate(self.period_starts):
            length = bounds[i + 1] - bounds[i]
            out.append(Period(name, start, length // self.interval_minutes))
        return tuple(out)

    @property
    def period_names(self) -> tuple[str, ...]:
        return tuple(p.name for p in self.periods)

    @property
    def readings_per_day(self) -> int:
        return MINUTES_PER_DAY // self.interval_minutes

    @property
    def measures(self) -> tuple[str, ...]:
        """Suffixes of the day and period measures: "day" first, then the periods."""
        return ("day",) + self.period_names

    def expected(self, measure: str) -> int:
        if measure == "day":
            return self.readings_per_day
        return {p.name: p.expected for p in self.periods}[measure]

    def start_minute(self, measure: str) -> int:
        if measure == "day":
            return self.day_start_minute
        return {p.name: p.start_minute for p in self.periods}[measure]

    @property
    def first_date(self) -> dt.date:
        return dt.date(self.year, min(self.months), 1)

    @property
    def last_date(self) -> dt.date:
        month = max(self.months)
        return dt.date(self.year, month, calendar.monthrange(self.year, month)[1])

    @property
    def timestamp_range(self) -> tuple[dt.datetime, dt.datetime]:
        """Half-open wall-clock range holding every reading of the window's service dates.

        Filtering on it lets the Parquet scan skip row groups; the exact rule is still
        applied to the derived service date.
        """
        start = dt.datetime.combine(self.first_date, dt.time()) + dt.timedelta(
            minutes=self.day_start_minute
        )
        end = dt.datetime.combine(self.last_date + dt.timedelta(days=1), dt.time()) + (
            dt.timedelta(minutes=self.day_start_minute)
        )
        return start, end


DEFAULT_PROFILE = Profile()

# Station key: the six reading attributes a station-day and a summary row are grouped by.
STATION_KEY = (
    "station",
    "district",
    "freeway",
    "direction_of_travel",
    "lane_type",
    "station_length",
)
