"""The change feed between two refreshes on a small hand-worked input."""

from __future__ import annotations

import datetime as dt

from builders import calendar_frame, day_slots, frame, full_day, reading

from stationcounts.operators import calendar, changes, cleaning
from stationcounts.schemas import READING_COLUMNS

WED = dt.date(2025, 9, 3)
LATE = dt.datetime(2025, 10, 20)


def test_late_files_add_change_and_remove_station_days(spark):
    slots = day_slots(WED)
    rows = [r for station in (1, 2, 4) for r in full_day(WED, station=station)]
    rows += [reading(ts, station=3) for ts in slots[1:]]
    rows += [reading(slots[5], station=2, landed_at=LATE),  # a repeat: flow adds again
             reading(slots[0], station=3, landed_at=LATE),  # the missing slot
             reading(slots[5] + dt.timedelta(minutes=2), station=4, landed_at=LATE)]  # off grid
    eligible = calendar.eligible_readings(cleaning.valid_full_readings(frame(spark, rows)),
                                          calendar_frame(spark), columns=READING_COLUMNS)
    versions = changes.station_day_versions(eligible, "2025-10-15 00:00:00")
    got = {r.station: (r.change, r.count_day_before, r.count_day_after)
           for r in changes.station_days_changes(versions).collect()}
    assert got == {2: ("changed", 2880.0, 2890.0), 3: ("added", None, 2880.0),
                   4: ("removed", 2880.0, None)}
