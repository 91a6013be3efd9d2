"""Small reading tables built by the tests themselves (station, day and value rules are
made up for the tests)."""

from __future__ import annotations

import datetime as dt

from stationcounts.schemas import READINGS_SCHEMA

FIVE = dt.timedelta(minutes=5)


def day_slots(service_date: dt.date):
    """The 288 grid timestamps of a service day, 03:00 to 02:55 the next morning."""
    start = dt.datetime.combine(service_date, dt.time(3, 0))
    return [start + i * FIVE for i in range(288)]


def reading(ts, station=1, flow=10.0, samples=10, pct=100.0, length=1.0, district=4,
            freeway=101, direction="N", lane_type="ML",
            source_file="station_5min/2025/09/d04_station_5min_2025_09_03_c000.parquet",
            landed_at=None, lane_flows=None, speed=None, occupancy=None):
    landed = landed_at or (ts.replace(hour=7, minute=0, second=0, microsecond=0)
                           + dt.timedelta(days=1) if ts else dt.datetime(2025, 9, 30))
    return (ts, station, district, freeway, direction, lane_type, length, samples, pct, flow,
            occupancy, speed, lane_flows, None, source_file, landed)


def full_day(service_date: dt.date, flow=10.0, samples=10, **kw):
    """One complete station-day; ``flow`` and ``samples`` may be callables of the slot."""
    rows = []
    for ts in day_slots(service_date):
        f = flow(ts) if callable(flow) else flow
        s = samples(ts) if callable(samples) else samples
        rows.append(reading(ts, flow=f, samples=s, **kw))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def calendar_frame(spark, dates=("2025-09-01", "2025-09-02", "2025-10-13", "2025-10-14",
                                 "2025-04-18", "2025-04-18")):
    names = ["Labor Day", "Labor Day", "Columbus Day", "Columbus Day", "Good Friday",
             "Good Friday"]
    types = ["Actual", "Residual", "Actual", "Residual", "Residual", "Actual"]
    rows = list(zip(dates, names[:len(dates)], types[:len(dates)]))
    return spark.createDataFrame(rows, "holiday_date string, holiday_name string, holiday_type string")
