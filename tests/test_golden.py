"""Hand-computed cases of the weekday pipeline."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import calendar_frame, day_slots, frame, full_day, reading

from stationcounts.plans import pipeline

WED = dt.date(2025, 9, 3)
THU = dt.date(2025, 9, 4)


def summary_of(spark, rows, calendar=None):
    cal = calendar if calendar is not None else calendar_frame(spark)
    return pipeline.summary(frame(spark, rows), cal).collect()


def days_of(spark, rows):
    return pipeline.station_days(frame(spark, rows), calendar_frame(spark)).collect()


def test_weighting_g1(spark):
    rows = full_day(WED, flow=10.0, samples=10) + full_day(THU, flow=20.0, samples=30)
    (s,) = summary_of(spark, rows)
    assert (s.count_day, s.count_ea, s.count_am, s.count_md, s.count_pm, s.count_ev) == (
        5040, 630, 630, 1365, 735, 1680)
    assert s.number_of_weekdays == 2
    assert s.analysis_period == "September-October 2025"
    assert (s.first_service_date, s.last_service_date) == (WED, THU)


def test_separate_weights_g2(spark):
    def thu_samples(ts):
        return 30 if 180 <= ts.hour * 60 + ts.minute < 360 else 10

    rows = full_day(WED, flow=10.0, samples=10) + full_day(THU, flow=20.0, samples=thu_samples)
    (s,) = summary_of(spark, rows)
    assert (s.count_ea, s.count_am, s.count_md, s.count_pm, s.count_ev) == (
        630, 540, 1170, 630, 1440)
    assert s.count_day == 4480


def test_rounding_half_away_from_zero_g3(spark):
    ea = dt.datetime(2025, 9, 3, 4, 0)

    def flow_a(ts):
        return 2.0 if ts == ea else 0.0

    def flow_b(ts):
        return 3.0 if ts == ea + dt.timedelta(days=1) else 0.0

    rows = full_day(WED, flow=flow_a) + full_day(THU, flow=flow_b)
    (s,) = summary_of(spark, rows)
    assert s.count_ea == 3 and s.count_day == 3
    assert (s.count_am, s.count_md, s.count_pm, s.count_ev) == (0, 0, 0, 0)


def test_service_date_and_periods(spark):
    from stationcounts.operators.calendar import reading_time_fields
    clock = ["02:55", "03:00", "05:55", "06:00", "08:55", "09:00", "15:25", "15:30", "18:55",
             "19:00", "00:00"]
    want = ["EV", "EA", "EA", "AM", "AM", "MD", "MD", "PM", "PM", "EV", "EV"]
    rows = [reading(dt.datetime.combine(THU, dt.time.fromisoformat(c))) for c in clock]
    got = {r.timestamp.strftime("%H:%M"): r for r in reading_time_fields(frame(spark, rows)).collect()}
    assert [got[c].time_period for c in clock] == want
    early = got["00:00"]
    assert early.service_date == WED and early.day_of_week == "Wednesday"
    assert early.month == "September" and early.minute_of_day == 0


def test_calendar_rules_use_service_date(spark):
    from stationcounts.plans.pipeline import eligible
    times = [dt.datetime(2025, 9, 6, 1, 0),   # Saturday 01:00 counts as Friday: kept
             dt.datetime(2025, 9, 8, 1, 0),   # Monday 01:00 is Sunday: dropped
             dt.datetime(2025, 9, 3, 1, 0),   # service date 2 September, a holiday: dropped
             dt.datetime(2025, 10, 13, 1, 0),  # service date Sunday 12 October: dropped
             dt.datetime(2025, 10, 15, 3, 0),  # Wednesday: kept
             dt.datetime(2025, 9, 1, 1, 0)]   # 31 August: outside the window
    out = eligible(frame(spark, [reading(t) for t in times]), calendar_frame(spark)).collect()
    assert sorted(r.timestamp for r in out) == [times[0], times[4]]


@pytest.mark.parametrize("change", ["missing", "samples0", "samplesnull", "flownull",
                                    "stationnull", "tsnull"])
def test_one_bad_reading_loses_the_day(spark, change):
    rows = full_day(WED)
    r = list(rows[100])
    if change == "missing":
        rows.pop(100)
    else:
        idx = {"samples0": (7, 0), "samplesnull": (7, None), "flownull": (9, None),
               "stationnull": (1, None), "tsnull": (0, None)}[change]
        r[idx[0]] = idx[1]
        rows[100] = tuple(r)
    assert days_of(spark, rows) == []


def test_zero_negative_flow_and_missing_percent_keep_the_day(spark):
    rows = full_day(WED, pct=None)
    rows[5] = reading(rows[5][0], flow=0.0, pct=None)
    rows[6] = reading(rows[6][0], flow=-5.0, pct=None)
    (d,) = days_of(spark, rows)
    assert d.count_day == 10.0 * 286 - 5.0
    assert d.average_percent_observed is None and d.minimum_percent_observed is None


def test_duplicate_reading_is_counted_twice(spark):
    rows = full_day(WED)
    eight = dt.datetime(2025, 9, 3, 8, 0)
    rows.append(reading(eight))
    (d,) = days_of(spark, rows)
    assert (d.periods_day, d.count_day, d.count_am) == (288, 2890.0, 370.0)


def test_extra_off_grid_reading_drops_the_day_but_a_moved_one_does_not(spark):
    extra = full_day(WED) + [reading(dt.datetime(2025, 9, 3, 8, 2))]
    assert days_of(spark, extra) == []
    moved = [reading(dt.datetime(2025, 9, 3, 8, 2)) if r[0] == dt.datetime(2025, 9, 3, 8, 0)
             else r for r in full_day(WED)]
    assert len(days_of(spark, moved)) == 1


def test_attribute_change_splits_the_day(spark):
    rows = [reading(ts, length=1.0 if ts.hour < 12 or ts.hour < 3 else 2.0)
            for ts in day_slots(WED)]
    assert days_of(spark, rows) == []
    two = full_day(WED, length=1.0) + full_day(THU, length=2.0)
    assert len(summary_of(spark, two)) == 2
    nulls = full_day(WED, length=None)
    assert len(days_of(spark, nulls)) == 1


def test_output_schemas(spark):
    rows = full_day(WED)
    days = pipeline.station_days(frame(spark, rows), calendar_frame(spark))
    types = dict(days.dtypes)
    assert len(days.columns) == 33
    assert types["samples_day"] == "bigint" and types["samples_ea"] == "double"
    assert types["first_timestamp"] == "timestamp_ntz" and types["year"] == "int"
    assert "analysis_period" not in days.columns
    s = pipeline.summary(frame(spark, rows), calendar_frame(spark))
    assert len(s.columns) == 17 and dict(s.dtypes)["count_day"] == "bigint"


def test_both_months_pool_and_stations_without_complete_days_vanish(spark):
    rows = full_day(WED) + full_day(dt.date(2025, 10, 1))
    rows += [r for r in full_day(WED, station=2)][:-1]
    (s,) = summary_of(spark, rows)
    assert s.station == 1 and s.number_of_weekdays == 2


def test_friday_31_october_needs_november_readings(spark):
    rows = full_day(dt.date(2025, 10, 31))
    october_only = [r for r in rows if r[0].month == 10]
    candidates = pipeline.candidates(frame(spark, october_only), calendar_frame(spark),
                                     all_folders=True).collect()
    (c,) = candidates
    assert (c.periods_day, c.periods_ev) == (252, 60)
    assert len(pipeline.station_days(frame(spark, rows), calendar_frame(spark),
                                     all_folders=True).collect()) == 1


def test_nan_flow_passes_validity_and_fails_the_cast_under_ansi(spark):
    rows = full_day(WED)
    rows[10] = reading(rows[10][0], flow=float("nan"))
    (d,) = days_of(spark, rows)
    assert d.count_day != d.count_day
    with pytest.raises(Exception):
        summary_of(spark, rows)


def test_vehicle_miles_and_delay(spark):
    from stationcounts.operators.performance import delay_daily, vmt_daily
    from stationcounts.operators.calendar import eligible_readings
    from stationcounts.operators.cleaning import valid_full_readings
    from stationcounts.schemas import READING_COLUMNS
    rows = full_day(WED, flow=10.0, length=2.0, speed=30.0)
    rows += full_day(WED, flow=10.0, length=None, speed=30.0, station=2, lane_type="OR")
    readings = frame(spark, rows)
    days = pipeline.station_days(readings, calendar_frame(spark))
    (v,) = vmt_daily(days).collect()
    assert (v.stations, v.vehicle_miles, v.miles_covered) == (1, 2880.0 * 2.0, 2.0)
    full = eligible_readings(valid_full_readings(readings), calendar_frame(spark),
                             columns=READING_COLUMNS)
    (d,) = delay_daily(full).collect()
    # Each reading: 10 vehicles x 2 miles x (1/30 - 1/60) h = 1/3 vehicle-hour; 288 readings.
    assert abs(d.vehicle_hours_delay - 96.0) < 1e-9
    assert (d.slow_readings, d.speed_readings) == (288, 288)


def test_guard_decides_per_average_and_gives_null_without_error(spark):
    from stationcounts.operators.summary import station_summary
    rows = full_day(WED)
    rows.pop(100)  # one MD reading (09:00 + 140 min) missing: the day and MD fail their guard
    cands = pipeline.candidates(frame(spark, rows), calendar_frame(spark))
    (s,) = station_summary(cands).collect()
    assert s.count_day is None and s.count_md is None
    assert (s.count_ea, s.count_am, s.count_pm, s.count_ev) == (360, 360, 420, 960)
    assert s.number_of_weekdays == 1
