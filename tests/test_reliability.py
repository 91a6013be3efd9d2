"""Hand-worked cases of the reliability reports. All readings are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import full_day, reading
from pyspark.sql import functions as F

from stationcounts.operators import reliability
from stationcounts.schemas import READINGS_SCHEMA

WED, THU = dt.date(2025, 9, 3), dt.date(2025, 9, 4)
KEY = ("station long, district int, freeway int, direction_of_travel string, lane_type string, "
       "station_length double")


def test_stuck_runs_stop_at_gaps_in_agreement_and_at_the_end_of_the_day(spark):
    flows = [7.0, 7.0, 7.0, 0.0, 0.0, 5.0, -1.0, 5.0, float("nan"), 5.0]
    varied = iter([*flows, *(float(i) for i in range(20, 298))])
    day = full_day(WED, flow=lambda ts: next(varied))
    rows = day + [day[0]] + full_day(THU, flow=0.0) + full_day(WED, station=2, flow=3.0)[:-1]
    rows.append(reading(day[20][0], flow=1.0))  # one timestamp with two flows
    found = reliability.stuck_detector_check(spark.createDataFrame(rows, READINGS_SCHEMA))
    assert [(r.service_date, r.longest_flat_run, r.longest_zero_run, r.negative_readings)
            for r in found.orderBy("service_date").collect()] == [(WED, 3, 2, 1), (THU, 0, 288, 0)]


def test_paces_are_those_of_readings_at_the_rank(spark):
    speeds = [60.0, 60.0, 30.0, 20.0, 10.0, None, 0.0, float("nan"), -5.0]
    rows = [(s, "AM", 1, None) for s in speeds] + [(50.0, "PM", 1, None)]
    df = spark.createDataFrame(rows, "avg_speed double, time_period string, station long, x int")
    df = df.selectExpr("*", *[f"CAST(NULL AS {p.split()[1]}) AS {p.split()[0]}"
                              for p in KEY.split(", ")[1:]])
    found = {r.time_period: (r.readings, r.median_pace, r.p80_pace, r.reliability)
             for r in reliability.travel_time_reliability(df).collect()}
    assert found == {"AM": (5, 2.0, 3.0, 1.5), "PM": (1, 1.2, 1.2, 1.0)}


def test_level_shift_splits_where_the_means_part(spark):
    counts = {1: [10.0, 10.0, 40.0, 40.0], 2: [5.0, 5.0, 5.0], 3: [9.0], 4: [10.0, 40.0, 10.0]}
    rows = [(s, 4, None, "N", "ML", None, WED + dt.timedelta(days=3 * i), c)
            for s, days in counts.items() for i, c in enumerate(days)]
    df = spark.createDataFrame(rows, KEY + ", service_date date, count_day double")
    found = {r.station: ((r.last_day_before - WED).days, (r.first_day_after - WED).days,
                         r.mean_before, r.mean_after, r.explained and round(r.explained, 9))
             for r in reliability.count_level_shifts(df).collect()}
    assert found == {1: (3, 6, 10.0, 40.0, 1.0), 2: (0, 3, 5.0, 5.0, None),
                     4: (0, 3, 10.0, 25.0, 0.25)}


@pytest.mark.parametrize("direction", ["N", "S"])
def test_ramps_count_between_the_stations_that_traffic_passes(spark, direction):
    rows = [(1, "ML", 1.0, 100, 1), (1, "ML", 1.0, 400, 2), (2, "ML", 5.0, 320, 5),
            (3, "ML", 9.0, 300, 5), (11, "OR", 1.0, 30, 5), (12, "OR", 5.0, 40, 5),
            (13, "FR", 3.0, 7, 5), (14, "HV", 3.0, 99, 5), (15, "FR", 9.0, 2, 5),
            (16, "ML", None, 1, 5)]
    df = spark.createDataFrame(rows, "station long, lane_type string, abs_postmile double, "
                                     "count_day long, number_of_weekdays long")
    df = df.withColumns({"freeway": F.lit(5), "direction_of_travel": F.lit(direction)})
    found = {r.from_station: (r.to_station, r.from_count, r.entering, r.leaving, r.imbalance)
             for r in reliability.corridor_flow_balance(df).collect()}
    assert found == ({1: (2, 300.0, 30.0, 7.0, -3.0), 2: (3, 320.0, 40.0, 0.0, -60.0)}
                     if direction == "N" else
                     {3: (2, 300.0, 0.0, 2.0, 22.0), 2: (1, 320.0, 40.0, 7.0, -53.0)})
