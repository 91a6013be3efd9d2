"""Trips and jams on a made-up road with three stations."""

from __future__ import annotations

import datetime as dt

import pytest

from stationcounts.operators.corridors import (
    bottleneck_episodes,
    corridor_stations,
    corridor_trip_times,
)

NOON = dt.datetime(2025, 9, 3, 12)


def road(spark, direction, postmiles):
    rows = [(i + 1, 5, direction, "ML", float(p)) for i, p in enumerate(postmiles)]
    rows += [(90, 5, direction, "OR", 1.0), (91, 6, "N", "ML", 1.0), (92, 5, direction, "ML", None)]
    return corridor_stations(spark.createDataFrame(
        rows, "station long, freeway int, direction string, lane_type string, abs_postmile double"))


def speeds(spark, rows):
    return spark.createDataFrame([(s, NOON + dt.timedelta(minutes=m), float(v))
                                  for s, m, v in rows],
                                 "station long, slot timestamp_ntz, speed double")


@pytest.mark.parametrize("direction, postmiles", [("N", (10, 15, 21)), ("W", (21, 16, 10))])
def test_a_trip_meets_the_speeds_of_its_own_time(spark, direction, postmiles):
    # 5 miles at 60 mph, then 6 miles at the speed of 30 that holds five minutes later.
    found = speeds(spark, [(1, 0, 60), (2, 0, 10), (2, 5, 30), (1, 10, 50),
                           (1, 710, 20), (2, 725, 60), (1, 715, 0.05), (2, 6715, 6)])
    trips = {int((r.departure - NOON).total_seconds() / 60): r for r in corridor_trip_times(
        found, road(spark, direction, postmiles), lambda df: df).collect()}
    assert {k: r.trip_seconds for k, r in trips.items()} == {
        0: 1020, 10: None, 710: 900 + 360, 715: 360000 + 3600}
    assert {(r.from_station, r.to_station, r.miles) for r in trips.values()} == {(1, 3, 11.0)}


def test_jams_last_across_midnight_and_end_at_gaps(spark):
    jam = [715, 720, 725, 730, 735, 740]
    short = [0, 5, 10, 15, 25, 30]
    rows = [(1, m, 30 - m / 100) for m in jam + short] + [(2, m, 55) for m in jam + short]
    rows += [(1, 745, 39), (2, 745, 58), (3, 715, 10)]       # 19 mph apart; nothing ahead
    (row,) = bottleneck_episodes(speeds(spark, rows), road(spark, "N", (10, 15, 21))).collect()
    assert (row.from_station, row.to_station, row.slots) == (1, 2, 6)
    assert row.started_at == NOON + dt.timedelta(minutes=715)
    assert row.ended_at == NOON + dt.timedelta(minutes=745)
    assert row.lowest_speed == pytest.approx(22.6)
