"""Station metadata history upsert and the partitioned station-day store."""

from __future__ import annotations

import datetime as dt

import pytest

from stationcounts.operators.metadata import (
    history_with_snapshots,
    station_meta_history,
    upsert_history,
)
from stationcounts.plans import jobs
from stationcounts.schemas import STATION_META_SCHEMA


def snapshot(station, day, length, name, lanes=3):
    return (station, day, 101, "N", 4, 85, None, "R12.300", 12.3, 37.1, -121.9, length, "ML",
            lanes, name)


def test_history_versions_and_upsert(spark):
    first = [snapshot(1, dt.date(2025, 8, 15), 1.0, "N OF ELM  ST"),
             snapshot(1, dt.date(2025, 8, 15), 1.0, "N OF ELM  ST"),   # a copy
             snapshot(2, dt.date(2025, 8, 15), None, "RAMP")]
    later = [snapshot(1, dt.date(2025, 10, 1), 1.0, "n of Elm St"),    # name only
             snapshot(1, dt.date(2025, 11, 1), 1.5, "N of Elm St"),    # length changes
             snapshot(2, dt.date(2025, 10, 1), None, "RAMP ")]
    full = station_meta_history(spark.createDataFrame(first + later, STATION_META_SCHEMA))
    rows = {(r.station, r.valid_from): r for r in full.collect()}
    assert sorted(rows) == [(1, dt.date(2025, 8, 15)), (1, dt.date(2025, 11, 1)),
                            (2, dt.date(2025, 8, 15))]
    v1 = rows[(1, dt.date(2025, 8, 15))]
    assert v1.valid_to == dt.date(2025, 11, 1) and not v1.is_current
    assert v1.station_name == "n of Elm St"
    assert rows[(1, dt.date(2025, 11, 1))].is_current and rows[(2, dt.date(2025, 8, 15))].is_current
    stored = history_with_snapshots(spark.createDataFrame(first, STATION_META_SCHEMA))
    merged = upsert_history(stored, spark.createDataFrame(later, STATION_META_SCHEMA))
    assert sorted(merged.drop("snapshots").collect()) == sorted(full.collect())


def test_stored_history_is_the_same_for_every_order_of_arrival(spark):
    """A station with lengths 1, 2, 1, 1 and another that never changes; values are made up."""
    deliveries = [[snapshot(1, dt.date(2025, month, 1), length, f"name {month}"),
                   snapshot(2, dt.date(2025, month, 1), None, "RAMP")]
                  for month, length in [(6, 1.0), (7, 2.0), (8, 1.0), (9, 1.0)]]
    rows = [row for part in deliveries for row in part]
    full = sorted(station_meta_history(
        spark.createDataFrame(rows, STATION_META_SCHEMA)).collect())
    assert len(full) == 4
    for order in [(3, 0, 2, 1), (0, 2, 3, 1), (1, 3, 1, 0, 2)]:
        history = history_with_snapshots(spark.createDataFrame([], STATION_META_SCHEMA))
        for i in order:
            history = upsert_history(history, spark.createDataFrame(
                deliveries[i], STATION_META_SCHEMA))
        assert sorted(history.drop("snapshots").collect()) == full


def test_partitioned_store_reads_back_and_prunes_months(spark, sf01):
    stored = jobs.partitioned_station_days(spark, sf01)
    plain = jobs.station_days(spark, sf01)
    assert sorted(stored.collect()) == sorted(plain.collect())
    assert stored.dtypes == plain.dtypes
    october = stored.filter("month_number = 10")
    plan = october._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_number" in plan
    assert october.count() == plain.filter("month_number = 10").count()
