"""Tables that streams keep: distinct readings, final hours, and station-days that outlive the
readings behind them. All stations, dates and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import shutil
import tempfile

import pytest
from builders import calendar_frame, frame, full_day, reading
from test_streaming import layout, sep, write_file  # noqa: F401

from stationcounts.plans import pipeline, refresh
from stationcounts.streaming import distinct
from stationcounts.streaming import ingest as ing
from stationcounts.streaming.distinct import DistinctReadings
from stationcounts.streaming.totals import HourlyWindows

WED = dt.date(2025, 9, 3)
START = dt.datetime(2025, 9, 3, 8)


def landed(days: float, name: str, **kw):
    return reading(START, source_file=name, landed_at=START + dt.timedelta(days=days), **kw)


def first_copies(rows, memory: dt.timedelta) -> list:
    """The kept rows, found by walking through all rows in the order of landing."""
    last, kept = {}, []
    for row in sorted(rows, key=lambda r: (r[15], r[14])):
        key = repr(row[:10])
        if row[0] and row[1] and key in last and row[15] <= last[key] + memory:
            continue
        last[key] = row[15]
        kept.append((*row[:10], *row[14:]))
    return sorted(map(repr, kept))


def test_distinct_readings_equal_a_walk_through_all_rows(spark):
    pick = random.Random(3)
    days = sorted(pick.choice([0, 1, 5, 30, 31, 36, 62, 70, 101]) for _ in range(120))
    rows = [landed(day, f"file_{pick.randrange(3)}", station=pick.choice([1, 2, None]),
                   flow=pick.choice([5.0, float("nan"), None])) for day in days]
    memory = dt.timedelta(days=30)
    table = DistinctReadings(spark, tempfile.mkdtemp(prefix="distinct-test-"), memory)
    cuts = [0, days.index(5), days.index(31), days.index(70), len(rows)]
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        table.add(frame(spark, rows[start:end]), number)
    table.add(frame(spark, rows[cuts[-2]:]), len(cuts) - 2)   # a batch that is run again
    assert sorted(repr(tuple(r)) for r in table.read().collect()) == first_copies(rows, memory)


def test_copies_that_land_close_together_are_not_walked_through(spark, monkeypatch):
    monkeypatch.delattr(distinct, "kept_copies")
    table = DistinctReadings(spark, tempfile.mkdtemp(prefix="distinct-test-"), dt.timedelta(days=30))
    table.add(frame(spark, [landed(2, "b"), landed(1, "c"), landed(1, "a"), landed(1, "a")]), 0)
    table.add(frame(spark, [landed(9, "d"), landed(9, "d", station=2)]), 1)
    assert sorted((r.station, r.source_file) for r in table.read().collect()) == [(1, "a"), (2, "d")]


def test_hours_are_published_once_when_final(spark):
    root = tempfile.mkdtemp(prefix="hours-test-")

    def hours():
        return HourlyWindows(spark, root, dt.timedelta(hours=48))

    def final():
        return {(r.district, r.window_start.hour): r[2:] for r in hours().read().collect()}

    hours().add(frame(spark, [landed(1, "a"), landed(1, "a", district=None)]), 0)
    assert final() == {}
    hours().add(frame(spark, [landed(2, "b", flow=7.0)]), 1)
    hours().add(frame(spark, [landed(2, "b", flow=7.0)]), 1)      # a batch that is run again
    assert final() == {}
    later = reading(START + dt.timedelta(days=4), landed_at=START + dt.timedelta(days=5))
    hours().add(frame(spark, [landed(3, "c", flow=99.0), later]), 2)
    done = {(4, 8): (17.0, 20, 2, 1), (None, 8): (10.0, 10, 1, 0)}
    assert final() == done
    # Seen after its turn: the published hour stays, and the row counts as late.
    hours().add(frame(spark, [landed(1, "d", flow=50.0)]), 3)
    done[4, 8] = (17.0, 20, 2, 2)
    assert final() == done
    hours().finish()
    found = hours().read().orderBy("window_start").collect()
    assert len(found) == 3 and found[-1].readings == 1 and found[-1].flow == 10.0


@pytest.mark.parametrize("compacted", [False, True])
def test_station_days_stay_right_after_their_readings_are_purged(spark, layout, compacted):  # noqa: F811
    calendar = calendar_frame(spark)
    thursday, friday = WED + dt.timedelta(days=1), WED + dt.timedelta(days=2)
    early = {"d04_a": full_day(WED, pct=80.0)[:-3], "d04_b": full_day(thursday),
             "d04_c": full_day(friday) + full_day(WED, station=2)}
    late = {"d04_d": full_day(WED, pct=None)[-3:], "d04_e": full_day(thursday)[:50],
            "d04_f": [reading(START + dt.timedelta(days=2, seconds=1))]}
    wh = tempfile.mkdtemp(prefix="wh-test-")

    def run():
        return refresh.refresh_station_days(spark, layout.feed_root, calendar, wh,
                                            keep_totals=True)

    for name, rows in early.items():
        write_file(layout.feed_root, sep(name), rows)
    assert run().count() == 3
    if compacted:
        ing.compact(spark, refresh.Warehouse(wh).layout(layout.feed_root))
    freed = refresh.purge_readings(spark, wh)
    assert freed and ing.read_ingested(
        spark, refresh.Warehouse(wh).layout(layout.feed_root)).count() == 0
    for folder in [layout.feed_root, *freed]:
        shutil.rmtree(folder)     # all written by this test
    for name, rows in late.items():
        write_file(layout.feed_root, sep(name), rows)
    found = run()
    rows = [r for part in (early | late).values() for r in part]
    expected = pipeline.station_days(frame(spark, rows), calendar, all_folders=True)
    assert sorted(found.collect()) == sorted(expected.collect())
    assert {(r.service_date, r.station) for r in found.collect()} == {
        (WED, 1), (WED, 2), (thursday, 1)}
    assert sorted(run().collect()) == sorted(expected.collect())
