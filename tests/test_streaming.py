"""Streaming ingest, stateful totals and the refresh pipeline on a feed the test writes
(station, dates and values are made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import threading

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from builders import calendar_frame, full_day
from pyspark.sql import functions as F

from stationcounts.plans import refresh
from stationcounts.profile import DEFAULT_PROFILE
from stationcounts.schemas import READING_COLUMNS
from stationcounts.streaming import ingest as ing
from stationcounts.streaming import totals

WED = dt.date(2025, 9, 3)
ARROW = pa.schema([
    ("timestamp", pa.timestamp("us")), ("station", pa.int64()), ("district", pa.int32()),
    ("freeway", pa.int32()), ("direction_of_travel", pa.string()), ("lane_type", pa.string()),
    ("station_length", pa.float64()), ("samples", pa.int32()),
    ("percent_observed", pa.float64()), ("total_flow", pa.float64()),
    ("avg_occupancy", pa.float64()), ("avg_speed", pa.float64()),
    ("lane_flows", pa.list_(pa.float64())), ("lane_occupancy", pa.list_(pa.float64())),
    ("source_file", pa.string()), ("landed_at", pa.timestamp("us"))])


def write_file(feed: str, name: str, rows) -> None:
    fixed = [r[:14] + (name, r[15]) for r in rows]
    cols = list(zip(*fixed))
    table = pa.table({c: pa.array(list(v), ARROW.field(c).type)
                      for c, v in zip(READING_COLUMNS, cols)}, schema=ARROW)
    path = os.path.join(feed, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


@pytest.fixture()
def layout():
    root = tempfile.mkdtemp(prefix="feed-test-")
    return ing.IngestLayout(f"{root}/feed", f"{root}/readings", f"{root}/checkpoints")


def sep(name):
    return f"station_5min/2025/09/{name}.parquet"


def test_rerun_adds_nothing_and_new_files_arrive_once(spark, layout):
    day = full_day(WED)
    write_file(layout.feed_root, sep("d04_a"), day[:150])
    write_file(layout.feed_root, "station_5min/2025/08/d04_old.parquet", day[:10])
    assert ing.ingest(spark, layout).count() == 150
    assert ing.ingest(spark, layout).count() == 150
    write_file(layout.feed_root, sep("d04_b"), day[150:])
    write_file(layout.feed_root, "station_5min/2025/10/d04_c.parquet", day[:5])
    out = ing.ingest(spark, layout)
    assert out.count() == 293
    assert out.filter(out.source_file.contains("/08/")).count() == 0
    assert sorted(out.columns) == sorted(READING_COLUMNS)


def test_repeats_inside_a_file_and_second_deliveries_count_again(spark, layout):
    day = full_day(WED)
    write_file(layout.feed_root, sep("d04_a"), day + day[:3])
    write_file(layout.feed_root, sep("d04_a_r1"), day[:4])
    assert ing.ingest(spark, layout).count() == 288 + 3 + 4


def test_file_log_has_one_row_per_file_across_restarts(spark, layout):
    day = full_day(WED)
    write_file(layout.feed_root, sep("d04_a"), day[:100])
    ing.run_flows(spark, layout)
    write_file(layout.feed_root, sep("d04_b"), day[100:])
    ing.run_flows(spark, layout)
    ing.run_flows(spark, layout)
    log = {r.source_file: r for r in ing.read_file_log(spark, layout).collect()}
    assert set(log) == {sep("d04_a"), sep("d04_b")}
    assert log[sep("d04_a")].rows == 100 and log[sep("d04_a")].folder == "2025/09"


def test_late_file_completes_a_day(spark, layout):
    day = full_day(WED)
    write_file(layout.feed_root, sep("d04_a"), day[:-1])
    wh = tempfile.mkdtemp(prefix="wh-test-")
    cal = calendar_frame(spark)
    assert refresh.refresh_station_days(spark, layout.feed_root, cal, wh).count() == 0
    write_file(layout.feed_root, sep("d04_late"), day[-1:])
    days = refresh.refresh_station_days(spark, layout.feed_root, cal, wh).collect()
    assert len(days) == 1 and days[0].periods_day == 288


def test_streaming_totals_equal_batch_totals_across_restarts(spark, layout):
    day = full_day(WED) + full_day(WED)[:7]
    write_file(layout.feed_root, sep("d04_a"), day[:200])
    out = layout.table_root + "_totals"
    totals.streaming_daily_totals(spark, layout, out)
    write_file(layout.feed_root, "station_5min/2025/10/d04_b.parquet", day[200:])
    first = totals.streaming_daily_totals(spark, layout, out).collect()
    again = totals.streaming_daily_totals(spark, layout, out).collect()
    assert first == again and len(first) == 1
    (row,) = first
    assert row.readings == 295 and row.flow == 2950.0 and row.samples == 2950


def test_hourly_stream_counts_late_rows_apart(spark, layout):
    from builders import reading
    ts = dt.datetime(2025, 9, 3, 8, 0)
    on_time = reading(ts, landed_at=ts + dt.timedelta(hours=49))
    late = reading(ts, landed_at=ts + dt.timedelta(hours=49, seconds=1))
    write_file(layout.feed_root, sep("d04_a"), [on_time])
    write_file(layout.feed_root, sep("d04_b"), [late])
    out = layout.table_root + "_hourly"
    (row,) = totals.hourly_district_flow_stream(spark, layout, out).collect()
    assert (row.readings, row.late_rows, row.flow, row.samples) == (1, 1, 10.0, 10)


def test_hourly_windows_read_each_batch_once(spark, layout):
    from builders import frame, reading
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    ts = dt.datetime(2025, 9, 3, 8, 0)
    first = frame(spark, [reading(ts, landed_at=ts + dt.timedelta(hours=2))])
    # The second batch holds an invalid reading only, which still ends the first one's hour.
    second = frame(spark, [reading(ts, samples=0, landed_at=ts + dt.timedelta(hours=50))])
    hours = totals.HourlyWindows(spark, layout.table_root + "_hourly", dt.timedelta(hours=48))
    for number, (batch, final) in enumerate([(first, 0), (second, 1)]):
        hours.add(batch.mapInArrow(count, batch.schema), number)
        assert seen.value == number + 1 and hours.read().count() == final


def test_batches_hold_only_the_wanted_columns(spark, layout):
    write_file(layout.feed_root, sep("d04_a"), full_day(WED)[:10])
    seen = []
    totals.run_batches(spark, layout, DEFAULT_PROFILE, "wanted_columns",
                       lambda batch, _: seen.append(batch.columns), ["station", "landed_at"])
    assert seen == [["station", "landed_at"]]


def test_incremental_refresh_equals_full_rebuild(spark, layout):
    from builders import reading
    thu = dt.date(2025, 9, 4)
    a, b = full_day(WED), full_day(thu)
    write_file(layout.feed_root, sep("d04_a"), a)
    write_file(layout.feed_root, sep("d04_b"), b[:-1])
    wh = tempfile.mkdtemp(prefix="wh-test-")
    cal = calendar_frame(spark)
    first = refresh.refresh_station_days(spark, layout.feed_root, cal, wh).collect()
    assert [r.service_date for r in first] == [WED]
    # A late file completes Thursday and adds an off-grid reading that breaks Wednesday.
    late = [b[-1], reading(dt.datetime(2025, 9, 3, 8, 2))]
    write_file(layout.feed_root, sep("d04_late"), late)
    second = refresh.refresh_station_days(spark, layout.feed_root, cal, wh).collect()
    full = refresh.refresh_station_days(spark, layout.feed_root, cal,
                                        tempfile.mkdtemp(prefix="wh-test-"),
                                        incremental=False).collect()
    assert [r.service_date for r in second] == [thu]
    assert sorted(second) == sorted(full)


def test_backlog_split_into_bounded_batches_reads_each_file_once(spark, layout):
    day = full_day(WED)
    for i in range(5):
        write_file(layout.feed_root, sep(f"d04_part{i}"), day[i * 50:(i + 1) * 50])
    ing.run_flows(spark, layout, max_files_per_trigger=2)
    assert ing.read_ingested(spark, layout).count() == 250
    log = ing.read_file_log(spark, layout).collect()
    assert len(log) == 5 and all(r.rows == 50 for r in log)


def test_file_that_lands_between_the_streams_is_not_lost(spark, layout, monkeypatch):
    wh = tempfile.mkdtemp(prefix="wh-test-")
    cal, folder = calendar_frame(spark), layout.feed_root
    write_file(folder, sep("d04_a"), full_day(WED))
    await_all, calls = ing.await_all, []

    def late_file(queries):
        await_all(queries)
        if not calls:
            write_file(folder, sep("d04_b"), full_day(dt.date(2025, 9, 4)))
        calls.append(1)

    monkeypatch.setattr(ing, "await_all", late_file)
    refresh.refresh_station_days(spark, folder, cal, wh)
    days = refresh.refresh_station_days(spark, folder, cal, wh)
    assert days.count() == 2


def test_changed_calendar_is_noticed(spark, layout):
    wh = tempfile.mkdtemp(prefix="wh-test-")
    write_file(layout.feed_root, sep("d04_a"), full_day(WED))
    for dates, n in ((["2025-09-01"], 1), (["2025-09-01", str(WED)], 0), (["2025-09-01"], 1)):
        days = refresh.refresh_station_days(spark, layout.feed_root,
                                            calendar_frame(spark, dates), wh)
        assert days.count() == n


def test_failed_refresh_leaves_the_old_days_and_is_made_up_for(spark, layout, monkeypatch):
    from pyspark.sql import functions as F
    wh, cal, folder = tempfile.mkdtemp(prefix="wh-test-"), calendar_frame(spark), layout.feed_root
    a, b = full_day(WED), full_day(dt.date(2025, 9, 4))
    write_file(folder, sep("d04_a"), a + b[:-1])
    before = refresh.refresh_station_days(spark, folder, cal, wh, prefix="f_").collect()
    write_file(folder, sep("d04_b"), b[-1:] + a[:1])
    candidates = refresh.pipeline.candidates

    def broken(*args, **kw):
        days = candidates(*args, **kw)
        return days.withColumn("count_day", F.when(
            F.col("service_date") == F.lit(WED), F.raise_error(F.lit("broken"))
            .cast("double")).otherwise(F.col("count_day")))

    with monkeypatch.context() as patch:
        patch.setattr(refresh.pipeline, "candidates", broken)
        with pytest.raises(Exception, match="broken"):
            refresh.refresh_station_days(spark, folder, cal, wh, prefix="f_").collect()
    assert refresh.read_station_days(spark, wh, prefix="f_").collect() == before
    assert spark.table("f_station_days").collect() == before
    after = refresh.refresh_station_days(spark, folder, cal, wh, prefix="f_").collect()
    assert sorted((r.service_date.day, r.count_day) for r in after) == [(3, 2890.0), (4, 2880.0)]
    log = [(r.sept_2025_rows, r.oct_2025_rows, r.candidate_days, r.complete_day, r.dropped_days)
           for r in refresh.refresh_log(spark, wh, prefix="f_").orderBy("candidate_days",
                                                                       "dropped_days").collect()]
    assert log == [(2, 0, 2, 0, 0), (575, 0, 2, 1, 1)]


def test_compaction_keeps_rows_and_checkpoints(spark, layout):
    day = full_day(WED)
    for i in range(3):
        write_file(layout.feed_root, sep(f"d04_{i}"), day[i * 90:(i + 1) * 90] + day[:1])
        ing.run_flows(spark, layout)
    before = sorted(map(repr, ing.read_ingested(spark, layout).collect()))
    files = len(ing.read_ingested(spark, layout).inputFiles())
    for _ in range(2):
        ing.compact(spark, layout)
        stored = ing.read_ingested(spark, layout)
        assert sorted(map(repr, stored.collect())) == before
        assert len(stored.inputFiles()) == 1 < files
    write_file(layout.feed_root, sep("d04_late"), day[270:])
    assert ing.ingest(spark, layout).count() == len(before) + 18
    assert ing.read_file_log(spark, layout).count() == 4
    unused = ing.Versions(spark, layout.sink("station_5min/2025/09")).unused_folders(
        lambda state: {p[k] for p in state["parts"] for k in ("rows", "log")})
    assert len(unused) == 6


def test_a_view_of_the_caller_is_left_alone(spark, layout):
    write_file(layout.feed_root, sep("d04_a"), full_day(WED)[:2])
    spark.range(3).createOrReplaceTempView("v_readings")
    try:
        with pytest.raises(ValueError, match="already exists"):
            refresh.refresh_all(spark, layout.feed_root, calendar_frame(spark),
                                tempfile.mkdtemp(prefix="wh-test-"), prefix="v_")
        assert spark.table("v_readings").count() == 3
    finally:
        spark.catalog.dropTempView("v_readings")


def test_only_parts_with_the_wanted_dates_are_read(spark, layout):
    write_file(layout.feed_root, sep("d04_a"), full_day(WED))
    ing.run_flows(spark, layout)
    write_file(layout.feed_root, sep("d04_b"), full_day(WED + dt.timedelta(days=5)))
    ing.run_flows(spark, layout)
    found = ing.read_ingested(spark, layout, dates=[WED])
    assert {r.source_file for r in found.select("source_file").distinct().collect()} == {
        sep("d04_a")}


def test_refresh_with_weekend_files_only_is_logged_but_stores_no_days(spark, layout):
    write_file(layout.feed_root, sep("d04_a"), full_day(WED))
    wh = tempfile.mkdtemp(prefix="wh-test-")
    cal = calendar_frame(spark)
    refresh.refresh_station_days(spark, layout.feed_root, cal, wh)
    before = set(os.listdir(f"{wh}/station_days"))
    saturday = full_day(WED + dt.timedelta(days=3))
    write_file(layout.feed_root, sep("d04_b"), saturday)
    assert refresh.refresh_station_days(spark, layout.feed_root, cal, wh).count() == 1
    assert set(os.listdir(f"{wh}/station_days")) == before
    assert [r.sept_2025_rows for r in refresh.refresh_log(spark, wh).collect()] == [288, 288]


def test_all_flows_are_compacted_at_the_same_time(spark, layout, monkeypatch):
    day = full_day(WED)
    for name, rows in (("a", day[:100]), ("b", day[100:])):
        for month in ("09", "10"):
            write_file(layout.feed_root, f"station_5min/2025/{month}/d04_{name}.parquet", rows)
        ing.run_flows(spark, layout)
    both, size = threading.Barrier(2, timeout=20), ing.folder_bytes

    def wait_for_the_other_flow(*args):
        both.wait()
        return size(*args)

    monkeypatch.setattr(ing, "folder_bytes", wait_for_the_other_flow)
    ing.compact(spark, layout)
    assert ing.read_ingested(spark, layout).count() == 2 * 288


def test_a_large_file_is_stored_by_several_tasks(spark, layout):
    write_file(layout.feed_root, sep("d04_a"), full_day(WED))
    stored = ing.ingest(spark, layout)
    assert stored.count() == 288 and len(stored.inputFiles()) > 1


def test_large_files_are_dealt_to_different_tasks(spark, layout):
    draw = random.Random(1)
    slots = full_day(WED)
    large = [r[:9] + (draw.random(), draw.random(), draw.random()) + r[12:] for r in slots * 12]
    for n in range(40):
        write_file(layout.feed_root, sep(f"d04_{n}"), large if n < 8 else slots[:10])
    tasks = []

    def count(batch, _):
        tasks.extend(r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect())

    ing.await_all([ing.reading_stream(spark, layout.source("station_5min/2025/09"))
                   .writeStream.foreachBatch(count).trigger(availableNow=True)
                   .option("checkpointLocation", f"{layout.checkpoint_root}/count").start()])
    assert sum(tasks) == 8 * len(large) + 32 * 10
    assert max(tasks) < 2 * len(large)
