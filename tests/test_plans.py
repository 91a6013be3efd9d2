"""Physical-plan shape of the core jobs: what must hold at any scale."""

from __future__ import annotations

from stationcounts.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_station_days_plan(spark, sf001):
    from stationcounts.plans import pipeline
    from stationcounts.sources.readings import read_calendar, read_readings
    df = pipeline.station_days(read_readings(spark, sf001), read_calendar(spark, sf001))
    text = formatted(df)
    assert "Expand" not in text, "distinct counts must not expand rows"
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    assert "PushedFilters" in text and "GreaterThanOrEqual(timestamp" in text
    assert "StringStartsWith(source_file" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    # Only the columns the rollup needs are read.
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("lane_flows" not in s and "avg_speed" not in s for s in scan)


def test_summary_has_no_distinct_aggregate(spark, sf001):
    text = formatted(jobs.flagship(spark, sf001))
    assert "Expand" not in text and "count(distinct" not in text.lower()


def test_top_k_limits_before_the_shuffle(spark, sf001):
    text = formatted(jobs.top_stations_by_period(spark, sf001))
    assert "WindowGroupLimit" in text


def test_no_python_in_report_plans(spark, sf001):
    for name in ["hourly_weekday_profile", "missing_slots", "second_deliveries",
                 "station_coverage_report", "meta_mismatch", "day_completion_times"]:
        text = formatted(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text, name


def test_repeats_are_found_with_one_shuffle(spark, sf001):
    text = plan(jobs.duplicate_readings(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 1


def test_clusters_are_made_from_stored_shares(spark, sf001):
    files = jobs.station_profile_clusters(spark, sf001, k=2).inputFiles()
    assert not [f for f in files if "detector_readings" in f]
