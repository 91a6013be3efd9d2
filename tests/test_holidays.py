"""The typed holiday table and the excluded dates."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import calendar_frame

from stationcounts.sources.holidays import holiday_dates, holiday_table, window_holiday_dates


def test_repeats_kept_in_table_and_collapsed_in_dates(spark):
    cal = calendar_frame(spark)
    assert holiday_table(cal).count() == 6
    assert holiday_dates(cal).count() == 5
    assert {r.holiday_date for r in window_holiday_dates(cal).collect()} == {
        dt.date(2025, 9, 1), dt.date(2025, 9, 2), dt.date(2025, 10, 13), dt.date(2025, 10, 14)}


@pytest.mark.parametrize("bad", [None, "2025-13-01", "1 Sept 2025", "2025-9-1"])
def test_bad_or_missing_date_fails_the_job(spark, bad):
    cal = spark.createDataFrame([("2025-09-01", "Labor Day", "Actual"), (bad, "X", "Actual")],
                                "holiday_date string, holiday_name string, holiday_type string")
    with pytest.raises(Exception):
        holiday_table(cal).collect()


def test_null_name_fails_the_job(spark):
    cal = spark.createDataFrame([("2025-09-01", None, "Actual")],
                                "holiday_date string, holiday_name string, holiday_type string")
    with pytest.raises(Exception):
        holiday_table(cal).collect()


def test_declared_schema(spark):
    t = holiday_table(calendar_frame(spark))
    assert [f.name for f in t.schema.fields] == ["holiday_date", "holiday_name", "holiday_type"]
    assert dict(t.dtypes)["holiday_date"] == "date"


def test_calendar_from_literal_rows(spark):
    from stationcounts.sources.holidays import calendar_from_rows
    cal = calendar_from_rows(spark, [("2025-09-01", "Labor Day", "Actual"),
                                     ("2025-09-01", "Labor Day", "Observed")])
    table = holiday_table(cal).collect()
    assert len(table) == 2 and table[0].holiday_date == dt.date(2025, 9, 1)
    assert holiday_dates(cal).count() == 1


@pytest.mark.parametrize("bad", ["2025-9-5", "5 Sept 2025"])
def test_unreadable_date_fails_whatever_uses_the_calendar(spark, bad):
    from builders import frame, full_day

    from stationcounts.plans import pipeline
    cal = calendar_frame(spark, ("2025-09-01", bad))
    with pytest.raises(Exception, match="not an ISO date"):
        window_holiday_dates(cal).collect()
    with pytest.raises(Exception, match="not an ISO date"):
        pipeline.station_days(frame(spark, full_day(dt.date(2025, 9, 3))), cal).collect()


def test_stored_holiday_columns_are_not_null(spark, sf001):
    from stationcounts.plans import jobs
    table = jobs.holiday_calendar_table(spark, sf001)
    assert [f.nullable for f in table.schema.fields] == [False, False, False]
    assert table.count() > 0
