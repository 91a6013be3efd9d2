"""Wall-clock arithmetic does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationcounts.functions import time as tf


@pytest.fixture()
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_derivations_ignore_daylight_saving(los_angeles):
    # 2 November 2025 01:30 happens twice in Los Angeles; 9 March 2025 02:30 never does.
    rows = [(dt.datetime(2025, 11, 2, 1, 30), dt.datetime(2025, 11, 3, 1, 30)),
            (dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 3, 30))]
    df = los_angeles.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    out = df.select(
        tf.hours_between(F.col("b"), F.col("a")).alias("h"),
        tf.service_date("a").alias("sd"),
        tf.minute_of_day("a").alias("m"),
        tf.grid_slot("a").alias("slot"),
        tf.on_grid("a").alias("grid"),
        tf.truncate_to("a", 60).alias("hour_start"),
    ).collect()
    assert [r.h for r in out] == [24.0, 1.0]
    assert [r.sd for r in out] == [dt.date(2025, 11, 1), dt.date(2025, 3, 8)]
    assert [r.m for r in out] == [90, 150]
    assert [r.slot for r in out] == [r[0] for r in rows] and all(r.grid for r in out)
    assert [r.hour_start for r in out] == [dt.datetime(2025, 11, 2, 1), dt.datetime(2025, 3, 9, 2)]


def test_grid_slot_and_week_start(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 9, 3, 8, 2, 30, 500),)], "a timestamp_ntz")
    r = df.select(tf.grid_slot("a").alias("s"), tf.on_grid("a").alias("g"),
                  tf.week_start(F.to_date("a")).alias("w")).first()
    assert r.s == dt.datetime(2025, 9, 3, 8, 0) and not r.g and r.w == dt.date(2025, 9, 1)
