"""Batch access to the delivered readings, the holiday calendar and station metadata."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationcounts.functions.text import in_folders
from stationcounts.profile import DEFAULT_PROFILE, Profile
from stationcounts.schemas import (
    HOLIDAY_SOURCE_SCHEMA,
    READINGS_SCHEMA,
    STATION_META_SCHEMA,
)

READINGS_TABLE = "detector_readings"
META_TABLE = "station_meta"
CALENDAR_TABLE = "holiday_calendar"


def _table_path(tables_dir: str, name: str) -> str:
    """A table is either ``<dir>/<name>.parquet`` or a folder ``<dir>/<name>``."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(single):
        return single
    return os.path.join(tables_dir, name)


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered readings, every folder, under the declared reading schema."""
    return spark.read.schema(READINGS_SCHEMA).parquet(_table_path(tables_dir, READINGS_TABLE))


def read_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holiday calendar as delivered (ISO date strings)."""
    return spark.read.schema(HOLIDAY_SOURCE_SCHEMA).parquet(
        _table_path(tables_dir, CALENDAR_TABLE)
    )


def read_station_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(STATION_META_SCHEMA).parquet(_table_path(tables_dir, META_TABLE))


def ingested_rows(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rows of the files the ingest streams: those directly in the profile's folders,
    repeats included. It is the batch equivalent of the streamed readings table."""
    return readings.filter(in_folders(profile.ingest_folders))
