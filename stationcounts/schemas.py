"""Declared schemas of the inputs and the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The delivered five-minute reading, as it lands in Parquet files.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("station", T.LongType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("freeway", T.IntegerType()),
        T.StructField("direction_of_travel", T.StringType()),
        T.StructField("lane_type", T.StringType()),
        T.StructField("station_length", T.DoubleType()),
        T.StructField("samples", T.IntegerType()),
        T.StructField("percent_observed", T.DoubleType()),
        T.StructField("total_flow", T.DoubleType()),
        T.StructField("avg_occupancy", T.DoubleType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("lane_flows", T.ArrayType(T.DoubleType())),
        T.StructField("lane_occupancy", T.ArrayType(T.DoubleType())),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

READING_COLUMNS = tuple(READINGS_SCHEMA.fieldNames())

# The ten columns the rollup works from.
ROLLUP_COLUMNS = (
    "timestamp",
    "station",
    "district",
    "freeway",
    "direction_of_travel",
    "lane_type",
    "station_length",
    "samples",
    "percent_observed",
    "total_flow",
)

# Holiday calendar as delivered: ISO date text.
HOLIDAY_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("holiday_date", T.StringType()),
        T.StructField("holiday_name", T.StringType()),
        T.StructField("holiday_type", T.StringType()),
    ]
)

# Published holiday table: every column required.
HOLIDAYS_SCHEMA = T.StructType(
    [
        T.StructField("holiday_date", T.DateType(), nullable=False),
        T.StructField("holiday_name", T.StringType(), nullable=False),
        T.StructField("holiday_type", T.StringType(), nullable=False),
    ]
)

STATION_META_SCHEMA = T.StructType(
    [
        T.StructField("station", T.LongType()),
        T.StructField("meta_date", T.DateType()),
        T.StructField("freeway", T.IntegerType()),
        T.StructField("direction", T.StringType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("county", T.IntegerType()),
        T.StructField("city", T.IntegerType()),
        T.StructField("state_postmile", T.StringType()),
        T.StructField("abs_postmile", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("station_length", T.DoubleType()),
        T.StructField("lane_type", T.StringType()),
        T.StructField("lanes", T.IntegerType()),
        T.StructField("station_name", T.StringType()),
    ]
)

# Metadata attributes that define a version of a station (all but station, date and name).
META_ATTRIBUTES = (
    "freeway",
    "direction",
    "district",
    "county",
    "city",
    "state_postmile",
    "abs_postmile",
    "latitude",
    "longitude",
    "station_length",
    "lane_type",
    "lanes",
)
