"""Validity: keep usable readings, quarantine the rest with reasons, report rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcounts.functions.time import calendar_date
from stationcounts.functions.validity import (
    failure_reasons,
    failure_tests,
    is_invalid,
    is_valid,
)
from stationcounts.schemas import READING_COLUMNS, ROLLUP_COLUMNS


def valid_readings(ingested: DataFrame) -> DataFrame:
    """Usable readings, repeats kept, as the ten rollup columns."""
    return ingested.filter(is_valid()).select(*ROLLUP_COLUMNS)


def valid_full_readings(ingested: DataFrame) -> DataFrame:
    """Usable readings with every delivered column."""
    return ingested.filter(is_valid())


def quarantine(ingested: DataFrame) -> DataFrame:
    """Readings that fail validity, unchanged, plus the names of the failed tests.

    Uses the exact complement of ``valid_readings``'s filter, so each row lands in exactly
    one of the two outputs.
    """
    return ingested.filter(is_invalid()).select(*READING_COLUMNS, failure_reasons().alias("reasons"))


def validity_by_district(ingested: DataFrame) -> DataFrame:
    """Daily validity rates per district (NULL timestamps form a NULL-date group)."""
    tests = failure_tests()
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(fails).alias(name) for name, fails in tests]
    aggs.append(F.count_if(is_invalid()).alias("invalid_rows"))
    out = ingested.groupBy(
        F.col("district"), calendar_date("timestamp").alias("calendar_date")
    ).agg(*aggs)
    return out.withColumn("invalid_share", F.col("invalid_rows") / F.col("rows"))
