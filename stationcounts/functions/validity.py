"""Validity tests of a reading.

A reading is usable when its timestamp, station and flow are present and its sample count
is positive. Zero and negative flow are valid, ``percent_observed`` is never tested, and a
NaN flow is not NULL, so it passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named validity tests, in reporting order: name -> predicate that is true when the test FAILS.
FAILURE_TESTS = (
    ("timestamp_missing", lambda: F.col("timestamp").isNull()),
    ("station_missing", lambda: F.col("station").isNull()),
    ("samples_not_positive", lambda: F.coalesce(F.col("samples") <= 0, F.lit(True))),
    ("flow_missing", lambda: F.col("total_flow").isNull()),
)


def failure_tests() -> list[tuple[str, Column]]:
    """(name, fails) pairs; ``fails`` is never NULL."""
    return [(name, make()) for name, make in FAILURE_TESTS]


def is_valid() -> Column:
    """True for a usable reading; written as plain comparisons so it reaches the scan."""
    return (
        F.col("timestamp").isNotNull()
        & F.col("station").isNotNull()
        & (F.col("samples") > 0)
        & F.col("total_flow").isNotNull()
    )


def is_invalid() -> Column:
    """Exact complement of ``is_valid``: a NULL test result (e.g. NULL samples) is a failure."""
    return ~F.coalesce(is_valid(), F.lit(False))


def failure_reasons() -> Column:
    """Array of the names of the failed tests, in order; empty for a valid row."""
    tagged = [F.when(fails, F.lit(name)) for name, fails in failure_tests()]
    return F.filter(F.array(*tagged), lambda x: x.isNotNull())
