"""Approximate monitors: cheap, mergeable sketches for dashboards at scale.

They never replace an exact rule; completeness in particular stays an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: about 1%, so a 3% bound holds with margin.
DISTINCT_RSD = 0.01
# Sketch size of the timestamps of one station-day (a few hundred): exact at such counts.
SKETCH_BITS = 14
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations(valid: DataFrame, service_date_col) -> DataFrame:
    """Exact rows and approximate distinct stations per service date."""
    return valid.groupBy(service_date_col.alias("service_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("station", DISTINCT_RSD).alias("stations"))


def approx_count_day_quantiles(days: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of complete daily counts per district;
    each estimate is an actual count_day value of the district."""
    q = F.percentile_approx("count_day", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = days.groupBy("district").agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
    return out.select("district", "days",
                      F.col("q")[0].cast("double").alias("p50"),
                      F.col("q")[1].cast("double").alias("p90"),
                      F.col("q")[2].cast("double").alias("p99"))


def approx_daily_coverage(eligible: DataFrame) -> DataFrame:
    """Exact rows and approximate distinct timestamps per station and service date."""
    return eligible.groupBy("station", "service_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("timestamp").cast("string"), SKETCH_BITS))
        .alias("approx_timestamps"))
