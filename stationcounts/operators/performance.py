"""Road performance measures from complete station-days: vehicle-miles traveled and
vehicle-hours of delay.

A station's count covers its segment (``station_length`` miles), so flow x length is the
vehicle-miles driven on that segment; at a speed below the reference speed, each vehicle-mile
takes ``1/speed - 1/reference`` hours longer than it would at the reference speed.
Stations without a segment length (ramps, connectors) carry no vehicle-miles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcounts.operators.rollup import (
    Measure,
    complete_days,
    days_from_timestamps,
    per_timestamp,
)
from stationcounts.profile import DEFAULT_PROFILE, STATION_KEY, Profile

DAY_KEY = ["service_date", *STATION_KEY]

# Reference speed (mph) below which traffic counts as delayed.
REFERENCE_SPEED_MPH = 60.0


def vmt_daily(days: DataFrame) -> DataFrame:
    """Vehicle-miles traveled per district, freeway, direction and service date, summed over
    complete station-days that have a segment length."""
    with_length = days.filter(F.col("station_length").isNotNull())
    return with_length.groupBy("district", "freeway", "direction_of_travel", "service_date").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum(F.col("count_day") * F.col("station_length")).alias("vehicle_miles"),
        F.sum("station_length").alias("miles_covered"))


def delay_daily(eligible_full: DataFrame, profile: Profile = DEFAULT_PROFILE,
                reference_mph: float = REFERENCE_SPEED_MPH) -> DataFrame:
    """Vehicle-hours of delay per complete station-day with a segment length.

    A reading adds ``total_flow * station_length * (1/avg_speed - 1/reference)`` when its
    speed is known, positive and below the reference. The sums ride along in the two rollup
    levels, so completeness and delay come from one scan with no join.
    """
    speed = F.col("avg_speed")
    slow = speed.isNotNull() & (speed > 0) & (speed < reference_mph) & (F.col("total_flow") > 0)
    delay = F.col("total_flow") * F.col("station_length") * (
        F.lit(1.0) / speed - F.lit(1.0 / reference_mph))
    measures = (
        Measure("delay", F.sum(F.when(slow, delay))),
        Measure("slow_readings", F.count_if(slow)),
        Measure("speed_readings", F.count_if(speed.isNotNull())),
    )
    level1 = per_timestamp(eligible_full, measures)
    days = complete_days(days_from_timestamps(level1, profile, measures=measures), profile)
    return days.filter(F.col("station_length").isNotNull()).select(
        *DAY_KEY, F.coalesce(F.col("delay"), F.lit(0.0)).alias("vehicle_hours_delay"),
        "slow_readings", "speed_readings")
