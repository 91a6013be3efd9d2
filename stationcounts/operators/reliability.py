"""How far the counts and speeds behind the typical figures can be trusted: stuck detectors,
unsteady travel times, lasting shifts of a station's count, and counts that don't add up along
a road."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcounts.functions import time as tf
from stationcounts.operators.analytics import null_safe_on
from stationcounts.operators.rollup import (
    Measure,
    complete_days,
    days_from_timestamps,
    per_timestamp,
)
from stationcounts.profile import DEFAULT_PROFILE, STATION_KEY, Profile

DAY_KEY = ["service_date", *STATION_KEY]


def _longest_run(values: Column, positive: bool) -> Column:
    """Length of the longest run of one repeated value: above zero, or zero. NULL ends a run."""
    start = F.struct(F.lit(None).cast("double").alias("value"), F.lit(0).cast("long").alias("run"),
                     F.lit(0).cast("long").alias("longest"))

    def step(seen: Column, value: Column) -> Column:
        counts = F.coalesce(value > 0 if positive else value == 0, F.lit(False))
        run = F.when(~counts, 0).when(value.eqNullSafe(seen["value"]), seen["run"] + 1).otherwise(1)
        run = run.cast("long")
        return F.struct(value.alias("value"), run.alias("run"),
                        F.greatest(seen["longest"], run).alias("longest"))

    return F.aggregate(values, start, step, lambda seen: seen["longest"])


def stuck_detector_check(eligible: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per complete station-day, for how many timestamps on end the flow stood still.

    ``longest_flat_run`` is the longest run of one flow above zero, ``longest_zero_run`` that of
    zero; a timestamp whose rows disagree, or with a negative or NaN flow, ends both.
    ``negative_readings`` counts rows below zero.

    Timestamps are put in order only for complete days, which hold a fixed number of them. A
    station that sends many readings between the slots is never complete, so its timestamps are
    counted but never gathered.
    """
    flow = F.col("total_flow")
    measures = (Measure("low", F.min(flow)), Measure("high", F.max(flow)),
                Measure("negative_readings", F.count_if(flow < 0)))
    level1 = per_timestamp(eligible, measures)
    days = complete_days(days_from_timestamps(level1, profile, measures=measures[2:]), profile)
    days = days.select(*DAY_KEY, "negative_readings")
    same = (F.col("low") == F.col("high")) & ~F.isnan("high") & (F.col("high") >= 0)
    slots = (level1.withColumn("service_date", tf.service_date("timestamp", profile))
             .select(*DAY_KEY, F.struct("timestamp", F.when(same, F.col("high")).alias("flow"))
                     .alias("slot")))
    flows = (slots.alias("s").join(days.alias("d"), null_safe_on("s", "d", DAY_KEY), "left_semi")
             .groupBy(*DAY_KEY).agg(F.sort_array(F.collect_list("slot"))["flow"].alias("flows")))
    return (days.alias("d").join(flows.alias("f"), null_safe_on("d", "f", DAY_KEY))
            .select(*[F.col(f"d.{c}") for c in DAY_KEY],
                    _longest_run(F.col("flows"), True).alias("longest_flat_run"),
                    _longest_run(F.col("flows"), False).alias("longest_zero_run"),
                    "negative_readings"))


def travel_time_reliability(eligible: DataFrame) -> DataFrame:
    """Median and 80th-percentile minutes per mile of each station key and period.

    Both are paces of actual readings: the ranks come from running totals over the counted
    distinct paces, so no station's readings are held or sorted one by one.
    """
    keys = [*STATION_KEY, "time_period"]
    speed = F.col("avg_speed")
    counted = (eligible.where((speed > 0) & ~F.isnan(speed))
               .groupBy(*keys, (60 / speed).alias("pace")).agg(F.count("*").alias("n")))
    group = Window.partitionBy(*keys)
    ranked = counted.withColumns({
        "upto": F.sum("n").over(group.orderBy("pace")), "readings": F.sum("n").over(group)})

    def at(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("readings") * percent, F.col("pace")))

    return (ranked.groupBy(*keys).agg(F.max("readings").alias("readings"),
                                      at(50).alias("median_pace"), at(80).alias("p80_pace"))
            .withColumn("reliability", F.try_divide("p80_pace", "median_pace")))


def count_level_shifts(days: DataFrame) -> DataFrame:
    """The split of each station key's complete days that explains most of their spread.

    Windows hold one station key's days, at most one for each date of the analysis window.
    """
    key = Window.partitionBy(*STATION_KEY)
    dated = key.orderBy("service_date")
    x = F.col("count_day")
    rows = days.select(
        *STATION_KEY, F.col("service_date").alias("last_day_before"),
        F.lead("service_date").over(dated).alias("first_day_after"),
        F.row_number().over(dated).alias("i"), F.count("*").over(key).alias("days"),
        F.sum(x).over(dated).alias("before"), F.sum(x).over(key).alias("total"),
        (F.var_pop(x).over(key) * F.count("*").over(key)).alias("spread"),
        (F.min(x).over(key) == F.max(x).over(key)).alias("level"))
    i, n = F.col("i"), F.col("days")
    # The squared differences that a split removes, without rounding in between.
    removed = F.pow(n * F.col("before") - i * F.col("total"), F.lit(2)) / (n * i * (n - i))
    best = F.row_number().over(key.orderBy(F.desc("removed"), "i"))
    return (rows.where(i < n).withColumn("removed", removed).withColumn("best", best)
            .where("best = 1").select(
                *STATION_KEY, "days", "last_day_before", "first_day_after",
                (F.col("before") / i).alias("mean_before"),
                ((F.col("total") - F.col("before")) / (n - i)).alias("mean_after"),
                F.when(~F.col("level"), F.least(F.lit(1.0), F.col("removed") / F.col("spread")))
                .alias("explained")))


def corridor_flow_balance(located: DataFrame) -> DataFrame:
    """Each mainline station's typical count against the one before it and the ramps between.

    ``located`` is the summary with locations. Stations stand in driving direction. A ramp counts
    for the last mainline position at or before it. Windows hold one corridor's stations.
    """
    road = ["freeway", "direction_of_travel"]
    onward = F.when(F.col("direction_of_travel").isin("N", "E"), F.col("abs_postmile")).otherwise(
        -F.col("abs_postmile"))
    weight = F.col("number_of_weekdays")
    points = (located.where("count_day IS NOT NULL AND abs_postmile IS NOT NULL "
                            "AND freeway IS NOT NULL AND direction_of_travel IN ('N','E','S','W') "
                            "AND lane_type IN ('ML', 'OR', 'FR')")
              .groupBy(*road, "station", "lane_type", onward.alias("place"))
              .agg((F.sum(F.col("count_day") * weight) / F.sum(weight)).alias("count")))
    main = F.col("lane_type") == "ML"
    passed = Window.partitionBy(*road).orderBy("place").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    points = points.withColumn("after", F.max(F.when(main, F.col("place"))).over(passed))

    def ramps(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("lane_type") == kind, F.col("count"))), F.lit(0.0))

    between = points.where(~main & F.col("after").isNotNull()).groupBy(*road, "after").agg(
        ramps("OR").alias("entering"), ramps("FR").alias("leaving"))
    order = Window.partitionBy(*road).orderBy("place", "station")
    pairs = points.where(main).select(
        *road, F.col("station").alias("from_station"), F.lead("station").over(order).alias(
            "to_station"), F.col("count").alias("from_count"),
        F.lead("count").over(order).alias("to_count"),
        F.when(F.lead("place").over(order) > F.col("place"), F.col("place")).alias("after"))
    entering, leaving = (F.coalesce(c, F.lit(0.0)) for c in ("entering", "leaving"))
    return (pairs.where("to_count IS NOT NULL").join(between, [*road, "after"], "left")
            .select(*road, "from_station", "to_station", "from_count",
                    entering.alias("entering"), leaving.alias("leaving"), "to_count",
                    (F.col("to_count") - (F.col("from_count") + entering - leaving))
                    .alias("imbalance")))
