"""Speeds along freeway corridors: how long a trip takes, and where traffic jams.

A corridor is the mainline stations of one freeway and direction in driving order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcounts.functions import time as tf
from stationcounts.profile import DEFAULT_PROFILE, Profile

ROAD = ("freeway", "direction_of_travel")
DAY = 24 * 60 * 60
TRIPS = ("freeway int, direction_of_travel string, departure timestamp_ntz, position int, "
         "day int, second int, trip_seconds long, done boolean")


def corridor_stations(current: DataFrame) -> DataFrame:
    """Mainline stations by their ``position`` in driving direction, from current metadata.

    ``next_station`` is the one after it and ``miles`` the way there, both NULL at the end. Roads
    with one station are left out. Windows hold one corridor's stations.
    """
    road = Window.partitionBy(*ROAD)
    onward = F.when(F.col("direction").isin("N", "E"), F.col("abs_postmile")).otherwise(
        -F.col("abs_postmile"))
    order = road.orderBy("place", "station")
    return (current.where("lane_type = 'ML' AND abs_postmile IS NOT NULL AND freeway IS NOT NULL "
                          "AND direction IN ('N', 'E', 'S', 'W')")
            .select("freeway", F.col("direction").alias("direction_of_travel"), "station",
                    onward.alias("place"))
            .select(*ROAD, "station", "place", (F.row_number().over(order) - 1).alias("position"),
                    F.count("*").over(road).alias("stations"),
                    F.lead("station").over(order).alias("next_station"),
                    (F.lead("place").over(order) - F.col("place")).alias("miles"))
            .where("stations > 1"))


def slot_speeds(valid: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Mean of the positive speeds of each station in each slot of the reading grid."""
    return (valid.where("avg_speed > 0 AND NOT isnan(avg_speed)")
            .groupBy("station", tf.grid_slot("timestamp", profile).alias("slot"))
            .agg(F.avg("avg_speed").alias("speed")))


def bottleneck_episodes(speeds: DataFrame, stations: DataFrame,
                        profile: Profile = DEFAULT_PROFILE, slow: float = 40.0,
                        faster: float = 20.0, slots: int = 5) -> DataFrame:
    """Lasting jams between a station and the next one on its corridor.

    A slot is jammed if traffic is below ``slow`` mph at the station and at least ``faster`` mph
    quicker at the next one. An episode is an unbroken run of at least ``slots`` jammed slots.
    Only slow slots meet the next station's speeds, and only jammed ones are sorted.
    """
    pairs = stations.where("next_station IS NOT NULL").select(
        *ROAD, "station", F.col("next_station").alias("to_station"))
    ahead = speeds.select(F.col("station").alias("to_station"), "slot",
                          F.col("speed").alias("speed_ahead"))
    jammed = (speeds.where(F.col("speed") < slow).join(pairs, "station")
              .join(ahead, ["to_station", "slot"])
              .where(F.col("speed_ahead") >= F.col("speed") + faster))
    length = profile.interval_minutes * 60
    second = (F.date_diff("slot", F.lit("1970-01-01")).cast("long") * DAY
              + tf.minute_of_day("slot") * 60)
    order = Window.partitionBy(*ROAD, "station").orderBy("slot")
    # Along a run, the slot's number and its row number grow alike.
    runs = jammed.withColumn("run", length * F.row_number().over(order) - second)
    step = F.lit(dt.timedelta(seconds=length))
    return (runs.groupBy(*ROAD, F.col("station").alias("from_station"), "to_station", "run")
            .agg(F.min("slot").alias("started_at"), (F.max("slot") + step).alias("ended_at"),
                 F.count("*").alias("slots"), F.min("speed").alias("lowest_speed"))
            .where(F.col("slots") >= slots).drop("run"))


def corridor_trip_times(speeds: DataFrame, stations: DataFrame,
                        store: Callable[[DataFrame], DataFrame],
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Duration of a drive along each corridor for every slot in which it can start.

    Each leg is driven at the speed that its first station shows when the car gets there, and takes
    a whole number of seconds. ``trip_seconds`` is NULL if a speed on the way is missing.

    One task drives all trips of one corridor through one calendar day and holds that day's
    speeds. Trips that are under way at midnight go on in another pass, with the next day's. Each
    pass is written by ``store``; there are few, as each takes a trip at least one station on.
    """
    # Corridors have few stations, but nothing here relies on that: Spark picks the join.
    legs = speeds.join(stations, "station").select(
        *ROAD, "position", "miles", "speed", "slot",
        F.date_diff("slot", F.lit("1970-01-01")).alias("day"),
        (tf.minute_of_day("slot") * 60).alias("second"))
    legs = store(legs.repartition(*ROAD, "day"))
    ends = stations.groupBy(*ROAD).agg(
        F.min_by("station", "position").alias("from_station"),
        F.max_by("station", "position").alias("to_station"),
        (F.max("place") - F.min("place")).alias("miles"), F.max("position").cast("int").alias("last"))
    trips = legs.where("position = 0").select(
        *ROAD, F.col("slot").alias("departure"), F.lit(0).alias("position"), "day", "second",
        F.lit(0).cast("long").alias("trip_seconds"), F.lit(False).alias("done"))
    drive = _driver(profile.interval_minutes * 60)
    finished = []
    while True:
        waiting = trips.join(ends.select(*ROAD, "last"), [*ROAD])
        days = legs.toDF(*legs.columns).join(
            waiting.select(*ROAD, "day").distinct(), [*ROAD, "day"], "left_semi")
        moved = store(waiting.groupBy(*ROAD, "day").cogroup(days.groupBy(*ROAD, "day"))
                      .applyInPandas(drive, TRIPS))
        finished.append(moved.where("done"))
        trips = moved.where("NOT done")
        if trips.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.union(part)
    return out.join(ends, [*ROAD]).select(
        *ROAD, "departure", "from_station", "to_station", "miles", "trip_seconds")


def _driver(length: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Moves trips along their corridor until they arrive, find no speed or reach another day."""

    def drive(trips: pd.DataFrame, legs: pd.DataFrame) -> pd.DataFrame:
        if trips.empty:
            return trips.reindex(columns=["freeway", "direction_of_travel", "departure",
                                          "position", "day", "second", "trip_seconds", "done"])
        last = int(trips["last"].iloc[0])
        speed = np.full((last + 1, DAY // length), np.nan)
        miles = np.full(last + 1, np.nan)
        at = legs["position"].to_numpy(np.int64)
        speed[at, legs["second"].to_numpy(np.int64) // length] = legs["speed"]
        miles[at] = legs["miles"]
        position = trips["position"].to_numpy(np.int64, copy=True)
        second = trips["second"].to_numpy(np.int64, copy=True)
        taken = trips["trip_seconds"].to_numpy(np.float64, copy=True)
        for station in range(last):
            here = (position == station) & (second < DAY) & ~np.isnan(taken)
            seconds = np.floor(
                miles[station] * 3600 / speed[station, second[here] // length] + 0.5)
            taken[here] += seconds
            second[here] += np.nan_to_num(seconds).astype(np.int64)
            position[here] += 1
        return trips.drop(columns="last").assign(
            position=position, day=trips["day"] + second // DAY, second=second % DAY,
            trip_seconds=pd.array(taken, "Float64").astype("Int64"),
            done=(position == last) | np.isnan(taken))

    return drive
