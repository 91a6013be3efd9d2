"""Station metadata: current snapshot, version history and checks against readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcounts.functions import time as tf
from stationcounts.functions.text import clean_name
from stationcounts.schemas import META_ATTRIBUTES, STATION_META_SCHEMA

META_COLUMNS = tuple(STATION_META_SCHEMA.fieldNames())


def station_meta_current(meta: DataFrame) -> DataFrame:
    """The latest snapshot row of each station (copies collapse).

    ``max_by`` is an ordinary aggregate, so Spark combines map-side instead of sorting
    every station's rows in a window.
    """
    rest = [c for c in META_COLUMNS if c != "station"]
    latest = meta.groupBy("station").agg(
        F.max_by(F.struct(*rest), "meta_date").alias("m"))
    return latest.select("station", *[F.col(f"m.{c}").alias(c) for c in rest])


def station_meta_history(meta: DataFrame) -> DataFrame:
    """Validity intervals per station: a new version starts wherever any attribute (NULL
    equals NULL) differs from the previous snapshot; name-only changes start none."""
    return history_with_snapshots(meta).drop("snapshots")


def history_with_snapshots(meta: DataFrame) -> DataFrame:
    """The history, each version with the dates and names of its snapshots.

    These let ``upsert_history`` split a version at the right date when a snapshot arrives late.
    A version has one entry for each delivery of metadata during its life.
    """
    snaps = meta.dropDuplicates(["station", "meta_date"])
    w = Window.partitionBy("station").orderBy("meta_date")
    changed = None
    for c in META_ATTRIBUTES:
        diff = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        changed = diff if changed is None else changed | diff
    first = F.lag("meta_date").over(w).isNull()
    marked = snaps.withColumn("new_version", F.when(first | changed, 1).otherwise(0))
    marked = marked.withColumn("version", F.sum("new_version").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = marked.groupBy("station", "version").agg(
        F.min("meta_date").alias("valid_from"),
        F.max_by(F.struct(*META_ATTRIBUTES, "station_name"), "meta_date").alias("v"),
        F.sort_array(F.collect_list(F.struct("meta_date", "station_name"))).alias("snapshots"))
    w2 = Window.partitionBy("station").orderBy("valid_from")
    out = versions.select(
        "station", *[F.col(f"v.{c}").alias(c) for c in META_ATTRIBUTES],
        clean_name(F.col("v.station_name")).alias("station_name"),
        "valid_from",
        F.lead("valid_from").over(w2).alias("valid_to"), "snapshots")
    return out.withColumn("is_current", F.col("valid_to").isNull())


def upsert_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merges snapshots into a history made by ``history_with_snapshots``.

    A snapshot closes the open version only when attributes change. One that arrives late may
    split an older version or move its start. Only stations with new snapshots are worked on
    again; the result equals a history of all snapshots, in whatever order they arrive.
    A snapshot of a station and date that the history holds already is ignored.
    """
    touched = snapshots.select("station").distinct()
    stored = (history.join(touched, "station", "left_semi")
              .select("station", *META_ATTRIBUTES, F.explode("snapshots").alias("snapshot"))
              .select("station", *META_ATTRIBUTES, "snapshot.*"))
    known = stored.select("station", "meta_date")
    fresh = snapshots.select(*stored.columns).join(known, ["station", "meta_date"], "left_anti")
    return history.join(touched, "station", "left_anti").unionByName(
        history_with_snapshots(stored.unionByName(fresh)))


def summary_with_location(summary: DataFrame, current: DataFrame) -> DataFrame:
    """Summary rows with the station's latest location and cleaned name."""
    loc = current.select("station", "county", "abs_postmile", "latitude", "longitude",
                         "lanes", clean_name("station_name").alias("station_name"))
    return summary.join(loc, "station", "left").select(
        *summary.columns, "county", "abs_postmile", "latitude", "longitude", "lanes",
        "station_name")


def corridor_profile(located: DataFrame) -> DataFrame:
    """Stations along each freeway direction by postmile with the change between neighbours.

    Partitioned by freeway and direction: a partition holds that corridor's summary rows,
    bounded by the stations on it, not by readings.
    """
    rows = located.filter(F.col("abs_postmile").isNotNull() & F.col("count_day").isNotNull())
    w = Window.partitionBy("freeway", "direction_of_travel").orderBy(
        "abs_postmile", "station", F.col("station_length").asc_nulls_first(),
        F.col("district").asc_nulls_first(), F.col("lane_type").asc_nulls_first())
    out = rows.select(
        "freeway", "direction_of_travel",
        F.row_number().over(w).cast("int").alias("position"),
        "station", "station_length", "lane_type", "abs_postmile", "count_day",
        (F.col("count_day") - F.lag("count_day").over(w)).alias("change_from_previous"))
    return out


def meta_mismatch(valid: DataFrame, history: DataFrame) -> DataFrame:
    """Station-dates whose valid readings disagree with the metadata version in force.

    Readings are first counted per station, date and attribute combination; only these
    aggregated rows meet the history, joined on station with the date range as a filter
    (a station has few versions, so the join fans out by at most that number).
    """
    attrs = ["freeway", "direction_of_travel", "district", "lane_type", "station_length"]
    per = valid.groupBy("station", tf.calendar_date("timestamp").alias("calendar_date"),
                        *attrs).agg(F.count(F.lit(1)).alias("n"))
    hist = history.select(
        F.col("station").alias("h_station"), "valid_from", "valid_to",
        F.col("freeway").alias("h_freeway"), F.col("direction").alias("h_direction"),
        F.col("district").alias("h_district"), F.col("lane_type").alias("h_lane_type"),
        F.col("station_length").alias("h_station_length"))
    cond = ((F.col("station") == F.col("h_station"))
            & (F.col("valid_from") <= F.col("calendar_date"))
            & (F.col("valid_to").isNull() | (F.col("calendar_date") < F.col("valid_to"))))
    joined = per.join(hist, cond, "left")
    differs = ~(F.col("freeway").eqNullSafe(F.col("h_freeway"))
                & F.col("direction_of_travel").eqNullSafe(F.col("h_direction"))
                & F.col("district").eqNullSafe(F.col("h_district"))
                & F.col("lane_type").eqNullSafe(F.col("h_lane_type"))
                & F.col("station_length").eqNullSafe(F.col("h_station_length")))
    no_meta = F.col("h_station").isNull()
    flagged = joined.filter(no_meta | differs)
    out = flagged.groupBy("station", "calendar_date").agg(
        F.sum("n").alias("readings"),
        F.max(no_meta.cast("int")).alias("no_meta"))
    return out.select(
        "station", "calendar_date",
        F.when(F.col("no_meta") == 1, F.lit("no_metadata")).otherwise(
            F.lit("attribute_differs")).alias("reason"),
        "readings")

