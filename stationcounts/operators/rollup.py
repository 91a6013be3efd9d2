"""Station-day rollup: daily and per-period totals, exact coverage and the completeness rules.

Coverage is the number of *distinct* timestamps in the day and in each period, while the
totals add every row (a repeated reading adds twice). Six distinct counts beside plain sums
would make Spark expand every row seven times. Instead the rollup aggregates in two levels:

1. group by station key and timestamp, carrying the sums, the non-NULL count and the
   minimum of ``percent_observed``;
2. group by station key and service date, where each distinct count is a plain count of
   level-1 rows, because a timestamp belongs to exactly one period.

Both levels are hash aggregates with map-side partial aggregation. The first level hashes
on the timestamp as well, so a station that sends many sub-second readings (a hot key) is
spread over all tasks instead of landing in one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stationcounts.functions import time as tf
from stationcounts.profile import DEFAULT_PROFILE, STATION_KEY, Profile


def station_day_columns(profile: Profile = DEFAULT_PROFILE) -> list[str]:
    """Published column order of a station-day row."""
    cols = ["service_date", "year", "month", "month_number", "day_of_week", *STATION_KEY]
    cols += [f"count_{m}" for m in profile.measures]
    cols += [f"samples_{m}" for m in profile.measures]
    cols += [f"periods_{m}" for m in profile.measures]
    cols += ["average_percent_observed", "minimum_percent_observed",
             "first_timestamp", "last_timestamp"]
    return cols


@dataclass(frozen=True)
class Measure:
    """An extra per-day measure carried through both rollup levels.

    ``row`` aggregates readings into a per-timestamp value; ``combine`` ("sum" or "max")
    folds those values into the day, so the measure must be decomposable that way.
    """

    name: str
    row: Column
    combine: str = "sum"

    def day(self) -> Column:
        fold = F.max if self.combine == "max" else F.sum
        return fold(self.name).alias(self.name)


def per_timestamp(readings: DataFrame, measures: tuple[Measure, ...] = ()) -> DataFrame:
    """Level 1: one row per station key and timestamp with additive partial measures."""
    return readings.groupBy(*STATION_KEY, "timestamp").agg(
        F.sum("total_flow").alias("flow"),
        F.sum("samples").alias("samples"),
        F.sum("percent_observed").alias("pct_sum"),
        F.count("percent_observed").alias("pct_n"),
        F.min("percent_observed").alias("pct_min"),
        *[m.row.alias(m.name) for m in measures],
    )


def daily_totals() -> list[Column]:
    """Day flow and day samples: every row adds (a repeated reading adds twice)."""
    return [F.sum("flow").alias("count_day"), F.sum("samples").alias("samples_day")]


def period_flow(profile: Profile = DEFAULT_PROFILE) -> list[Column]:
    """Flow per period; 0.0 for a period without readings (a fixed-value pivot)."""
    return [F.expr(f"sum(if(period = {i}, flow, 0D)) AS count_{p.name}")
            for i, p in enumerate(profile.periods)]


def period_samples(profile: Profile = DEFAULT_PROFILE) -> list[Column]:
    """Samples per period, as double (the later weights); 0.0 when empty."""
    return [F.expr(f"sum(if(period = {i}, double(samples), 0D)) AS samples_{p.name}")
            for i, p in enumerate(profile.periods)]


def daily_coverage() -> list[Column]:
    """Distinct timestamps of the day: one level-1 row per timestamp, so a plain count."""
    return [F.count(F.lit(1)).alias("periods_day")]


def period_coverage(profile: Profile = DEFAULT_PROFILE) -> list[Column]:
    """Distinct timestamps per period (a timestamp lies in exactly one period)."""
    return [F.expr(f"count_if(period = {i}) AS periods_{p.name}")
            for i, p in enumerate(profile.periods)]


def observation_quality() -> list[Column]:
    """Mean and minimum of the non-NULL percent_observed values of every row."""
    return [F.try_divide(F.sum("pct_sum"), F.sum("pct_n")).alias("average_percent_observed"),
            F.min("pct_min").alias("minimum_percent_observed")]


def reading_span() -> list[Column]:
    return [F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp")]


def candidate_station_days(eligible: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Totals, coverage and quality per service date and station key, before completeness.

    ``eligible`` holds the ten rollup columns (service date and period are re-derived from
    the timestamp after level 1, which keeps the first shuffle narrow).
    """
    return days_from_timestamps(per_timestamp(eligible.select(
        *STATION_KEY, "timestamp", "total_flow", "samples", "percent_observed")), profile)


def days_from_timestamps(level1: DataFrame, profile: Profile = DEFAULT_PROFILE,
                         extra: tuple[str, ...] = (),
                         measures: tuple[Measure, ...] = (),
                         by: tuple[str, ...] = ()) -> DataFrame:
    """Level 2: station-day rows from per-timestamp rows (as made by ``per_timestamp``).

    ``extra`` names additional per-day aggregates to keep after the published columns:
    ``off_grid`` counts timestamps off the reading grid; ``hourly`` adds the flow and samples
    of each clock hour (``hour_flow_0`` ... ``hour_samples_23``, a fixed-width pivot).
    ``measures`` (also given to ``per_timestamp``) are folded into the day and kept next.
    ``by`` names columns of ``level1`` that tell versions of one station-day apart; kept last.
    """
    level1 = level1.withColumns({
        "service_date": tf.service_date("timestamp", profile),
        "period": tf.period_index(None, profile),
    })
    aggs = (daily_totals() + period_flow(profile) + period_samples(profile) + daily_coverage()
            + period_coverage(profile) + observation_quality() + reading_span())
    kept = list(extra)
    if "off_grid" in extra:
        aggs.append(F.count_if(~tf.on_grid("timestamp", profile)).alias("off_grid"))
    if "hourly" in extra:
        kept.remove("hourly")
        aggs += hourly_sums()
        kept += [f"hour_{m}_{h}" for h in range(24) for m in ("flow", "samples")]
    aggs += [m.day() for m in measures]
    kept += [*[m.name for m in measures], *by]
    days = level1.groupBy("service_date", *STATION_KEY, *by).agg(*aggs)
    days = days.withColumns(tf.calendar_fields("service_date"))
    return days.select(*station_day_columns(profile), *kept)


def hourly_sums() -> list[Column]:
    """Flow and samples of each clock hour of the timestamp (0 when the hour is empty)."""
    hour = F.hour("timestamp")
    out = []
    for h in range(24):
        out.append(F.sum(F.when(hour == h, F.col("flow")).otherwise(F.lit(0.0)))
                   .alias(f"hour_flow_{h}"))
        out.append(F.sum(F.when(hour == h, F.col("samples")).otherwise(F.lit(0)))
                   .alias(f"hour_samples_{h}"))
    return out


def completeness_rules(profile: Profile = DEFAULT_PROFILE) -> list[tuple[str, str]]:
    """The seven named drop rules of a station-day, as SQL predicates."""
    rules = [("station_is_present", "station IS NOT NULL")]
    rules += [(f"complete_{m}", f"periods_{m} = {profile.expected(m)}") for m in profile.measures]
    return rules


def rule_passes(sql: str):
    """A rule passes only when it is true: NULL fails, as in ``filter``."""
    return F.coalesce(F.expr(sql), F.lit(False))


def apply_expectations(days: DataFrame, rules: list[tuple[str, str]],
                       observation: Observation | None = None) -> DataFrame:
    """Drop rows failing any rule. With an ``Observation``, the per-rule failure counts are
    collected as a side effect of whichever action runs the result."""
    if observation is not None:
        metrics = [F.count_if(~rule_passes(sql)).alias(name) for name, sql in rules]
        metrics.append(F.count(F.lit(1)).alias("input_rows"))
        days = days.observe(observation, *metrics)
    keep = None
    for _, sql in rules:
        keep = rule_passes(sql) if keep is None else keep & rule_passes(sql)
    return days.filter(keep)


def complete_days(candidates: DataFrame, profile: Profile = DEFAULT_PROFILE,
                  observation: Observation | None = None) -> DataFrame:
    """Station-days with exactly the expected distinct timestamps in the day and each period."""
    return apply_expectations(candidates, completeness_rules(profile), observation)


def expectation_report(candidates: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per rule: candidate rows failing it and rows failing at least one rule."""
    rules = completeness_rules(profile)
    any_fail = None
    for _, sql in rules:
        f = ~rule_passes(sql)
        any_fail = f if any_fail is None else any_fail | f
    totals = candidates.agg(
        *[F.count_if(~rule_passes(sql)).alias(f"f{i}") for i, (_, sql) in enumerate(rules)],
        F.count_if(any_fail).alias("dropped_rows"),
    )
    pairs = ", ".join(f"'{name}', f{i}" for i, (name, _) in enumerate(rules))
    return totals.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, failed_rows)",
                             "dropped_rows")
