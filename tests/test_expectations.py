"""The seven drop rules on unfiltered station-days."""

from __future__ import annotations

from pyspark.sql import Observation

from stationcounts.operators.rollup import complete_days, expectation_report
from stationcounts.plans import jobs


def candidate_rows(spark):
    cols = ("station long, periods_day long, periods_ea long, periods_am long, "
            "periods_md long, periods_pm long, periods_ev long")
    rows = [(1, 288, 36, 36, 78, 42, 96),
            (2, 288, 36, 35, 79, 42, 96),  # fails complete_am and complete_md
            (None, 288, 36, 36, 78, 42, 96),  # fails station_is_present
            (4, None, 36, 36, 78, 42, 96)]  # rule is NULL: fails
    return spark.createDataFrame(rows, cols)


def test_rules_drop_and_count(spark):
    obs = Observation("rules")
    kept = complete_days(candidate_rows(spark), observation=obs).collect()
    assert [r.station for r in kept] == [1]
    m = obs.get
    assert m["station_is_present"] == 1 and m["complete_am"] == 1 and m["complete_md"] == 1
    assert m["complete_day"] == 1 and m["complete_ea"] == 0 and m["input_rows"] == 4


def test_report_lists_every_rule(spark):
    rep = {r.rule: (r.failed_rows, r.dropped_rows)
           for r in expectation_report(candidate_rows(spark)).collect()}
    assert len(rep) == 7 and all(v[1] == 3 for v in rep.values())
    assert rep["complete_pm"][0] == 0


def test_candidates_minus_dropped_is_station_days(spark, sf01):
    cand = jobs.candidate_station_days(spark, sf01).count()
    dropped = jobs.expectation_report(spark, sf01).first().dropped_rows
    assert cand - dropped == jobs.station_days(spark, sf01).count()
