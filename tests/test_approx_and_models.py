"""Approximate monitors against exact counts; models against brute force."""

from __future__ import annotations

import datetime as dt
import math

from builders import calendar_frame, frame, full_day
from stationcounts.plans import jobs, pipeline

WED = dt.date(2025, 9, 3)


def test_approx_distinct_stations_within_bounds(spark, sf01):
    from pyspark.sql import functions as F
    from stationcounts.functions.time import service_date
    approx = {r.service_date: r.stations for r in jobs.approx_distinct_stations(spark, sf01).collect()}
    valid = jobs.valid_readings(spark, sf01)
    exact = valid.groupBy(service_date("timestamp").alias("d")).agg(
        F.count_distinct("station").alias("n")).collect()
    assert exact
    for r in exact:
        est = approx[r.d]
        assert abs(est - r.n) <= (1 if r.n < 20 else 0.05 * r.n)


def test_approx_coverage_within_three_percent(spark, sf01):
    from pyspark.sql import functions as F
    got = jobs.approx_daily_coverage(spark, sf01)
    exact = jobs.eligible_readings(spark, sf01).groupBy("station", "service_date").agg(
        F.count_distinct("timestamp").alias("n"))
    rows = got.join(exact, ["station", "service_date"]).collect()
    assert rows and all(abs(r.approx_timestamps - r.n) <= 0.03 * r.n for r in rows)


def test_approx_quantiles_rank_bound(spark, sf01):
    days = jobs.station_days(spark, sf01).collect()
    by = {}
    for d in days:
        by.setdefault(d.district, []).append(d.count_day)
    for r in jobs.approx_count_day_quantiles(spark, sf01).collect():
        vals = sorted(by[r.district])
        n = len(vals)
        assert r.days == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_clusters_assign_each_row_to_its_nearest_centre(spark, sf01):
    out = jobs.station_profile_clusters(spark, sf01, k=2).collect()
    assert out
    cols = ["share_ea", "share_am", "share_md", "share_pm", "share_ev"]
    centres = {}
    for r in out:
        centres.setdefault(r.cluster, []).append([getattr(r, c) for c in cols])
    means = {k: [sum(x) / len(v) for x in zip(*v)] for k, v in centres.items()}
    for r in out:
        p = [getattr(r, c) for c in cols]
        dist = {k: math.dist(p, m) for k, m in means.items()}
        assert dist[r.cluster] <= min(dist.values()) + 1e-9
        assert abs(dist[r.cluster] - r.distance) < 1e-6


def test_summary_confidence_matches_brute_force(spark):
    from stationcounts.operators.summary import summary_confidence
    rows = (full_day(WED, flow=10.0, samples=10) + full_day(dt.date(2025, 9, 4), flow=20.0, samples=30)
            + full_day(dt.date(2025, 9, 5), flow=30.0, samples=20))
    days = pipeline.station_days(frame(spark, rows), calendar_frame(spark))
    (c,) = summary_confidence(days).collect()
    xs = [2880.0, 5760.0, 8640.0]
    ws = [2880.0, 8640.0, 5760.0]
    sw = sum(ws)
    mean = sum(w * x for w, x in zip(ws, xs)) / sw
    var = sum(w * (x - mean) ** 2 for w, x in zip(ws, xs)) / sw
    n_eff = sw * sw / sum(w * w for w in ws)
    assert c.qualifying_days == 3
    assert math.isclose(c.weighted_mean, mean) and math.isclose(c.weighted_stddev, math.sqrt(var))
    assert math.isclose(c.effective_days, n_eff)
    assert math.isclose(c.standard_error, math.sqrt(var / (n_eff - 1)))


def test_clusters_with_fewer_rows_than_clusters(spark, sf001):
    out = jobs.station_profile_clusters(spark, sf001, k=50).collect()
    assert out and len({r.cluster for r in out}) <= len(out)
    assert all(r.distance >= 0 for r in out)
