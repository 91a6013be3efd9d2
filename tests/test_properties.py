"""Properties of the rollup and the weighted averages on generated days."""

from __future__ import annotations

import datetime as dt

from builders import calendar_frame, frame, full_day
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationcounts.plans import pipeline

WED = dt.date(2025, 9, 3)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(flows=st.lists(st.integers(0, 500), min_size=288, max_size=288),
       samples=st.lists(st.integers(1, 40), min_size=2, max_size=2))
def test_periods_add_to_the_day_and_mean_lies_between_inputs(spark, flows, samples):
    it = iter(flows)
    rows = full_day(WED, flow=lambda ts: float(next(it)), samples=samples[0])
    rows += full_day(dt.date(2025, 9, 4), flow=7.0, samples=samples[1])
    days = pipeline.station_days(frame(spark, rows), calendar_frame(spark)).collect()
    assert len(days) == 2
    for d in days:
        assert abs(d.count_ea + d.count_am + d.count_md + d.count_pm + d.count_ev - d.count_day) < 1e-6
    (s,) = pipeline.summary(frame(spark, rows), calendar_frame(spark)).collect()
    lo, hi = sorted(d.count_day for d in days)
    assert round(lo) <= s.count_day <= round(hi)


def test_row_order_and_file_split_do_not_matter(spark):
    rows = full_day(WED, flow=lambda ts: float(ts.minute)) + full_day(dt.date(2025, 9, 4))
    a = pipeline.summary(frame(spark, rows), calendar_frame(spark)).collect()
    shuffled = frame(spark, list(reversed(rows))).repartition(7)
    b = pipeline.summary(shuffled, calendar_frame(spark)).collect()
    assert a == b
