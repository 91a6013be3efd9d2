"""The rule profile: derived expected counts and rejected layouts."""

from __future__ import annotations

import datetime as dt

import pytest

from stationcounts.profile import DEFAULT_PROFILE, Profile


def test_default_expected_counts_are_derived():
    p = DEFAULT_PROFILE
    assert p.readings_per_day == 288
    assert [p.expected(m) for m in p.measures] == [288, 36, 36, 78, 42, 96]
    assert [x.label for x in p.periods] == ["EA", "AM", "MD", "PM", "EV"]
    assert p.timestamp_range == (dt.datetime(2025, 9, 1, 3), dt.datetime(2025, 11, 1, 3))


def test_other_interval_and_day_start():
    p = Profile(day_start_minute=0, interval_minutes=15, period_starts=(("am", 0), ("pm", 720)))
    assert p.readings_per_day == 96 and [p.expected(m) for m in p.measures] == [96, 48, 48]


@pytest.mark.parametrize("kwargs", [
    {"interval_minutes": 7},                                      # does not divide a day
    {"period_starts": (("ea", 180), ("am", 362))},                # off the reading grid
    {"period_starts": (("am", 360), ("ea", 180))},                # does not start at day start
    {"period_starts": (("ea", 180), ("day", 600))},               # reserved name
])
def test_invalid_layouts_are_rejected(kwargs):
    with pytest.raises(ValueError):
        Profile(**kwargs)
