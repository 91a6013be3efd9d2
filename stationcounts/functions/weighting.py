"""Sample-weighted averages of station-day measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def qualifies(count: str, samples: str, periods: str, expected: int) -> Column:
    """A day counts towards an average when it has the expected coverage, a count and a
    positive weight."""
    return (
        (F.col(periods) == expected)
        & F.col(count).isNotNull()
        & (F.col(samples) > 0)
    )


def weighted_average(count: str, samples: str, periods: str, expected: int) -> Column:
    """Aggregate: sum(count * samples) / sum(samples) over qualifying days, rounded half away
    from zero to a whole number; NULL (no error) when no day qualifies.

    A NaN count makes the cast to long fail under ANSI mode rather than publish a bogus
    number.
    """
    ok = qualifies(count, samples, periods, expected)
    weight = F.col(samples).cast("double")
    num = F.sum(F.when(ok, F.col(count) * weight))
    den = F.sum(F.when(ok, weight))
    return F.round(F.try_divide(num, den), 0).cast("long")


def plain_average(count: str, samples: str, periods: str, expected: int) -> Column:
    """Aggregate: unweighted mean of count over the same qualifying days, unrounded."""
    ok = qualifies(count, samples, periods, expected)
    return F.avg(F.when(ok, F.col(count)))
