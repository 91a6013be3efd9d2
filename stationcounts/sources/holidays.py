"""The holiday calendar: typed table and the set of excluded dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcounts.profile import DEFAULT_PROFILE, Profile
from stationcounts.schemas import HOLIDAY_SOURCE_SCHEMA, HOLIDAYS_SCHEMA


def parse_iso_date(c: str = "holiday_date"):
    """Strict ``YYYY-MM-DD`` parse; NULL when the text is not such a date."""
    text = F.col(c)
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    parsed = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return F.when(shaped, parsed)


def calendar_from_rows(spark, rows) -> DataFrame:
    """A calendar from literal (ISO date, name, type) rows, e.g. a hand-kept list of dates."""
    return spark.createDataFrame(list(rows), HOLIDAY_SOURCE_SCHEMA)


def holiday_table(calendar: DataFrame) -> DataFrame:
    """Typed holiday rows, one per calendar row (repeats kept).

    The declared schema has no NULL column, so a NULL value or a date that does not parse
    stops the job with an error instead of producing or dropping a row.
    """
    parsed = parse_iso_date("holiday_date")
    checked = calendar.select(
        F.when(
            F.col("holiday_date").isNull() | parsed.isNull(),
            F.raise_error(F.concat(
                F.lit("holiday_date is NULL or not an ISO date: "),
                F.coalesce(F.col("holiday_date"), F.lit("NULL")),
            )),
        ).otherwise(parsed).cast("date").alias("holiday_date"),
        *[
            F.when(
                F.col(c).isNull(), F.raise_error(F.lit(f"{c} is NULL"))
            ).otherwise(F.col(c)).cast("string").alias(c)
            for c in ("holiday_name", "holiday_type")
        ],
    )
    return conform(checked, HOLIDAYS_SCHEMA)


def conform(df: DataFrame, schema) -> DataFrame:
    """Hold a DataFrame to declared names, types and order; NOT NULL columns raise on NULL."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{field.name} must not be NULL"))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def declared_not_null(table: DataFrame) -> DataFrame:
    """The checked holiday table, read back from storage, with its columns typed NOT NULL.

    Parquet keeps no such declaration; the fallback values are never used.
    """
    fallback = {"holiday_date": F.lit(dt.date(1970, 1, 1))}
    return table.select(*[F.coalesce(F.col(c), fallback.get(c, F.lit(""))).alias(c)
                          for c in table.columns])


def holiday_dates(calendar: DataFrame) -> DataFrame:
    """Each excluded date once, whatever its name or type; accepts the delivered calendar
    (ISO text) or the typed holiday table.

    Text that is not an ISO date stops the job: a mistyped holiday would otherwise count as a
    normal weekday. Rows without a date exclude nothing.
    """
    typed = dict(calendar.dtypes).get("holiday_date") == "date"
    text, parsed = F.col("holiday_date"), parse_iso_date("holiday_date")
    d = text if typed else F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("holiday_date is not an ISO date: "), text)),
    ).otherwise(parsed).cast("date")
    return calendar.select(d.alias("holiday_date")).filter(
        F.col("holiday_date").isNotNull()
    ).distinct()


def window_holiday_dates(calendar: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct holiday dates inside the analysis window.

    Distinct dates of a bounded date range: at most the window's day count (62 for two
    months), whatever the calendar holds, so this side is safe to broadcast.
    """
    d = F.col("holiday_date")
    return holiday_dates(calendar).filter(
        (d >= F.lit(profile.first_date)) & (d <= F.lit(profile.last_date))
    )

