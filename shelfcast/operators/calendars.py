"""Holidays, history bounds and working days per month.

All tables here are small and fixed-size (one row per calendar day or month),
so joins against them are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import month_start
from shelfcast.sources.tables import SalesTables


def _nth_weekday(year: Column, month: int, dow: str, n: int) -> Column:
    first = F.make_date(year, F.lit(month), F.lit(1))
    return F.date_add(F.next_day(F.date_sub(first, 1), dow), 7 * (n - 1))


def _last_weekday(year: Column, month: int, dow: str) -> Column:
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(last, 7), dow)


def _fixed(year: Column, month: int, day: int) -> Column:
    return F.make_date(year, F.lit(month), F.lit(day))


def holiday_rules(year: Column) -> list[tuple[str, Column]]:
    """The ten fixed public holidays of a year; none is moved off a weekend."""
    return [
        ("jan01", _fixed(year, 1, 1)),
        ("jan_mon3", _nth_weekday(year, 1, "Mon", 3)),
        ("feb_mon3", _nth_weekday(year, 2, "Mon", 3)),
        ("may_mon_last", _last_weekday(year, 5, "Mon")),
        ("jul04", _fixed(year, 7, 4)),
        ("sep_mon1", _nth_weekday(year, 9, "Mon", 1)),
        ("oct_mon2", _nth_weekday(year, 10, "Mon", 2)),
        ("nov11", _fixed(year, 11, 11)),
        ("nov_thu4", _nth_weekday(year, 11, "Thu", 4)),
        ("dec25", _fixed(year, 12, 25)),
    ]


def history_bounds(tables: SalesTables) -> DataFrame:
    """One row: ``first_date`` and ``last_date`` of the history (first and last day column)."""
    first, last = tables.day_cols[0], tables.day_cols[-1]
    cal = tables.calendar.where(F.col("d").isin(first, last))
    return cal.agg(
        F.max(F.when(F.col("d") == first, F.col("date"))).alias("first_date"),
        F.max(F.when(F.col("d") == last, F.col("date"))).alias("last_date"),
    )


def holidays(bounds: DataFrame) -> DataFrame:
    """``(year, rule, date, weekday)`` for every year of the history."""
    years = bounds.select(
        F.explode(F.sequence(F.year("first_date"), F.year("last_date"))).alias("year")
    )
    y = F.col("year")
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), d.alias("date")) for n, d in holiday_rules(y)])
    return years.select("year", F.inline(rules)).withColumn(
        "weekday", F.date_format("date", "EEEE")
    )


def working_days(bounds: DataFrame) -> DataFrame:
    """``(month, days)``: Monday-to-Friday non-holiday dates per month.

    The span runs from the month of the first history day to 31 December of
    the year of the last history day.
    """
    spine = bounds.select(
        F.explode(
            F.sequence(
                month_start(F.col("first_date")),
                F.make_date(F.year("last_date"), F.lit(12), F.lit(31)),
            )
        ).alias("date")
    )
    weekdays = spine.where(F.dayofweek("date").between(2, 6))
    open_days = weekdays.join(F.broadcast(holidays(bounds).select("date")), "date", "left_anti")
    counted = open_days.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days")
    )
    months = spine.select(month_start(F.col("date")).alias("month")).distinct()
    return months.join(counted, "month", "left").select(
        "month", F.coalesce("days", F.lit(0)).cast("int").alias("days")
    )
