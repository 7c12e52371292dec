"""Small Column -> Column helpers; all built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Interval levels (percent) and the matching two-sided standard normal quantiles.
INTERVAL_Z = {
    50: 0.6744897502,
    60: 0.8416212336,
    70: 1.0364333895,
    80: 1.2815515655,
    90: 1.6448536270,
}


def round_even(c: Column) -> Column:
    """Round to a whole number with halves to even; ``-0`` becomes ``0``."""
    return F.bround(c.cast("double"), 0) + F.lit(0.0)


def per_day(total: Column, days: Column) -> Column:
    """Whole per-working-day rate: ``total / days`` rounded half to even, null when days is 0 or null."""
    return F.when(days > 0, round_even(total.cast("double") / days.cast("double")))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` where ``x / 0`` is infinity for ``x > 0`` and ``0 / 0`` is null."""
    return (
        F.when(den.isNull() | num.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num.cast("double") / den.cast("double"))
        .when(num > 0, F.lit(INF))
        .when(num < 0, F.lit(-INF))
    )


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive months differ by exactly 1."""
    return F.year(d) * 12 + F.month(d) - 1


def clamp0(c: Column) -> Column:
    """Bounds below zero become zero; null stays null."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def node_id(level: Column, cat: Column, dept: Column, state: Column, store: Column) -> Column:
    """Non-null identity of a hierarchy node, so joins never compare null keys."""
    return F.concat_ws(
        "|",
        level.cast("string"),
        F.coalesce(cat, F.lit("*")),
        F.coalesce(dept, F.lit("*")),
        F.coalesce(state, F.lit("*")),
        F.coalesce(store, F.lit("*")),
    )
