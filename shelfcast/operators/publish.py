"""Prediction intervals and conversion of rate forecasts back to monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import INTERVAL_Z, clamp0, round_even

LEVELS = sorted(INTERVAL_Z)


def intervals(fc: DataFrame) -> DataFrame:
    """One row per forecast row and level: central normal interval ``mean +- z * sqrt(variance)``."""
    lv = F.array(
        *[F.struct(F.lit(level).alias("level_pct"), F.lit(z).alias("_z")) for level, z in INTERVAL_Z.items()]
    )
    sd = F.sqrt(F.col("variance"))
    return fc.select("*", F.inline(lv)).select(
        *fc.columns,
        "level_pct",
        (F.col("mean") - F.col("_z") * sd).alias("lower"),
        (F.col("mean") + F.col("_z") * sd).alias("upper"),
    )


def to_monthly_totals(iv: DataFrame, days: DataFrame) -> DataFrame:
    """Multiply point and bounds by the month's working days; clamp bounds at 0; round half to even."""
    j = iv.join(F.broadcast(days), "month", "left")

    def total(c):
        return round_even(F.col(c) * F.col("days")).cast("bigint")

    def bound(c):
        return round_even(clamp0(F.col(c) * F.col("days"))).cast("bigint")

    return j.withColumns({"point": total("mean"), "lower": bound("lower"), "upper": bound("upper")})


def wide_forecast(fc: DataFrame, days: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The published 27-column layout: one row per leaf and month, both measures side by side.

    ``fc`` holds the chosen leaf forecasts (leaf keys, measure, month, mean, variance).
    """
    j = fc.join(F.broadcast(days), "month", "left")
    sd = F.sqrt(F.col("variance"))
    out = {}
    for measure, prefix, point in (("sales", "sales", "sales_amount"), ("qty", "qty", "qty_amount")):
        m = F.col("measure") == measure
        out[point] = F.max(F.when(m, round_even(F.col("mean") * F.col("days")).cast("bigint")))
        for level in LEVELS:
            z = INTERVAL_Z[level]
            lo = round_even(clamp0((F.col("mean") - z * sd) * F.col("days"))).cast("bigint")
            hi = round_even(clamp0((F.col("mean") + z * sd) * F.col("days"))).cast("bigint")
            out[f"{prefix}_conf_int_{level}_lower"] = F.max(F.when(m, lo))
            out[f"{prefix}_conf_int_{level}_upper"] = F.max(F.when(m, hi))
    by = by or []
    grouped = j.groupBy(*by, "store_id", "state_id", "dept_id", "cat_id", F.col("month").alias("key_date")).agg(
        *[c.alias(n) for n, c in out.items()]
    )
    return grouped.select(*by, "store_id", "state_id", "dept_id", "cat_id", "key_date", *out.keys())


PUBLISHED_COLUMNS = ["store_id", "state_id", "dept_id", "cat_id", "key_date"] + [
    c
    for prefix, point in (("sales", "sales_amount"), ("qty", "qty_amount"))
    for c in [point] + [f"{prefix}_conf_int_{lv}_{side}" for lv in LEVELS for side in ("lower", "upper")]
]
