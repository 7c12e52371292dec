"""Holdout scoring (RMSE, MASE, MAPE) and model choice per leaf."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import INF, ratio
from shelfcast.operators.hierarchy import NODE_COLS
from shelfcast.operators.naive import residuals


def accuracy(
    forecasts: DataFrame,
    series: DataFrame,
    cutoff,
    by: list[str] | None = None,
    period: int = 12,
    actual_upto=None,
) -> DataFrame:
    """Score forecasts against the node series at the same node, measure and month.

    ``e = y - mean``; steps without an actual are skipped, and a node that has
    none keeps its row with null scores.  MASE is scaled by
    the mean absolute seasonal difference over months up to ``cutoff``.  A
    MAPE term with ``y = 0`` is infinite unless ``e = 0``, when it is skipped.
    ``actual_upto`` optionally limits which months count as actuals.
    """
    by = by or []
    actual = series.select(*by, "node_id", "measure", "month", F.col("y").alias("actual"))
    if actual_upto is not None:
        actual = actual.where(F.col("month") <= actual_upto)
    j = forecasts.join(actual, [*by, "node_id", "measure", "month"], "left")
    e = F.col("actual") - F.col("mean")
    ape = (
        F.when((F.col("actual") == 0) & (e == 0), F.lit(None).cast("double"))
        .when(F.col("actual") == 0, F.lit(INF))
        .otherwise(100.0 * F.abs(e) / F.abs(F.col("actual")))
    )
    scored = j.groupBy(*by, *NODE_COLS, "node_id", "measure", "model").agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("_mae"),
        F.avg(ape).alias("mape"),
    )
    scale = (
        residuals(series, period, cutoff, by)
        .groupBy(*by, "node_id", "measure")
        .agg(F.avg(F.abs("e")).alias("_q"))
    )
    out = scored.join(scale, [*by, "node_id", "measure"], "left")
    return out.select(
        *by,
        *NODE_COLS,
        "node_id",
        "measure",
        "model",
        "rmse",
        ratio(F.col("_mae"), F.col("_q")).alias("mase"),
        "mape",
    )


def rank_key() -> list:
    """Order of model choice: MAPE rounded to 9 decimals, infinity after numbers, null last; then name."""
    m = F.col("mape")
    rounded = F.when(F.isnan(m) | (F.abs(m) == INF), m).otherwise(F.round(m, 9))
    return [F.asc_nulls_last(rounded), F.asc("model")]


def best_model(scores: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One winner per leaf (store, department) and measure among level-0 scores."""
    by = by or []
    leaf = scores.where(F.col("level") == 0)
    w = Window.partitionBy(*by, "store_id", "dept_id", "measure").orderBy(*rank_key())
    ranked = leaf.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def winner_counts(best: DataFrame) -> DataFrame:
    """How many leaves each model wins per measure, and its share."""
    counts = best.groupBy("measure", "model").agg(F.count(F.lit(1)).alias("leaves"))
    total = F.sum("leaves").over(Window.partitionBy("measure"))
    return counts.select("measure", "model", "leaves", (F.col("leaves") / total).alias("share"))
