"""Naive and seasonal-naive forecasts, written as Spark windows and joins.

Input is the long node series ``(node cols, node_id, measure, month, y)``.
A series is one window partition (one node and measure: a few dozen months),
so the windows never gather more than one series in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import month_index
from shelfcast.operators.hierarchy import NODE_COLS

FC_COLS = [*NODE_COLS, "measure", "h", "month", "mean", "variance"]


def _series_window(extra: list[str] | None = None):
    return Window.partitionBy(*(extra or []), "node_id", "measure").orderBy("_mi")


def residuals(series: DataFrame, lag: int, cutoff, by: list[str] | None = None) -> DataFrame:
    """``e = y_t - y_(t-lag)`` for months ``t <= cutoff`` whose lagged month exists.

    ``cutoff`` is a date or a Column (e.g. a per-row cutoff after a join).
    """
    s = series.where(F.col("month") <= cutoff).withColumn("_mi", month_index(F.col("month")))
    frame = _series_window(by).rangeBetween(-lag, -lag)
    return s.withColumn("e", F.col("y") - F.first("y").over(frame)).drop("_mi")


def naive(series: DataFrame, cutoff, horizon: int, by: list[str] | None = None) -> DataFrame:
    """Repeat the last value up to ``cutoff``; variance ``h * mean(e^2)`` with lag-1 residuals."""
    by = by or []
    res = residuals(series, 1, cutoff, by)
    stats = res.groupBy(*by, *NODE_COLS, "node_id", "measure").agg(
        F.max_by("y", "month").alias("y_last"),
        F.max("month").alias("last_month"),
        F.avg(F.col("e") * F.col("e")).alias("sigma2"),
    )
    steps = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(max(horizon, 1)))).alias("h"))
    steps = steps.where(F.col("h") <= horizon)
    return steps.select(
        *by,
        *NODE_COLS,
        "node_id",
        "measure",
        "h",
        F.add_months("last_month", F.col("h")).alias("month"),
        F.col("y_last").cast("double").alias("mean"),
        (F.col("h") * F.col("sigma2")).alias("variance"),
    )


def seasonal_naive(
    series: DataFrame, cutoff, horizon: int, period: int = 12, by: list[str] | None = None
) -> DataFrame:
    """Repeat the same month of the last observed season.

    Step ``h`` uses ``k = floor((h - 1) / period) + 1`` seasons back: the mean
    is ``y`` at month ``T + h - period * k`` and the variance ``k * mean(e^2)``
    with lag-``period`` residuals.  Series with fewer than ``period + 1``
    months up to the cutoff give no rows.
    """
    by = by or []
    res = residuals(series, period, cutoff, by)
    stats = (
        res.groupBy(*by, *NODE_COLS, "node_id", "measure")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("month").alias("last_month"),
            F.avg(F.col("e") * F.col("e")).alias("sigma2"),
        )
        .where(F.col("n") > period)
    )
    k = (F.floor((F.col("h") - 1) / period) + 1).cast("int")
    steps = (
        stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(max(horizon, 1)))).alias("h"))
        .where(F.col("h") <= horizon)
        .withColumn("k", k)
    )
    steps = steps.withColumn(
        "src_month", F.add_months("last_month", F.col("h") - F.col("k") * period)
    )
    src = res.select(*by, "node_id", "measure", F.col("month").alias("src_month"), "y")
    j = steps.join(src, [*by, "node_id", "measure", "src_month"], "left")
    return j.select(
        *by,
        *NODE_COLS,
        "node_id",
        "measure",
        "h",
        F.add_months("last_month", F.col("h")).alias("month"),
        F.col("y").cast("double").alias("mean"),
        (F.col("k") * F.col("sigma2")).alias("variance"),
    )


FAMILY_LAG = {"Naive": 1, "Seasonal_naive": 12}


def residual_weights(series: DataFrame, cutoff, by: list[str] | None = None) -> DataFrame:
    """Per node, measure and naive family: residual count, ``sigma2`` and the reconciliation ``weight``."""
    by = by or []
    parts = []
    for family, lag in FAMILY_LAG.items():
        r = residuals(series, lag, cutoff, by).withColumn("family", F.lit(family))
        parts.append(r)
    res = parts[0].unionByName(parts[1])
    nodes = series.where(F.col("month") <= cutoff)
    return weights_from_residuals(res, nodes, by)


def weights_from_residuals(res: DataFrame, nodes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Reconciliation weights from one-step residuals ``e`` per node, measure, family and month.

    ``weight`` is the mean squared residual over the months at which every
    node of the measure (``nodes``) has a residual, raised to 1e-8 if smaller;
    ``sigma2`` is the mean over all residuals.
    """
    by = by or []
    n_nodes = nodes.groupBy(*by, "measure").agg(F.countDistinct("node_id").alias("n_nodes"))
    per_month = (
        res.where(F.col("e").isNotNull())
        .groupBy(*by, "measure", "family", "month")
        .agg(F.countDistinct("node_id").alias("n_with"))
    )
    common = (
        per_month.join(n_nodes, [*by, "measure"])
        .where(F.col("n_with") == F.col("n_nodes"))
        .select(*by, "measure", "family", "month", F.lit(True).alias("common"))
    )
    tagged = res.join(F.broadcast(common), [*by, "measure", "family", "month"], "left")
    e2 = F.col("e") * F.col("e")
    agg = tagged.groupBy(*by, *NODE_COLS, "node_id", "measure", "family").agg(
        F.count("e").cast("int").alias("n"),
        F.avg(e2).alias("sigma2"),
        F.avg(F.when(F.col("common"), e2)).alias("_w"),
    )
    weight = F.when(F.col("_w") < 1e-8, F.lit(1e-8)).otherwise(F.col("_w"))
    return agg.select(*by, *NODE_COLS, "node_id", "measure", "family", "n", "sigma2", weight.alias("weight"))
