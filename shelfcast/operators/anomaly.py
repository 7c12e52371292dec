"""Outlier detection and repair on decomposition remainders, as Spark aggregates.

Fences are ``q25 - k * IQR`` and ``q75 + k * IQR`` of each series' remainder
(interpolated quartiles) with ``k = 0.15 / iqr_alpha``.  Points strictly
outside are candidates; the farthest beyond its fence come first and at most
``max_anomalies`` of the series' points are flagged.  The band is
``season + trend + fence``; a flagged point is replaced by a value inside the
band and rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import round_even


def flag(decomposed: DataFrame, keys: list[str], iqr_alpha: float = 0.1, max_anomalies: float = 0.2) -> DataFrame:
    """Add ``remainder_l1/l2``, band ``recomposed_l1/l2``, ``anomaly`` and ``direction`` (-1, 0, +1)."""
    k = 0.15 / iqr_alpha
    stats = decomposed.groupBy(*keys).agg(
        F.percentile("remainder", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
        F.count(F.lit(1)).alias("_n"),
    )
    q25, q75 = F.col("_q")[0], F.col("_q")[1]
    iqr = q75 - q25
    j = decomposed.join(stats, keys).withColumns(
        {"remainder_l1": q25 - k * iqr, "remainder_l2": q75 + k * iqr}
    )
    beyond = F.greatest(
        F.col("remainder_l1") - F.col("remainder"), F.col("remainder") - F.col("remainder_l2")
    )
    j = j.withColumn("_beyond", F.when(F.col("decomposed"), beyond))
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("_beyond"), F.asc("month"))
    j = j.withColumn("_rank", F.row_number().over(w))
    is_anom = (F.col("_beyond") > 0) & (F.col("_rank") / F.col("_n") <= max_anomalies)
    direction = (
        F.when(is_anom & (F.col("remainder") < F.col("remainder_l1")), F.lit(-1))
        .when(is_anom, F.lit(1))
        .otherwise(F.lit(0))
    )
    base = F.col("season") + F.col("trend")
    return j.select(
        *decomposed.columns,
        "remainder_l1",
        "remainder_l2",
        (base + F.col("remainder_l1")).alias("recomposed_l1"),
        (base + F.col("remainder_l2")).alias("recomposed_l2"),
        F.coalesce(is_anom, F.lit(False)).alias("anomaly"),
        direction.alias("direction"),
    )


def repair(flagged: DataFrame, clean_alpha: float = 0.75) -> DataFrame:
    """Add ``observed_clean``: flagged points moved inside the band and rounded half to even.

    Unflagged points keep their observed value.

    A low outlier becomes ``l1 + d`` and a high one ``l2 - d`` with
    ``d = (1 - clean_alpha) * (l2 - l1) / 2``.
    """
    d = (1 - clean_alpha) * (F.col("recomposed_l2") - F.col("recomposed_l1")) / 2
    clean = (
        F.when(F.col("direction") == -1, round_even(F.col("recomposed_l1") + d))
        .when(F.col("direction") == 1, round_even(F.col("recomposed_l2") - d))
        .otherwise(F.col("observed"))
    )
    return flagged.withColumn("observed_clean", clean)


def repair_rules(flagged: DataFrame, scale: float = 0.75) -> DataFrame:
    """Both repairs side by side, every value rounded half to even.

    ``repaired_inside`` is that of :func:`repair`; ``repaired_scaled`` is the
    band's edge on the outlier's side times ``scale``.
    """
    edge = (
        F.when(F.col("direction") == -1, scale * F.col("recomposed_l1"))
        .when(F.col("direction") == 1, scale * F.col("recomposed_l2"))
        .otherwise(F.col("observed"))
    )
    return repair(flagged).withColumns(
        {"repaired_inside": round_even(F.col("observed_clean")), "repaired_scaled": round_even(edge)}
    )
