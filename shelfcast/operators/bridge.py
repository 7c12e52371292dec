"""Why revenue changed against the same month a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.tables import ITEM_KEYS, LEAF_KEYS

EFFECTS = ["price_effect", "volume_effect", "unpriced_effect", "new_effect", "dropped_effect"]


def revenue_change(item_months: DataFrame) -> DataFrame:
    """Effects per leaf and month that sum to the change of its revenue.

    ``item_months`` has ``qty_sold``, ``unpriced_qty`` and ``sales_amount``.
    Each item month counts once as itself and once as the year before of the
    month twelve later, so one grouping pairs them without a join.  Items
    with priced sales in both months split into price, volume and unpriced
    units; the others are new if they had no priced sales before, else dropped.
    """
    values = ["qty_sold", "unpriced_qty", "sales_amount"]
    none = {v: F.lit(None).cast(item_months.schema[v].dataType) for v in values}
    both = F.array(
        F.struct(F.col("month"), *[F.col(v).alias(f"{v}_1") for v in values], *[none[v].alias(f"{v}_0") for v in values]),
        F.struct(
            F.add_months("month", 12).alias("month"),
            *[none[v].alias(f"{v}_1") for v in values],
            *[F.col(v).alias(f"{v}_0") for v in values],
        ),
    )
    names = [f"{v}_{k}" for v in values for k in (0, 1)]
    paired = item_months.select(*ITEM_KEYS, F.inline(both)).groupBy(*ITEM_KEYS, "month").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names],
        F.count("qty_sold_1").alias("now"),
        F.count("qty_sold_0").alias("before"),
    )
    (q0, q1), (u0, u1), (s0, s1) = ([F.col(f"{v}_{k}").cast("double") for k in (0, 1)] for v in values)
    priced0, priced1 = q0 - u0, q1 - u1
    stays = (priced0 > 0) & (priced1 > 0)
    p0, p1 = F.when(priced0 > 0, s0 / priced0), F.when(priced1 > 0, s1 / priced1)
    split = {
        "price_effect": F.when(stays, (p1 - p0) * priced1),
        "volume_effect": F.when(stays, p0 * (q1 - q0)),
        "unpriced_effect": F.when(stays, p0 * (u0 - u1)),
        "new_effect": F.when(~stays & (priced0 <= 0), s1 - s0),
        "dropped_effect": F.when(~stays & (priced0 > 0), s1 - s0),
    }
    leaves = paired.withColumns(split).groupBy(*LEAF_KEYS, "month").agg(
        F.sum("sales_amount_0").cast("decimal(38,2)").alias("sales_before"),
        F.sum("sales_amount_1").cast("decimal(38,2)").alias("sales_now"),
        *[F.round(F.coalesce(F.sum(e), F.lit(0.0)), 6).alias(e) for e in EFFECTS],
        F.sum("now").alias("now"),
        F.sum("before").alias("before"),
    )
    return leaves.where("now > 0 and before > 0").select(*LEAF_KEYS, "month", "sales_before", "sales_now", *EFFECTS)
