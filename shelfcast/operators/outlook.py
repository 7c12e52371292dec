"""Published leaf forecasts carried up to full years at every node, and down to single items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import hierarchy
from shelfcast.sources.tables import ITEM_KEYS, LEAF_KEYS

MONEY = "decimal(38,2)"


def full_year(leaf_month: DataFrame, published: DataFrame, year: int) -> DataFrame:
    """Actual months of ``year`` plus its forecast months at every node, against the year before."""

    def measures(*values) -> F.Column:
        """A row per measure; ``values`` are functions of the measure's column name."""
        pairs = (("sales", "sales_amount"), ("qty", "qty_amount"))
        return F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), *[v(c) for v in values]) for m, c in pairs]))

    def amount(name: str, when=None):
        def value(column: str) -> F.Column:
            got = F.col(column).cast(MONEY)
            kept = got if when is None else F.when(when, got)
            return F.coalesce(kept, F.lit(0).cast(MONEY)).alias(name)

        return value

    def nothing(name: str):
        return lambda column: F.lit(0).cast(MONEY).alias(name)

    in_year = F.year("month")
    sold = leaf_month.withColumnRenamed("qty_sold", "qty_amount").select(
        *LEAF_KEYS,
        measures(amount("actual", in_year == year), nothing("rest"), amount("earlier", in_year == year - 1)),
    )
    ahead = published.select(*LEAF_KEYS, measures(nothing("actual"), amount("rest"), nothing("earlier")))
    sums = {c: F.sum(c).cast("double") for c in ("actual", "rest", "earlier")}
    nodes = hierarchy.rollup(sold.unionByName(ahead), sums, index="measure")
    full = F.col("actual") + F.col("rest")
    return nodes.select(
        *hierarchy.NODE_COLS,
        F.lit(year).alias("year"),
        "measure",
        F.col("actual").alias("actual_to_date"),
        F.col("rest").alias("forecast_rest"),
        full.alias("full_year"),
        F.col("earlier").alias("last_year"),
        F.when(F.col("earlier") != 0, full / F.col("earlier") - 1).alias("change"),
    )


def item_forecasts(item_months: DataFrame, published: DataFrame, since) -> DataFrame:
    """Each leaf forecast split over the leaf's items by their totals from month ``since`` on.

    Totals below 0 count as 0; a leaf whose items all have 0 is split evenly.
    """
    recent = F.col("month") >= F.lit(since)

    def total(column: str) -> F.Column:
        return F.greatest(F.coalesce(F.sum(F.when(recent, F.col(column))), F.lit(0)), F.lit(0)).cast("double")

    items = item_months.groupBy(*ITEM_KEYS).agg(total("qty_sold").alias("qty"), total("sales_amount").alias("sales"))
    leaves = items.groupBy("store_id", "dept_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("qty").alias("leaf_qty"), F.sum("sales").alias("leaf_sales")
    )
    ahead = leaves.join(published.select("store_id", "dept_id", "key_date", "qty_amount", "sales_amount"), ["store_id", "dept_id"])

    def share(measure: str) -> F.Column:
        of = F.col(f"leaf_{measure}")
        return F.when(of > 0, F.col(measure) / of).otherwise(1 / F.col("items"))

    split = items.join(ahead, ["store_id", "dept_id"]).withColumns({"qty_share": share("qty"), "sales_share": share("sales")})
    return split.select(
        *ITEM_KEYS,
        "key_date",
        "qty_share",
        "sales_share",
        (F.col("qty_share") * F.col("qty_amount")).alias("qty_amount"),
        (F.col("sales_share") * F.col("sales_amount")).alias("sales_amount"),
    )
