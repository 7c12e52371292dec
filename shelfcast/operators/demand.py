"""Demand classes: how often and how evenly a series sells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Limits between regular and sparse, and between even and uneven demand (Syntetos, Boylan and Croston, 2005).
ADI_LIMIT = 1.32
CV2_LIMIT = 0.49


def demand_classes(packed: DataFrame) -> DataFrame:
    """Average days between sales, variation of the quantities, and class of each row's ``units``.

    A series starts with its first sale and leaves out null days.  Everything
    is worked out inside the row's array, so no day leaves its row.
    """
    sold = F.transform("units", lambda x: F.coalesce(x > 0, F.lit(False)))
    first = packed.select("item_id", "store_id", "dept_id", "units", F.array_position(sold, True).alias("_first"))
    tail = F.slice("units", F.greatest(F.col("_first"), F.lit(1)).cast("int"), F.size("units"))
    days = first.withColumn("_days", F.when(F.col("_first") > 0, F.filter(tail, lambda x: x.isNotNull())))
    sales = days.withColumn("_sales", F.filter("_days", lambda x: x > 0))

    def total(of) -> F.Column:
        return F.aggregate("_sales", F.lit(0.0), lambda acc, x: acc + of(x.cast("double")))

    sums = sales.select(
        "item_id",
        "store_id",
        "dept_id",
        F.coalesce(F.size("_days"), F.lit(0)).alias("days"),
        F.coalesce(F.size("_sales"), F.lit(0)).alias("sale_days"),
        total(lambda x: x).alias("_sum"),
        total(lambda x: x * x).alias("_squares"),
    ).withColumns({"days": F.greatest("days", F.lit(0)), "sale_days": F.greatest("sale_days", F.lit(0))})
    square = F.col("_sum") * F.col("_sum")
    rated = sums.withColumns(
        {
            "adi": F.when(F.col("sale_days") > 0, F.round(F.col("days") / F.col("sale_days"), 9)),
            "cv2": F.when(F.col("sale_days") > 0, F.round((F.col("sale_days") * F.col("_squares") - square) / square, 9)),
        }
    )
    often, even = F.col("adi") < ADI_LIMIT, F.col("cv2") < CV2_LIMIT
    name = (
        F.when(F.col("sale_days") == 0, "no_demand")
        .when(often & even, "smooth")
        .when(even, "intermittent")
        .when(often, "erratic")
        .otherwise("lumpy")
    )
    return rated.select("item_id", "store_id", "dept_id", "days", "sale_days", "adi", "cv2", name.alias("demand_class"))
