"""Where a month will end, estimated on each of its days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import month_start
from shelfcast.sources.tables import LEAF_KEYS

#: Latest days of a weekday that tell what the next one will sell.
RECENT = 8


def month_end(days: DataFrame) -> DataFrame:
    """Units to date and the estimate for the whole month, per leaf and day.

    ``days`` has each leaf's ``units`` for every ``date`` of the history.  Each
    day still to come counts with the mean of the ``RECENT`` latest days of its
    weekday.  A leaf's first ``7 * RECENT - 1`` days give no row.
    """
    leaf = Window.partitionBy(*LEAF_KEYS)
    in_order = leaf.orderBy("date")
    weekday = Window.partitionBy(*LEAF_KEYS, F.dayofweek("date")).orderBy("date").rowsBetween(1 - RECENT, 0)
    month = Window.partitionBy(*LEAF_KEYS, "month")
    known = days.withColumn("month", month_start(F.col("date"))).select(
        "*",
        F.avg("units").over(weekday).alias("usual"),
        F.sum("units").over(month.orderBy("date")).alias("to_date"),
        F.sum("units").over(month).alias("total"),
        F.max("date").over(leaf).alias("last"),
        F.row_number().over(in_order).alias("day"),
    )
    left = F.datediff(F.last_day("date"), "date")
    # The weekday of k days ago comes floor((left + k) / 7) times more this month.
    ahead = [F.floor((left + k) / 7) * F.lag("usual", k).over(in_order) for k in range(7)]
    out = known.select(
        *LEAF_KEYS,
        F.col("date").alias("as_of"),
        "month",
        "to_date",
        (F.col("to_date") + reduce(Column.__add__, ahead)).alias("estimate"),
        F.when(F.last_day("date") <= F.col("last"), F.col("total")).alias("actual"),
        "day",
    )
    error = F.when(F.col("actual") != 0, 100 * (F.col("estimate") - F.col("actual")) / F.col("actual"))
    return out.where(F.col("day") >= 7 * RECENT).drop("day").withColumn("error_pct", error)
