"""Ingest: wide daily unit sales -> daily cells -> priced item months.

Plan shape at scale: days are summed per retail week and month inside each wide
row (a week can straddle two months), which leaves a few hundred numbers of
about two thousand.  Each row then meets the prices of its item and store as
one map by week, and is cut into months where it is: neither days nor weeks are
shuffled.  A price is constant within its week, so ``sum(units) * price`` per
week equals the sum of daily revenue.

Joins of two tables that grow with the items ask for a merge join.  Parquet
packs prices to less than a byte a row, so that Spark would take millions of
rows for a small table and broadcast them through the driver.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import month_start
from shelfcast.sources.tables import ITEM_KEYS, LEAF_KEYS, WIDE_KEYS, SalesTables

def packed_sales(tables: SalesTables) -> DataFrame:
    """One row per distinct id with its day values in one array column ``units``."""
    return tables.wide.select(*WIDE_KEYS, F.array(*tables.day_cols).alias("units")).dropDuplicates(["id"])


def day_index(tables: SalesTables) -> DataFrame:
    """``(pos, d, date, wm_yr_wk, month)`` for every day column; small and fixed-size."""
    spark = tables.spark
    idx = spark.createDataFrame(list(enumerate(tables.day_cols)), "pos int, d string")
    cal = tables.calendar.select("d", "date", "wm_yr_wk")
    return idx.join(cal, "d", "left").withColumn("month", month_start(F.col("date")))


def daily_cells(tables: SalesTables) -> DataFrame:
    """One row per distinct id and day column: keys, ``d``, ``date``, ``wm_yr_wk``, ``month``, ``qty_sold``."""
    cells = packed_sales(tables).select(
        *WIDE_KEYS, F.posexplode("units").alias("pos", "qty_sold")
    )
    return cells.join(F.broadcast(day_index(tables)), "pos", "left").drop("pos")


def week_prices(tables: SalesTables) -> DataFrame:
    """One price row per store, item and week (copies removed); the price may be null."""
    return tables.prices.groupBy("store_id", "item_id", "wm_yr_wk").agg(
        F.max("sell_price").alias("sell_price"), F.lit(True).alias("has_row")
    )


def price_maps(tables: SalesTables, price: Column, known: Column | None = None) -> DataFrame:
    """``store_id``, ``item_id`` and ``prices``: a map from week to ``price``, for the weeks that are ``known``.

    Prices are dealt by item and store once, for removing copies as for the map.
    """
    weeks = week_prices(replace(tables, prices=tables.prices.repartition(tables.price_tasks, "store_id", "item_id")))
    entries = F.map_from_entries(F.collect_list(F.struct("wm_yr_wk", price)))
    return (weeks if known is None else weeks.where(known)).groupBy("store_id", "item_id").agg(entries.alias("prices"))


def weekly_units(tables: SalesTables) -> DataFrame:
    """Units per id, item, store, retail week and month, with the week's price.

    Rows that share an id are copies and count once.  A week without any value has null units.
    """
    weeks: dict[tuple, list[int]] = {}
    for row in day_index(tables).orderBy("pos").collect():  # one row for each day column
        weeks.setdefault((row["wm_yr_wk"], row["month"]), []).append(row["pos"])
    # One short expression serves all weeks: planning and compiling a sum for each of them takes much of the driver's memory.
    places = f"from_json('{json.dumps(list(weeks.values()))}', 'array<array<int>>')"
    names = json.dumps([{"wm_yr_wk": week, "month": month and str(month)} for week, month in weeks])
    names = F.expr(f"from_json('{names}', 'array<struct<wm_yr_wk: int, month: date>>')")
    total = "aggregate(days, cast(null as bigint), (sum, day) -> coalesce(sum + get(units, day), sum, get(units, day)))"
    units = F.expr(f"array({', '.join(tables.day_cols)})").alias("units")
    sums = F.expr(f"transform({places}, days -> {total})").alias("units")
    sold = tables.wide.select("id", *ITEM_KEYS, units).select("id", *ITEM_KEYS, sums)
    sold = sold.repartition(tables.price_tasks, "store_id", "item_id").dropDuplicates(["store_id", "item_id", "id"])
    priced = sold.join(price_maps(tables, F.col("sell_price")).hint("merge"), ["store_id", "item_id"], "left")
    cells = priced.select("id", *ITEM_KEYS, "prices", F.posexplode("units").alias("pos", "qty")).withColumn("week", F.get(names, F.col("pos")))
    price = F.when(F.col("week.wm_yr_wk").isNotNull(), F.try_element_at("prices", F.col("week.wm_yr_wk")))
    return cells.select("id", *ITEM_KEYS, "week.*", "qty", price.alias("sell_price"))


def item_months(tables: SalesTables) -> DataFrame:
    """Monthly units and revenue per item and store.

    ``qty_sold`` sums non-null units (0 if none); ``sales_amount`` sums units x
    price over days with both (0 if none), so unpriced units count in quantity
    only.
    """
    return priced_item_months(tables).drop("unpriced_qty")


def priced_item_months(tables: SalesTables) -> DataFrame:
    """Item months with ``unpriced_qty``, the units sold in weeks without a price."""
    return weekly_units(tables).groupBy(*ITEM_KEYS, "month").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("qty_sold"),
        F.coalesce(F.sum(F.when(F.col("sell_price").isNull(), F.col("qty"))), F.lit(0)).cast("bigint").alias("unpriced_qty"),
        F.coalesce(F.sum(F.col("qty") * F.col("sell_price")), F.lit(0))
        .cast("decimal(38,2)")
        .alias("sales_amount"),
    )


def leaf_months(item_month: DataFrame) -> DataFrame:
    """Department x store x month totals from item months."""
    return item_month.groupBy(*LEAF_KEYS, "month").agg(
        F.sum("qty_sold").cast("bigint").alias("qty_sold"),
        F.sum("sales_amount").cast("decimal(38,2)").alias("sales_amount"),
    )


def priced_daily_units(tables: SalesTables) -> DataFrame:
    """Daily cells with the week's shelf price and the day's revenue.

    Wide rows and prices meet once per store and item: the prices as one map by
    week, the units as one array.  Each row is then cut into its weeks and days
    where it is, so no daily cell is shuffled.
    """
    days = day_index(tables)
    weeks = days.groupBy(F.col("wm_yr_wk").alias("week")).agg(F.sort_array(F.collect_list("pos")).alias("places"))
    found = json.dumps([w.asDict() for w in weeks.collect()])  # one row for each week
    places = F.expr(f"from_json('{found}', 'array<struct<week: int, places: array<int>>>')")
    prices = price_maps(tables, F.struct("sell_price", "has_row"))
    sold = tables.wide.select("id", "store_id", "item_id", F.array(*tables.day_cols).alias("units"))
    sold = sold.repartition(tables.price_tasks, "store_id", "item_id").dropDuplicates(["store_id", "item_id", "id"])
    by_week = sold.join(prices.hint("merge"), ["store_id", "item_id"], "left").select("*", F.inline(places))
    priced = by_week.withColumn("price", F.when(F.col("week").isNotNull(), F.try_element_at("prices", F.col("week"))))
    cells = priced.select("id", "store_id", "item_id", "units", "price", F.explode("places").alias("pos"))
    dated = cells.withColumn("qty_sold", F.get("units", F.col("pos"))).drop("units").join(F.broadcast(days), "pos")
    return dated.select(
        "id",
        "store_id",
        "item_id",
        "date",
        "wm_yr_wk",
        "qty_sold",
        F.col("price.sell_price").alias("sell_price"),
        (F.col("qty_sold") * F.col("price.sell_price")).cast("decimal(38,2)").alias("revenue"),
        F.col("price.has_row").alias("has_row"),
        "month",
    )


def unpriced_sales_days(tables: SalesTables) -> DataFrame:
    """Store-item-months with units sold on days that have no price, and why."""
    days = priced_daily_units(tables).where(
        (F.col("qty_sold") > 0) & F.col("sell_price").isNull()
    )
    agg = days.groupBy("store_id", "item_id", "month").agg(
        F.count(F.lit(1)).cast("int").alias("unpriced_days"),
        F.sum("qty_sold").cast("bigint").alias("unpriced_units"),
        F.count("has_row").alias("with_row"),
    )
    reason = (
        F.when(F.col("with_row") == 0, "no_row")
        .when(F.col("with_row") == F.col("unpriced_days"), "null_price")
        .otherwise("mixed")
    )
    return agg.select(
        "store_id", "item_id", "month", "unpriced_days", "unpriced_units", reason.alias("reason")
    )


def price_week_gaps(tables: SalesTables) -> DataFrame:
    """Retail weeks missing inside each store-item price history.

    Weeks are ranked by date once (a small, fixed-size table); each history's
    span becomes a rank range that is expanded in place and anti-joined with
    the weeks it has.
    """
    weeks = tables.calendar.groupBy("wm_yr_wk").agg(F.min("date").alias("week_start"))
    ranked = weeks.select(
        "wm_yr_wk", "week_start", F.row_number().over(_week_order()).alias("wk_rank")
    )
    present = tables.prices.select("store_id", "item_id", "wm_yr_wk").distinct()
    spans = present.join(F.broadcast(ranked), "wm_yr_wk").groupBy("store_id", "item_id").agg(
        F.min("wk_rank").alias("lo"), F.max("wk_rank").alias("hi")
    )
    expected = spans.select(
        "store_id", "item_id", F.explode(F.sequence("lo", "hi")).alias("wk_rank")
    ).join(F.broadcast(ranked), "wk_rank")
    return expected.join(present.hint("merge"), ["store_id", "item_id", "wm_yr_wk"], "left_anti").select(
        "store_id", "item_id", "wm_yr_wk", "week_start"
    )


def _week_order():
    return Window.orderBy("week_start", "wm_yr_wk")


def validate_daily_units(tables: SalesTables) -> DataFrame:
    """Ids of the wide table with copies, null or negative days, or hierarchy breaks."""
    wide = tables.wide
    days = tables.day_cols
    units = F.array(*days)
    nulls = F.size(F.filter(units, lambda x: x.isNull()))
    negs = F.size(F.filter(units, lambda x: x < 0))
    per_row = wide.select(*WIDE_KEYS, nulls.alias("null_days"), negs.alias("negative_days"))
    per_id = per_row.groupBy("id").agg(
        (F.count(F.lit(1)) - 1).cast("int").alias("copies"),
        F.max("null_days").cast("int").alias("null_days"),
        F.max("negative_days").cast("int").alias("negative_days"),
        F.first("item_id").alias("item_id"),
        F.first("dept_id").alias("dept_id"),
        F.first("store_id").alias("store_id"),
    )

    def conflicted(child: str, parent: str) -> DataFrame:
        pairs = wide.select(child, parent).distinct()
        return (
            pairs.groupBy(child)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(child, F.lit(True).alias(f"bad_{child}"))
        )

    rows = per_row.select("id", "store_id", "item_id", "dept_id").distinct()
    flagged = (
        rows.join(F.broadcast(conflicted("store_id", "state_id")), "store_id", "left")  # at most a row for each store
        .join(conflicted("item_id", "dept_id"), "item_id", "left")
        .join(F.broadcast(conflicted("dept_id", "cat_id")), "dept_id", "left")  # at most a row for each department
        .groupBy("id")
        .agg(
            F.max(
                F.coalesce("bad_store_id", F.lit(False))
                | F.coalesce("bad_item_id", F.lit(False))
                | F.coalesce("bad_dept_id", F.lit(False))
            ).alias("bad_hierarchy")
        )
    )
    out = per_id.join(flagged.hint("merge"), "id", "left").select(
        "id", "copies", "null_days", "negative_days", F.coalesce("bad_hierarchy", F.lit(False)).alias("bad_hierarchy")
    )
    return out.where(
        (F.col("copies") > 0)
        | (F.col("null_days") > 0)
        | (F.col("negative_days") > 0)
        | F.col("bad_hierarchy")
    )
