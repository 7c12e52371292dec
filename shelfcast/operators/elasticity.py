"""How strongly units react to prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ingest import day_index, price_maps
from shelfcast.sources.tables import LEAF_KEYS, SalesTables


def price_response(tables: SalesTables) -> DataFrame:
    """Price elasticity of each leaf, from changes between weeks that follow each other.

    A week counts if all its seven days have a value, units were sold and a
    price is known.  Weeks are summed inside each item's row, which meets the
    item's prices as one map, so neither days nor weeks are shuffled.
    """
    weeks: dict[int, list] = {}
    for row in day_index(tables).where("date is not null").collect():  # one row for each day column
        weeks.setdefault(row["wm_yr_wk"], []).append((row["date"], row["d"]))
    whole = sorted((min(days)[0], week, [d for _, d in days]) for week, days in weeks.items() if len(days) == 7)
    # A sum of columns is null if one of them is.  Thousands of columns are named in one expression, as each call takes its time.
    sums = F.expr(f"array({', '.join(' + '.join(f'cast({d} as bigint)' for d in days) for _, _, days in whole)})")
    rows = tables.wide.select("id", "item_id", *LEAF_KEYS, sums.alias("units")).dropDuplicates(["id"])
    prices = price_maps(tables, F.col("sell_price"), F.col("sell_price") > 0)
    followed = [i for i, (start, _, _) in enumerate(whole[:-1]) if whole[i + 1][0] - start == dt.timedelta(days=7)]
    named = (f"named_struct('i', {i}, 'one', {whole[i][1]}, 'two', {whole[i + 1][1]})" for i in followed)
    pairs = F.expr(f"array({', '.join(named)})")

    def step(pair: Column) -> Column:
        before, now = F.try_element_at("prices", pair.one), F.try_element_at("prices", pair.two)
        sold, sells = F.get("units", pair.i), F.get("units", pair.i + 1)
        known = (sold > 0) & (sells > 0) & before.isNotNull() & now.isNotNull()
        x = F.when(before == now, 0.0).otherwise(F.log(now.cast("double") / before.cast("double")))
        return F.when(known, F.struct(x.alias("x"), F.log(sells / sold).alias("y")))

    steps = F.filter(F.transform(pairs, step), lambda s: s.isNotNull())
    changes = rows.join(prices.hint("merge"), ["store_id", "item_id"]).select(*LEAF_KEYS, F.inline(steps))
    x, y = F.col("x"), F.col("y")
    totals = changes.groupBy(*LEAF_KEYS).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count(F.when(x != 0, 1)).alias("price_changes"),
        F.sum(x * y).alias("xy"),
        F.sum(x * x).alias("xx"),
        F.sum(y * y).alias("yy"),
    )
    slope = F.when(F.col("price_changes") > 0, F.col("xy") / F.col("xx"))
    missed = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    error = F.when((F.col("steps") > 1) & slope.isNotNull(), F.sqrt(missed / ((F.col("steps") - 1) * F.col("xx"))))
    return totals.select(*LEAF_KEYS, "steps", "price_changes", slope.alias("elasticity"), error.alias("std_error"))
