"""Monthly series of single items and of everything above them, one row per node.

Nodes cross the product levels (all, category, department, item) with the
places (all, state, store).  A node's months lie in one array, so rolling up
needs one shuffle of a row per item and store and never one per month.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ingest import day_index
from shelfcast.sources.tables import SalesTables

ITEM_NODE_KEYS = ["cat_id", "dept_id", "item_id", "state_id", "store_id"]
ITEM_NODE_COLS = [*ITEM_NODE_KEYS, "level"]
_PRODUCTS, _PLACES = ITEM_NODE_KEYS[:3], ITEM_NODE_KEYS[3:]
_SETS = [_PRODUCTS[:p] + _PLACES[:g] for p in range(4) for g in range(3)]

SEASON = 12
LEAST_WEIGHT = 1e-8


def month_rates(tables: SalesTables, working_days: dict[dt.date, int]) -> tuple[DataFrame, list[dt.date]]:
    """Units per working day of every item and store as an array ``y``, and the months that it covers.

    The days of a month are summed inside their row.  Copies of an id are
    removed after that, when a row holds one value a month.
    """
    columns: dict[dt.date, list[str]] = {}
    for row in day_index(tables).where("month is not null").collect():  # one row for each day column
        columns.setdefault(row["month"], []).append(row["d"])
    months = sorted(columns)

    def rate(month: dt.date) -> str:
        return f"({' + '.join(f'coalesce(cast({d} as bigint), 0)' for d in columns[month])}) / {working_days[month]}D"

    # Thousands of columns are named in one expression, as each call takes its time.
    rows = tables.wide.select("id", *ITEM_NODE_KEYS, F.expr(f"array({', '.join(map(rate, months))})").alias("y"))
    return rows.dropDuplicates(["id"]).drop("id"), months


def roll_up(rates: DataFrame, months: int) -> DataFrame:
    """Every node's series: rolled-up keys are null, and ``level`` adds 16, 8, 4, 2, 1 for them in order."""
    level = reduce(Column.__add__, [F.grouping(k) * (16 >> i) for i, k in enumerate(ITEM_NODE_KEYS)]).cast("int")
    sums = F.array(*[F.sum(F.get("y", F.lit(i))) for i in range(months)])
    return rates.groupingSets(_SETS, *ITEM_NODE_KEYS).agg(level.alias("level"), sums.alias("y")).select(*ITEM_NODE_COLS, "y")


def naive_choice(nodes: DataFrame, months: int, holdout: int, horizon: int) -> DataFrame:
    """The better naive family of each node with its forecasts ``base`` and error variance ``weight``.

    The families repeat the last value or the last season.  The one with the
    lower error over the last ``holdout`` months wins, the seasonal one if both
    are equal.
    """
    if months < SEASON + holdout or not 0 <= horizon <= SEASON:
        raise ValueError(f"needs {SEASON + holdout} months of history and at most {SEASON} to forecast, got {months} and {horizon}")

    def at(i: int) -> Column:
        return F.get("y", F.lit(i))

    def squares(lag: int) -> Column:
        late, early = F.slice("y", lag + 1, months - lag), F.slice("y", 1, months - lag)
        return F.aggregate(F.zip_with(late, early, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x) / (months - lag)

    def missed(source) -> Column:
        errors = [at(i) - at(source(i)) for i in range(months - holdout, months)]
        return F.round(F.sqrt(reduce(Column.__add__, [e * e for e in errors]) / holdout), 9)

    seasonal = missed(lambda i: i - SEASON) <= missed(lambda i: months - holdout - 1)
    last, season = ([at(i) for i in places] for places in ([months - 1] * horizon, range(months - SEASON, months - SEASON + horizon)))
    return nodes.withColumn("_s", seasonal).select(
        *ITEM_NODE_COLS,
        F.when(F.col("_s"), "Seasonal_naive").otherwise("Naive").alias("family"),
        F.when(F.col("_s"), F.array(*season)).otherwise(F.array(*last)).cast("array<double>").alias("base"),
        F.greatest(F.when(F.col("_s"), squares(SEASON)).otherwise(squares(1)), F.lit(LEAST_WEIGHT)).alias("weight"),
    )
