"""Monthly leaf panel: working-day rates, gap filling and readiness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import per_day
from shelfcast.sources.tables import LEAF_KEYS


def leaf_daily_rates(leaf_month: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``days`` and whole per-working-day rates ``daily_qty`` and ``daily_sales``.

    ``days`` is the small month -> working days table and is broadcast.
    """
    j = leaf_month.join(F.broadcast(days), "month", "left")
    return j.select(
        *LEAF_KEYS,
        "month",
        "days",
        "qty_sold",
        "sales_amount",
        per_day(F.col("qty_sold"), F.col("days")).alias("daily_qty"),
        per_day(F.col("sales_amount"), F.col("days")).alias("daily_sales"),
    )


def key_violations(df: DataFrame, keys: list[str], index: str = "month") -> DataFrame:
    """Rows of ``keys + index`` that occur more than once (a panel must have none)."""
    return df.groupBy(*keys, index).count().where(F.col("count") > 1)


def assert_panel(df: DataFrame, keys: list[str], index: str = "month") -> None:
    """Reject a panel with two rows for one key and month."""
    bad = key_violations(df, keys, index).limit(1).collect()
    if bad:
        raise ValueError(f"panel has repeated {keys + [index]}: {bad[0].asDict()}")


def fill_gaps(
    df: DataFrame,
    keys: list[str],
    zero_cols: list[str],
    index: str = "month",
    flag: str | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Insert the months missing inside each series' own span.

    Inserted rows get 0 in ``zero_cols``, the series' values of ``carry`` and
    null elsewhere; ``flag`` (if given) marks them.  Each row is expanded up
    to the month before the next one, so the table is read once.
    """
    kept = {*keys, *(carry or [])}
    following = F.lead(index).over(Window.partitionBy(*keys).orderBy(index))
    last = F.greatest(F.add_months(following, -1), F.col(index))
    months = df.withColumn("_months", F.sequence(index, last, F.expr("interval 1 month")))
    rows = months.select("*", F.posexplode("_months").alias("_gap", "_month"))
    own = F.col("_gap") == 0
    cols = []
    for c in df.columns:
        if c == index:
            cols.append(F.col("_month").alias(c))
        elif c in kept:
            cols.append(F.col(c))
        elif c in zero_cols:
            cols.append(F.when(own, F.col(c)).otherwise(F.lit(0)).cast(df.schema[c].dataType).alias(c))
        else:
            cols.append(F.when(own, F.col(c)).alias(c))
    if flag:
        cols.append((~own).alias(flag))
    return rows.select(*cols)


def series_readiness(rates: DataFrame) -> DataFrame:
    """Per leaf and measure: length, span, zero months and a status for model choice."""
    long = rates.select(
        *LEAF_KEYS,
        "month",
        F.inline(
            F.array(
                F.struct(F.lit("sales").alias("measure"), F.col("daily_sales").alias("y")),
                F.struct(F.lit("qty").alias("measure"), F.col("daily_qty").alias("y")),
            )
        ),
    )
    agg = long.groupBy(*LEAF_KEYS, "measure").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.when(F.col("y") == 0, 1)).cast("int").alias("zero_months"),
        F.countDistinct("y").alias("_distinct"),
        F.count("y").alias("_nonnull"),
    )
    constant = (F.col("_distinct") <= 1) & (F.col("_nonnull") == F.col("n_months"))
    status = (
        F.when(F.col("n_months") < 13, "too_short")
        .when(F.col("n_months") < 25, "no_decomposition")
        .when(constant, "constant")
        .when(F.col("zero_months") > 0, "has_zeros")
        .otherwise("ok")
    )
    return agg.select(
        *LEAF_KEYS, "measure", "n_months", "first_month", "last_month", "zero_months", status.alias("status")
    )
