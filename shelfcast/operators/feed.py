"""Daily till feed: quarantine, resolution of copies and restatements, audits.

A feed record reports the units of one item in one store on one day.  Records
can arrive late, be delivered twice (same ``rec_id``) or be restated by a
later record with a new ``rec_id``; the latest arrival wins.

Plan shape: every step is keyed by (store, item) or (store, item, day), so
one shuffle by (store, item) serves the series check, copy removal and
resolution.  It has a task for each ``TOGETHER`` records, so that a task's memory
doesn't grow with the feed.  Copies of a record share every field, so they fall
into the same group and are removed by grouping on ``rec_id`` inside it rather
than by a separate global de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import month_start
from shelfcast.sources.tables import ITEM_KEYS

DAY_KEY = ["store_id", "item_id", "sale_date"]
#: Records dealt to one task, about.
TOGETHER = 250_000


def store_code(c) -> F.Column:
    """Store code as typed at the till, trimmed and upper-cased."""
    return F.upper(F.trim(c))


def classify(feed: DataFrame, calendar: DataFrame, wide: DataFrame, last_history_date) -> DataFrame:
    """Every feed row with ``store_code`` and ``reason`` (null for a valid record).

    Reasons, first that applies: ``null_qty``; ``bad_date`` (not a calendar
    day, or not after the last history day); ``unknown_series`` (no wide
    sales row for the item and store code).
    """
    days = calendar.select(F.col("date").alias("sale_date"), F.lit(True).alias("_cal"))
    series = wide.select("item_id", F.col("store_id").alias("store_code")).distinct().withColumn(
        "_known", F.lit(True)
    )
    tasks = feed.count() // TOGETHER + 1
    f = feed.withColumn("store_code", store_code(F.col("store_id"))).repartition(tasks, "store_code", "item_id")
    f = f.join(F.broadcast(days), "sale_date", "left").join(series, ["store_code", "item_id"], "left")
    reason = (
        F.when(F.col("qty").isNull(), "null_qty")
        .when(F.col("_cal").isNull() | (F.col("sale_date") <= F.lit(last_history_date)), "bad_date")
        .when(F.col("_known").isNull(), "unknown_series")
    )
    return f.withColumn("reason", reason).drop("_cal", "_known")


def quarantine(classified: DataFrame) -> DataFrame:
    """One row per distinct quarantined record with its store code and reason."""
    q = classified.where(F.col("reason").isNotNull())
    return q.groupBy("rec_id").agg(
        *[
            F.first(c).alias(c)
            for c in ["store_id", "store_code", "item_id", "sale_date", "qty", "arrived_at", "batch_file", "reason"]
        ]
    ).select("rec_id", "store_id", "store_code", "item_id", "sale_date", "qty", "arrived_at", "batch_file", "reason")


def valid_records(classified: DataFrame) -> DataFrame:
    """Distinct valid records keyed by store code, item and day (``store_id`` holds the code)."""
    v = classified.where(F.col("reason").isNull())
    return v.groupBy(F.col("store_code").alias("store_id"), "item_id", "sale_date", "rec_id").agg(
        F.first("qty").alias("qty"), F.first("arrived_at").alias("arrived_at")
    )


def resolve_days(valid: DataFrame) -> DataFrame:
    """One row per store, item and day: the latest arrival (ties to the larger rec_id) wins."""
    order = F.struct("arrived_at", "rec_id")
    latest = F.max_by(F.struct("qty", "rec_id", "arrived_at"), order)
    out = valid.groupBy(*DAY_KEY).agg(latest.alias("_w"), F.count(F.lit(1)).cast("int").alias("versions"))
    return out.select(*DAY_KEY, "_w.qty", "_w.rec_id", "_w.arrived_at", "versions")


def key_conflicts(valid: DataFrame) -> DataFrame:
    """Store-item-days reported by two or more distinct records: first and last report."""
    order = F.struct("arrived_at", "rec_id")
    rec = F.struct("qty", "arrived_at")
    out = valid.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min_by(rec, order).alias("_first"),
        F.max_by(rec, order).alias("_last"),
    )
    return out.where(F.col("versions") > 1).select(
        *DAY_KEY,
        "versions",
        F.col("_first.qty").alias("first_qty"),
        F.col("_last.qty").alias("last_qty"),
        F.col("_first.arrived_at").alias("first_arrived"),
        F.col("_last.arrived_at").alias("last_arrived"),
    )


def lateness_hours(sale_date, arrived_at) -> F.Column:
    """Hours from the end of the sale day (midnight after it, UTC) to arrival."""
    day_end_micros = (F.unix_date(sale_date).cast("long") + 1) * F.lit(86_400_000_000)
    return (F.unix_micros(arrived_at) - day_end_micros) / F.lit(3_600_000_000.0)


def late_arrivals(valid: DataFrame) -> DataFrame:
    """Per store and sale month: valid records, those later than 24 hours, and the worst lateness."""
    lh = lateness_hours(F.col("sale_date"), F.col("arrived_at"))
    v = valid.select("store_id", month_start(F.col("sale_date")).alias("month"), lh.alias("lh"))
    return v.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lh") > 24, 1)).alias("late_records"),
        F.max("lh").alias("max_lateness_hours"),
    )


def lateness_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: exact record count and approximate lateness percentiles (mergeable sketches)."""
    lh = lateness_hours(F.col("sale_date"), F.col("arrived_at"))
    v = valid.select("store_id", lh.alias("lh"))
    agg = v.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lh", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "store_id",
        "records",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def batch_file_audit(classified: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct records, repeats, quarantined records and arrival span."""
    per_rec = classified.groupBy("store_code", "item_id", "batch_file", "rec_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("reason").isNotNull().cast("int")).alias("q"),
        F.min("arrived_at").alias("lo"),
        F.max("arrived_at").alias("hi"),
    )
    out = per_rec.groupBy("batch_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_recs"),
        F.sum("q").cast("bigint").alias("quarantined"),
        F.min("lo").alias("first_arrived"),
        F.max("hi").alias("last_arrived"),
    )
    return out.select(
        "batch_file",
        "rows",
        "distinct_recs",
        (F.col("rows") - F.col("distinct_recs")).alias("repeated"),
        "quarantined",
        "first_arrived",
        "last_arrived",
    )


def priced_feed_months(
    days: DataFrame, calendar: DataFrame, prices: DataFrame, wide: DataFrame, by: list[str] | None = None
) -> DataFrame:
    """Resolved feed days priced by their retail week and summed per item month, and per columns in ``by``.

    Department, category and state come from the wide sales row of the item
    and store.
    """
    weeks = calendar.select(F.col("date").alias("sale_date"), "wm_yr_wk")
    price = prices.groupBy("store_id", "item_id", "wm_yr_wk").agg(F.max("sell_price").alias("sell_price"))
    keys = wide.groupBy("item_id", "store_id").agg(
        F.min("dept_id").alias("dept_id"), F.min("cat_id").alias("cat_id"), F.min("state_id").alias("state_id")
    )
    d = days.join(F.broadcast(weeks), "sale_date", "left").join(price.hint("merge"), ["store_id", "item_id", "wm_yr_wk"], "left")
    d = d.join(keys.hint("merge"), ["item_id", "store_id"], "left")
    return d.groupBy(*ITEM_KEYS, month_start(F.col("sale_date")).alias("month"), *(by or [])).agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("qty_sold"),
        F.coalesce(F.sum(F.col("qty") * F.col("sell_price")), F.lit(0)).cast("decimal(38,2)").alias("sales_amount"),
    )


def arrival_month(arrived_at: str = "arrived_at") -> F.Column:
    """First day of the calendar month (UTC) in which a record arrived."""
    return month_start(F.date_from_unix_date(F.floor(F.unix_micros(arrived_at) / F.lit(86_400_000_000)).cast("int")))


def day_changes(valid: DataFrame) -> DataFrame:
    """What each valid record changed its store, item and day by (``qty``), and the month in which it arrived (``since``).

    The changes until the end of a month add up to the quantities resolved from what had arrived by then.
    """
    before = F.lag("qty", 1, 0).over(Window.partitionBy(*DAY_KEY).orderBy("arrived_at", "rec_id"))
    return valid.select(*DAY_KEY, (F.col("qty") - before).alias("qty"), arrival_month().alias("since"))


def arrival_marks(valid: DataFrame) -> DataFrame:
    """``since, mark``: a hash of the records that arrived in each month, whatever their order."""
    record = F.xxhash64("store_id", "item_id", "sale_date", "rec_id", "qty", "arrived_at").cast("decimal(38,0)")
    mark = F.concat_ws("-", F.count(F.lit(1)), F.sum(record))
    return valid.groupBy(arrival_month().alias("since")).agg(mark.alias("mark"))


def merge_item_months(history: DataFrame, feed_months: DataFrame) -> DataFrame:
    """History item months plus feed item months, summed where both report (same key and month).

    The result is computed from the history table and the feed alone, so a
    rerun with the same feed gives the same table.
    """
    cols = [*ITEM_KEYS, "month", "qty_sold", "sales_amount"]
    both = history.select(*cols).unionByName(feed_months.select(*cols))
    return both.groupBy(*ITEM_KEYS, "month").agg(
        F.sum("qty_sold").cast("bigint").alias("qty_sold"),
        F.sum("sales_amount").cast("decimal(38,2)").alias("sales_amount"),
    )


def restatement_impact(valid: DataFrame) -> DataFrame:
    """Per store and sale month: units as first reported and as resolved, and how far they moved."""
    order = F.struct("arrived_at", "rec_id")
    days = valid.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("qty", order).cast("bigint").alias("first"),
        F.max_by("qty", order).cast("bigint").alias("last"),
    )
    return days.groupBy("store_id", month_start(F.col("sale_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("item_days"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("restated_days"),
        F.sum("first").alias("first_units"),
        F.sum("last").alias("resolved_units"),
        F.sum(F.col("last") - F.col("first")).alias("net_change"),
        F.sum(F.abs(F.col("last") - F.col("first"))).alias("gross_change"),
    )


def months_as_known(valid: DataFrame, wide: DataFrame, first_known, last_known) -> DataFrame:
    """Monthly units per store and department as known at the end of each month from ``first_known`` to ``last_known``.

    A record changes its day by its quantity less that of the record before
    it, from the month of its arrival on.  What was known at a month end is
    the sum of the changes until then, so no record is repeated per month end.
    """
    changes = day_changes(valid).select(
        "store_id", "item_id", month_start(F.col("sale_date")).alias("month"), "since", F.col("qty").cast("bigint").alias("change")
    )
    by_item = changes.groupBy("store_id", "item_id", "month", "since").agg(F.sum("change").alias("change"))
    depts = wide.groupBy("store_id", "item_id").agg(F.min("dept_id").alias("dept_id"))
    leaf = ["store_id", "dept_id", "month"]
    moves = by_item.join(depts, ["store_id", "item_id"]).groupBy(*leaf, "since").agg(F.sum("change").alias("change"))
    months = moves.groupBy(*leaf).agg(
        F.collect_list(F.struct("since", "change")).alias("moves"), F.sum("change").alias("final_units")
    )
    ends = F.sequence(F.greatest("month", F.lit(first_known)), F.lit(last_known), F.expr("interval 1 month"))
    known = months.where(F.col("month") <= F.lit(last_known)).select("*", F.explode(ends).alias("end"))
    units = F.aggregate(
        "moves", F.lit(0).cast("bigint"), lambda acc, x: acc + F.when(x["since"] <= F.col("end"), x["change"]).otherwise(0)
    )
    return known.withColumn("known_units", units).select(
        F.last_day("end").alias("known_at"),
        *leaf,
        "known_units",
        "final_units",
        (F.col("final_units") - F.col("known_units")).alias("still_to_come"),
    )
