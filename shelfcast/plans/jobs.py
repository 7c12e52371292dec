"""Forecasting jobs: each is a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds the input tables (``store_item_days``, ``calendar_days``,
``week_prices``, ``unit_feed``).  Jobs that save a table write it under the
session's shared work folder (``spark.checkpoint.dir``) and return the saved
table read back.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators import evaluate, hierarchy, ingest, models, naive, panel, publish, reconcile
from shelfcast.operators.hierarchy import NODE_COLS
from shelfcast.plans.pipeline import Run, add_months
from shelfcast.sources import month_parts, stage
from shelfcast.sources.tables import ITEM_KEYS, LEAF_KEYS, load_tables

FC_OUT = [*NODE_COLS, "measure", "h", "month", "mean", "variance"]
SCORE_OUT = [*NODE_COLS, "measure", "model", "rmse", "mase", "mape"]


def run_for(spark: SparkSession, folder: str, **kw) -> Run:
    return Run(load_tables(spark, folder), **kw)


def stage_root(spark: SparkSession, folder: str) -> str:
    """Stage folder of one input folder, under the shared work folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{stage.work_dir(spark)}/shelfcast/{tag}"


def _date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    y, m = str(value).split("-")[:2]
    return dt.date(int(y), int(m), 1)


# --- ingest and calendars ---------------------------------------------------------


def ingest_item_months(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units and revenue per item and store, saved as the item-month stage table."""
    run = run_for(spark, folder)
    out = run.item_months.select(*ITEM_KEYS, "month", "qty_sold", "sales_amount")
    return stage.publish(out, f"{stage_root(spark, folder)}/item_months", label="history")


def working_days_table(spark: SparkSession, folder: str) -> DataFrame:
    """Working days per month over the history's years, saved as a stage table."""
    run = run_for(spark, folder)
    return stage.publish(run.working_days, f"{stage_root(spark, folder)}/working_days")


def holiday_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fixed public holidays of every history year."""
    return run_for(spark, folder).holidays.select("year", "rule", "date", "weekday")


def leaf_months(spark: SparkSession, folder: str) -> DataFrame:
    """Raw department-store-month totals (no outlier repair)."""
    return run_for(spark, folder).leaf_months.select(*LEAF_KEYS, "month", "qty_sold", "sales_amount")


def leaf_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf totals as whole per-working-day rates."""
    return run_for(spark, folder).leaf_rates


def validate_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Wide sales ids with copies, missing or negative days, or hierarchy breaks."""
    return ingest.validate_daily_units(load_tables(spark, folder))


def unpivot_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Wide daily sales reshaped to one row per distinct id and day."""
    cells = ingest.daily_cells(load_tables(spark, folder))
    return cells.select(*ingest.WIDE_KEYS, "d", "date", "wm_yr_wk", "qty_sold")


def priced_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units with the week's shelf price and the day's revenue."""
    p = ingest.priced_daily_units(load_tables(spark, folder))
    return p.select("id", "store_id", "item_id", "date", "wm_yr_wk", "qty_sold", "sell_price", "revenue")


def unpriced_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold on days without a price, per store, item and month."""
    return ingest.unpriced_sales_days(load_tables(spark, folder))


def price_week_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Retail weeks missing inside each store-item price history."""
    return ingest.price_week_gaps(load_tables(spark, folder))


def series_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per leaf and measure: is the series long and varied enough for seasonal models?"""
    return panel.series_readiness(run_for(spark, folder).leaf_rates)


# --- hierarchy ----------------------------------------------------------------------


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's monthly rate series."""
    return run_for(spark, folder).node_rates


def hierarchy_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Node x leaf summing table."""
    m = run_for(spark, folder).membership
    return m.select(*NODE_COLS, *[f"leaf_{k}" for k in LEAF_KEYS], "n_leaves")


def hierarchy_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw monthly totals at every node of the hierarchy."""
    return hierarchy.node_month_totals(run_for(spark, folder).leaf_months)


# --- naive family ---------------------------------------------------------------------


def naive_forecast(spark: SparkSession, folder: str, cutoff=None, horizon: int = 6) -> DataFrame:
    """Last-value forecasts for every node and measure."""
    run = run_for(spark, folder)
    c = _date(cutoff) if cutoff else run.holdout_cutoff
    return naive.naive(run.series, F.lit(c), horizon).select(*FC_OUT)


def seasonal_naive_forecast(spark: SparkSession, folder: str, cutoff=None, horizon: int = 6) -> DataFrame:
    """Same-month-last-year forecasts for every node and measure."""
    run = run_for(spark, folder)
    c = _date(cutoff) if cutoff else run.holdout_cutoff
    return naive.seasonal_naive(run.series, F.lit(c), horizon).select(*FC_OUT)


def residual_weights(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """One-step residual variances per node, measure and naive family."""
    run = run_for(spark, folder)
    c = _date(cutoff) if cutoff else run.holdout_cutoff
    w = naive.residual_weights(run.series, F.lit(c))
    return w.select(*NODE_COLS, "measure", "family", "n", "sigma2", "weight")


def _snaive_reconciled(spark, folder, which: str, cutoff=None, horizon: int = 6) -> DataFrame:
    run = run_for(spark, folder)
    c = _date(cutoff) if cutoff else run.holdout_cutoff
    base = naive.seasonal_naive(run.series, F.lit(c), horizon)
    if which == "bu":
        out = reconcile.bottom_up(base, run.membership, ["measure"])
        return out.select(*FC_OUT)
    complete = reconcile.complete_steps(base, run.n_nodes, ["measure"])
    if which == "wls":
        w = naive.residual_weights(run.series, F.lit(c)).where(F.col("family") == "Seasonal_naive")
        complete = complete.join(w.select("node_id", "measure", "weight"), ["node_id", "measure"], "left")
    else:
        complete = complete.withColumn("weight", F.lit(1.0))
    return reconcile.min_trace(complete, run.membership, ["measure"]).select(*FC_OUT)


def reconcile_bottom_up(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-naive forecasts made coherent by summing leaves."""
    return _snaive_reconciled(spark, folder, "bu")


def reconcile_min_trace_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-naive forecasts reconciled by unweighted minimum trace."""
    return _snaive_reconciled(spark, folder, "ols")


def reconcile_min_trace_wls(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-naive forecasts reconciled by residual-variance-weighted minimum trace."""
    return _snaive_reconciled(spark, folder, "wls")


def candidate_forecasts_naive(spark: SparkSession, folder: str, cutoff=None, horizon: int = 6) -> DataFrame:
    """The eight naive-family candidates at every node."""
    run = run_for(spark, folder)
    c = _date(cutoff) if cutoff else run.holdout_cutoff
    out = run.naive_candidates(F.lit(c), horizon)
    return out.select(*NODE_COLS, "measure", "model", "h", "month", "mean", "variance")


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MASE and MAPE of every naive-family candidate on the holdout."""
    run = run_for(spark, folder)
    c = F.lit(run.holdout_cutoff)
    return run.holdout_scores(run.naive_candidates(c, run.holdout), c).select(*SCORE_OUT)


def best_model_per_leaf(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest-MAPE naive-family candidate per leaf and measure."""
    run = run_for(spark, folder)
    c = F.lit(run.holdout_cutoff)
    best = evaluate.best_model(run.holdout_scores(run.naive_candidates(c, run.holdout), c))
    return best.select(*LEAF_KEYS, "measure", "model", "mape", "rmse", "mase")


def winner_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each candidate wins per measure."""
    run = run_for(spark, folder)
    c = F.lit(run.holdout_cutoff)
    best = evaluate.best_model(run.holdout_scores(run.naive_candidates(c, run.holdout), c))
    return evaluate.winner_counts(best)


def prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-naive node forecasts with central intervals at five levels."""
    fc = seasonal_naive_forecast(spark, folder)
    iv = publish.intervals(fc)
    return iv.select(*FC_OUT[:-2], "level_pct", "mean", "lower", "upper")


def monthly_totals_from_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf interval forecasts converted back to monthly totals."""
    run = run_for(spark, folder)
    fc = naive.seasonal_naive(run.series, F.lit(run.holdout_cutoff), run.holdout)
    iv = publish.intervals(fc.where(F.col("level") == 0))
    out = publish.to_monthly_totals(iv, run.working_days)
    return out.select(*LEAF_KEYS, "measure", "h", "month", "level_pct", "point", "lower", "upper")


def node_forecast_totals(spark: SparkSession, folder: str, model: str = "Seasonal_naive_mint") -> DataFrame:
    """Year-end monthly totals with intervals at every node from one coherent model."""
    run = run_for(spark, folder)
    family = model.removesuffix("_ols").rsplit("_", 1)[0]
    fc = run.naive_candidates(F.lit(run.last_month), run.year_end_horizon, families=(family,)).where(F.col("model") == model)
    out = publish.to_monthly_totals(publish.intervals(fc), run.working_days)
    return out.select(*NODE_COLS, "measure", "month", "level_pct", "point", "lower", "upper")


def forecast_year_end_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Year-end leaf forecasts from the naive-family winners, written as one CSV file."""
    run = run_for(spark, folder)
    wide = run.naive_year_end().select(*publish.PUBLISHED_COLUMNS)
    return _write_published(spark, wide, f"{stage_root(spark, folder)}/forecast_naive_csv")


def _write_published(spark: SparkSession, wide: DataFrame, folder: str) -> DataFrame:
    target = stage.write_single_csv(wide, folder)
    return (
        spark.read.schema(wide.schema)
        .option("header", True)
        .option("nullValue", "NA")
        .csv(target)
    )


def rolling_origin_backtest(spark: SparkSession, folder: str, cutoffs=None, horizon: int = 6) -> DataFrame:
    """Naive-family holdout scores at several forecast origins, with each origin's leaf winners."""
    run = run_for(spark, folder)
    if cutoffs is None:
        cutoffs = [run_month for run_month in _default_origins(run)]
    cut = F.explode(F.array(*[F.lit(_date(c)) for c in cutoffs])).alias("cutoff")
    s = run.series.select("*", cut)
    by = ["cutoff"]
    cands = run.naive_candidates(F.col("cutoff"), horizon, s, by)
    scores = run.holdout_scores(cands, F.col("cutoff"), s, by)
    place = F.row_number().over(Window.partitionBy(*by, "node_id", "measure").orderBy(*evaluate.rank_key()))
    winner = F.when(F.col("level") == 0, place == 1)
    return scores.select("cutoff", *SCORE_OUT[:-3], "rmse", "mase", "mape", winner.alias("winner"))


def _default_origins(run: Run) -> list[dt.date]:
    return [add_months(run.holdout_cutoff, -3 * k) for k in (4, 3, 2, 1, 0)]


# --- feed ----------------------------------------------------------------------------


def classified_feed(run: Run) -> DataFrame:
    from shelfcast.operators import feed

    t = run.tables
    return feed.classify(t.feed, t.calendar, t.wide, run.last_date)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that cannot be counted, with the reason; saved to their own table."""
    from shelfcast.operators import feed

    run = run_for(spark, folder)
    q = feed.quarantine(classified_feed(run))
    return stage.publish(q, f"{stage_root(spark, folder)}/feed_quarantine")


def feed_clean_daily(spark: SparkSession, folder: str) -> DataFrame:
    """One resolved quantity per store, item and day; saved as a stage table."""
    from shelfcast.operators import feed

    run = run_for(spark, folder)
    days = feed.resolve_days(feed.valid_records(classified_feed(run)))
    out = days.select("store_id", "item_id", "sale_date", "qty", "rec_id", "arrived_at", "versions")
    return stage.publish(out, f"{stage_root(spark, folder)}/feed_clean_daily")


def feed_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Store-item-days with restatements: first and last reported quantity."""
    from shelfcast.operators import feed

    run = run_for(spark, folder)
    return feed.key_conflicts(feed.valid_records(classified_feed(run)))


def feed_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How late valid feed records arrive, per store and sale month."""
    from shelfcast.operators import feed

    run = run_for(spark, folder)
    return feed.late_arrivals(feed.valid_records(classified_feed(run)))


def feed_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-store lateness percentiles of valid feed records."""
    from shelfcast.operators import feed

    run = run_for(spark, folder)
    return feed.lateness_quantiles(feed.valid_records(classified_feed(run)))


def feed_batch_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered feed file: rows, repeats, quarantined records and arrival span."""
    from shelfcast.operators import feed

    run = run_for(spark, folder)
    return feed.batch_file_audit(classified_feed(run))


def feed_only_months(run: Run) -> DataFrame:
    """Item months of the resolved, priced feed days alone."""
    from shelfcast.operators import feed

    t = run.tables
    days = feed.resolve_days(feed.valid_records(classified_feed(run)))
    return feed.priced_feed_months(days, t.calendar, t.prices, t.wide)


def _refresh_item_months(spark: SparkSession, folder: str, run: Run) -> tuple[str, DataFrame]:
    """Bring the versioned item months up to date with the feed; returns their folder and manifest."""
    from shelfcast.operators import feed

    t = run.tables
    valid = feed.valid_records(classified_feed(run))
    months = [(r["since"], r["mark"]) for r in feed.arrival_marks(valid).orderBy("since").collect()]  # a row for each month
    arrivals = [month_parts.Arrivals(None, _input_mark(run))]
    arrivals += [month_parts.Arrivals(add_months(m, 1) - dt.timedelta(days=1), mark) for m, mark in months]

    def changes() -> DataFrame:
        priced = feed.priced_feed_months(feed.day_changes(valid), t.calendar, t.prices, t.wide, ["since"])
        versions = F.array_position(F.array(*[F.lit(m) for m, _ in months]), F.col("since"))
        return priced.withColumn("version", versions.cast("int"))

    table = f"{stage_root(spark, folder)}/item_month_versions"
    return table, month_parts.refresh(spark, table, arrivals, lambda: run.item_months, changes)


def saved_item_months(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    """Item months of the history and the feed, from the saved table; only what is new is read again."""
    table, _ = _refresh_item_months(spark, folder, run)
    return month_parts.read_version(spark, table)


def feed_item_months(spark: SparkSession, folder: str) -> DataFrame:
    """Item-month table extended with the feed's months; a rerun with the same feed writes nothing."""
    return saved_item_months(spark, folder, run_for(spark, folder)).select(*ITEM_KEYS, "month", "qty_sold", "sales_amount")


def item_month_versions(spark: SparkSession, folder: str) -> DataFrame:
    """What each saved version of the item months holds, and which version wrote each month's part."""
    _, found = _refresh_item_months(spark, folder, run_for(spark, folder))
    return found.select("version", "known_at", "month", "item_rows", "qty_sold", "sales_amount", "written_in")


def extended_leaf_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf rate panel extended with the months the feed reports."""
    run = run_for(spark, folder)
    leaf = ingest.leaf_months(saved_item_months(spark, folder, run))
    return panel.leaf_daily_rates(leaf, run.working_days)


# --- decomposition, outliers and the cleaned panel -------------------------------------

COMPONENTS = ["observed", "trend", "season", "remainder"]


def stl_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Season, trend and remainder of every leaf's monthly units and revenue."""
    return run_for(spark, folder).decomposed()


def anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier months per leaf and measure with their band and direction."""
    rep = run_for(spark, folder).repaired()
    return rep.drop("observed_clean")


def anomaly_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf month with its repaired value (outliers moved inside the band, rounded)."""
    rep = run_for(spark, folder).repaired()
    return rep.select(*LEAF_KEYS, "measure", "month", "observed", "anomaly", "direction", "observed_clean")


def clean_leaf_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier-repaired monthly leaf panel with working-day rates and gaps filled; saved for forecasting."""
    out = run_for(spark, folder).clean_panel().select(
        *LEAF_KEYS, "month", "qty_sold", "sales_amount", "daily_qty", "daily_sales"
    )
    return stage.publish(out, f"{stage_root(spark, folder)}/clean_panel")


def seasonal_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of the yearly season per node and measure (decides seasonal differencing)."""
    from shelfcast.operators import decompose

    run = run_for(spark, folder)
    keys = [*NODE_COLS, "measure"]
    dec = decompose.decompose(run.series, keys, "y", run.period)
    return decompose.seasonal_strength(dec, keys)


def decomposition_report(spark: SparkSession, folder: str, leaves=None) -> DataFrame:
    """Observed, trend, season and remainder of monthly revenue as (month, component, value) rows.

    ``leaves`` is a list of (store_id, dept_id); None reports every leaf.
    """
    run = run_for(spark, folder)
    dec = run.decomposed(leaves).where(F.col("measure") == "sales_amount")
    comps = F.array(
        *[F.struct(F.lit(i + 1).alias("component_order"), F.lit(c).alias("component"), F.col(c).alias("value"))
          for i, c in enumerate(COMPONENTS)]
    )
    return dec.select(*LEAF_KEYS, "month", F.inline(comps)).select(
        *LEAF_KEYS, "month", "component", "component_order", "value"
    )


def anomaly_report(spark: SparkSession, folder: str, leaves=None) -> DataFrame:
    """Observed monthly revenue with its anomaly band and flag: the table behind the anomaly chart."""
    rep = run_for(spark, folder).repaired(leaves).where(F.col("measure") == "sales_amount")
    return rep.select(
        *LEAF_KEYS, "month", "observed", "recomposed_l1", "recomposed_l2", "anomaly", "direction"
    )


def observed_vs_cleaned_report(spark: SparkSession, folder: str, leaves=None) -> DataFrame:
    """Observed and repaired monthly revenue as (month, series, value) rows."""
    rep = run_for(spark, folder).repaired(leaves).where(F.col("measure") == "sales_amount")
    pairs = F.array(
        F.struct(F.lit("observed").alias("series"), F.col("observed").alias("value")),
        F.struct(F.lit("cleaned").alias("series"), F.col("observed_clean").alias("value")),
    )
    return rep.select(*LEAF_KEYS, "month", F.inline(pairs))


# --- feed-driven refresh and scoring of published forecasts ------------------------------


def _published_long(wide: DataFrame) -> DataFrame:
    """Published 27-column forecasts as one row per leaf, month and measure."""
    parts = []
    for measure, prefix, point in (("sales", "sales", "sales_amount"), ("qty", "qty", "qty_amount")):
        cols = [F.col(point).alias("forecast")]
        for lv in publish.LEVELS:
            cols += [
                F.col(f"{prefix}_conf_int_{lv}_lower").alias(f"lower_{lv}"),
                F.col(f"{prefix}_conf_int_{lv}_upper").alias(f"upper_{lv}"),
            ]
        parts.append(wide.select("store_id", "dept_id", "key_date", F.lit(measure).alias("measure"), *cols))
    return parts[0].unionByName(parts[1])


def forecasts_vs_actuals(run: Run, published: DataFrame, item_month: DataFrame | None = None) -> DataFrame:
    """Published leaf forecasts joined with the feed's actual monthly totals.

    Forecast months all follow the history, so the feed alone has their actuals.
    """
    item_month = item_month if item_month is not None else feed_only_months(run)
    months = item_month.groupBy("store_id", "dept_id", F.col("month").alias("key_date")).agg(
        F.sum("qty_sold").cast("double").alias("qty"), F.sum("sales_amount").cast("double").alias("sales")
    )
    long = _published_long(published).join(months, ["store_id", "dept_id", "key_date"], "left")
    actual = F.coalesce(F.when(F.col("measure") == "sales", F.col("sales")).otherwise(F.col("qty")), F.lit(0.0))
    long = long.withColumn("actual", actual)
    inside = {
        f"inside_{lv}": (F.col(f"lower_{lv}") <= F.col("actual")) & (F.col("actual") <= F.col(f"upper_{lv}"))
        for lv in publish.LEVELS
    }
    return long.select(
        "store_id",
        "dept_id",
        "key_date",
        "measure",
        F.col("forecast").cast("bigint").alias("forecast"),
        "actual",
        (F.col("actual") - F.col("forecast")).alias("error"),
        *[c.alias(n) for n, c in inside.items()],
    )


def forecast_vs_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Published year-end naive-family forecasts scored against the feed's actuals."""
    run = run_for(spark, folder)
    return forecasts_vs_actuals(run, run.naive_year_end())


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of leaves whose actual fell inside each published interval, per measure and month."""
    fva = forecast_vs_actuals(spark, folder)
    lv = F.array(*[F.struct(F.lit(v).alias("level_pct"), F.col(f"inside_{v}").alias("_in")) for v in publish.LEVELS])
    out = fva.select("measure", "key_date", F.inline(lv)).groupBy("measure", "key_date", "level_pct").agg(
        F.count(F.lit(1)).alias("leaves"), F.count(F.when(F.col("_in"), 1)).alias("covered")
    )
    return out.withColumn("coverage", F.col("covered") / F.col("leaves"))


def fill_item_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Item-store monthly series made regular inside their own spans; inserted months are marked."""
    months = saved_item_months(spark, folder, run_for(spark, folder))
    filled = panel.fill_gaps(
        months, ["item_id", "store_id"], ["qty_sold"], flag="filled", carry=["dept_id", "cat_id", "state_id"]
    )
    return filled.select(*ITEM_KEYS, "month", "qty_sold", "sales_amount", "filled")


def approx_active_items(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct items sold per store and month (HyperLogLog++ sketches)."""
    cells = ingest.daily_cells(load_tables(spark, folder)).where(F.col("qty_sold") > 0)
    return cells.groupBy("store_id", "month").agg(
        F.approx_count_distinct("item_id", rsd).alias("active_items")
    )


def approx_daily_units_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of daily units per department, from each series' first sale."""
    packed = ingest.packed_sales(load_tables(spark, folder))
    first = F.array_position(F.transform("units", lambda x: F.coalesce(x > 0, F.lit(False))), True)
    # Explode only each row's tail from its first sale on, so the position
    # search runs once per row rather than once per cell.
    tail = F.slice("units", F.col("_first"), F.size("units") - F.col("_first") + 1)
    cells = (
        packed.select("dept_id", "units", first.alias("_first"))
        .where(F.col("_first") > 0)
        .select("dept_id", F.explode(tail).alias("v"))
        .where(F.col("v").isNotNull())
    )
    agg = cells.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.percentile_approx("v", [0.25, 0.5, 0.75, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "dept_id",
        "cells",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])],
    )


def monthly_reforecast(spark: SparkSession, folder: str, origins=None) -> DataFrame:
    """Year-end leaf forecasts re-published at each month end as the feed extends the history."""
    run = run_for(spark, folder)
    leaf = ingest.leaf_months(saved_item_months(spark, folder, run))
    rates = panel.leaf_daily_rates(leaf, run.working_days).checkpoint()
    run.__dict__["membership"] = hierarchy.membership(rates.select(*LEAF_KEYS).distinct())
    ext = hierarchy.series(hierarchy.node_rates(rates))
    if origins is None:
        origins = [add_months(run.last_month, k) for k in range(0, 12 - run.last_month.month)]
    origins = [_date(o) for o in origins]
    o = F.explode(F.array(*[F.lit(v) for v in origins])).alias("origin")
    s = ext.select("*", o).where(F.col("month") <= F.col("origin")).checkpoint()
    by = ["origin"]
    hold_cut = F.add_months(F.col("origin"), -run.holdout)
    hold = run.naive_candidates(hold_cut, run.holdout, s, by)
    scores = evaluate.accuracy(hold, s, hold_cut, by, run.period)
    best = evaluate.best_model(scores, by)
    horizon = max(12 - v.month for v in origins)
    final = run.naive_candidates(F.col("origin"), max(horizon, 1), s, by).where(
        F.col("h") <= 12 - F.month("origin")
    )
    chosen = run.chosen_forecasts(best, final, by)
    wide = publish.wide_forecast(chosen, run.working_days, by)
    return wide.select("origin", *publish.PUBLISHED_COLUMNS)


def _files_mark(*tables: DataFrame) -> str:
    """A hash of the names, sizes and times of the tables' files."""
    files = [t.select("_metadata.*") for t in tables]
    names = functools.reduce(DataFrame.unionByName, files).select(
        "file_path", "file_size", "file_modification_time"
    ).distinct()
    mark = names.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)")).alias("mark")).first()["mark"]
    return f"{int(mark or 0) % 2**64:016x}"


def _input_mark(run: Run) -> str:
    """A mark of the history's input files."""
    return _files_mark(run.tables.wide, run.tables.calendar, run.tables.prices)


def forecast_run_resumable(spark: SparkSession, folder: str, run_id: str = "default") -> DataFrame:
    """Ingest, preparation and forecasting as stages handing over through saved tables.

    Each stage's output is saved under the run's folder; a rerun with the same
    ``run_id`` reads every finished stage back and starts at the first one
    that has no saved output.  Changed input files start a new run.
    """
    run = run_for(spark, folder)
    root = f"{stage_root(spark, folder)}/runs/{run_id}-{_input_mark(run)}"

    def stage_table(name: str, build):
        saved = stage.read_latest(spark, f"{root}/{name}")
        return saved if saved is not None else stage.publish(build(), f"{root}/{name}")

    items = stage_table("item_months", lambda: run.item_months)
    days = stage_table("working_days", lambda: run.working_days)
    rates = stage_table(
        "leaf_rates", lambda: panel.leaf_daily_rates(ingest.leaf_months(items), days)
    )
    run.__dict__["working_days"] = days
    run.__dict__["leaf_rates"] = rates
    return stage_table("forecast", lambda: run.naive_year_end().select(*publish.PUBLISHED_COLUMNS))


# --- fitted model families and the full candidate set ----------------------------------------


def ets_forecast(spark: SparkSession, folder: str, cutoff=None, horizon: int = 6) -> DataFrame:
    """Automatically selected exponential smoothing per node and measure: means and variances per step."""
    run = run_for(spark, folder)
    c = _date(cutoff) if cutoff else run.holdout_cutoff
    fits = run.model_fits("ETS", F.lit(c), horizon)
    return models.forecast_rows(fits, [*NODE_COLS, "measure"], horizon).select(*FC_OUT, "spec", "status")


def arima_forecast(spark: SparkSession, folder: str, cutoff=None, horizon: int = 6) -> DataFrame:
    """Automatically selected seasonal ARIMA per node and measure: means and variances per step."""
    run = run_for(spark, folder)
    c = _date(cutoff) if cutoff else run.holdout_cutoff
    fits = run.model_fits("ARIMA", F.lit(c), horizon)
    return models.forecast_rows(fits, [*NODE_COLS, "measure"], horizon).select(*FC_OUT, "spec", "status")


def candidate_forecasts_all(spark: SparkSession, folder: str, cutoff=None, horizon: int = 6) -> DataFrame:
    """All sixteen candidates at every node."""
    run = run_for(spark, folder)
    c = _date(cutoff) if cutoff else run.holdout_cutoff
    out = run.all_candidates(F.lit(c), horizon)
    return out.select(*NODE_COLS, "measure", "model", "h", "month", "mean", "variance")


def holdout_accuracy_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MASE and MAPE of all sixteen candidates on the holdout."""
    run = run_for(spark, folder)
    c = F.lit(run.holdout_cutoff)
    return run.holdout_scores(run.all_candidates(c, run.holdout), c).select(*SCORE_OUT)


def best_model_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest-MAPE model per leaf and measure among all sixteen candidates."""
    run = run_for(spark, folder)
    c = F.lit(run.holdout_cutoff)
    best = evaluate.best_model(run.holdout_scores(run.all_candidates(c, run.holdout), c))
    return best.select(*LEAF_KEYS, "measure", "model", "mape", "rmse", "mase")


def forecast_year_end(spark: SparkSession, folder: str) -> DataFrame:
    """Year-end leaf forecasts from the outlier-repaired panel, choosing among all sixteen candidates.

    Written as one CSV file with a header, the published columns and NA for nulls.
    """
    run = run_for(spark, folder).use_clean_panel()
    wide = run.year_end(run.all_candidates).select(*publish.PUBLISHED_COLUMNS)
    return _write_published(spark, wide, f"{stage_root(spark, folder)}/forecast_csv")


# --- streaming ---------------------------------------------------------------------------------


def _stream_days(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    from shelfcast.streaming import feed_stream

    t = run.tables
    # A stream knows a file by its path alone, so a feed file that was replaced starts a new one.
    out_dir = f"{stage_root(spark, folder)}/streams/feed_records-{_files_mark(t.feed)}"
    # A file stream watches a folder or a glob; the bracket makes the single
    # feed file a glob that matches only itself.
    source = f"{folder.rstrip('/')}/unit_feed.parque[t]"
    feed_stream.start_resolution(spark, source, t.calendar, t.wide, run.last_date, out_dir).awaitTermination()
    return feed_stream.current_days(spark, out_dir)


def feed_stream_item_months(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved feed units per store, item and month, kept by a restartable streaming job."""
    from shelfcast.streaming import feed_stream

    run = run_for(spark, folder)
    return feed_stream.item_months(_stream_days(spark, folder, run))


def feed_stream_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily store totals of resolved feed units, kept by a restartable streaming job."""
    from shelfcast.streaming import feed_stream

    run = run_for(spark, folder)
    return feed_stream.store_days(_stream_days(spark, folder, run))


def feed_stream_forecast_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date feed actuals (from the streaming job) against the published leaf forecasts."""
    from shelfcast.operators import feed

    run = run_for(spark, folder)
    days = _stream_days(spark, folder, run)
    t = run.tables
    months = feed.priced_feed_months(days, t.calendar, t.prices, t.wide)
    return forecasts_vs_actuals(run, run.naive_year_end(), months)
