"""Planning reports built on the forecasting run: each is a function of ``(spark, folder)`` returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import INTERVAL_Z, clamp0
from shelfcast.operators import anomaly, bridge, crossed, demand, elasticity, feed, hierarchy, ingest, item_nodes, models, naive
from shelfcast.operators import nowcast, outlook, reconcile, stockouts
from shelfcast.plans.jobs import classified_feed, run_for
from shelfcast.plans.pipeline import Run, add_months
from shelfcast.sources.tables import LEAF_KEYS, load_tables


def feed_restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How far restatements moved each store's monthly units from the first reports."""
    return feed.restatement_impact(feed.valid_records(classified_feed(run_for(spark, folder))))


def feed_months_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly feed units per store and department as they stood at each month end."""
    run = run_for(spark, folder)
    last = run.tables.calendar.agg(F.max("date").alias("last")).first()["last"].replace(day=1)
    return feed.months_as_known(
        feed.valid_records(classified_feed(run)), run.tables.wide, run.last_month, last
    )


def item_demand_classes(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how evenly every item sells in every store, and the demand class that follows."""
    return demand.demand_classes(ingest.packed_sales(load_tables(spark, folder)))


def revenue_change_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year revenue change per leaf and month, split into price, volume and assortment effects."""
    return bridge.revenue_change(ingest.priced_item_months(load_tables(spark, folder)))


def anomaly_repair_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier months per leaf and measure under both repair rules: moved inside the band, or scaled from its edge."""
    both = anomaly.repair_rules(run_for(spark, folder).flagged())
    name = F.when(F.col("measure") == "qty_sold", "qty").otherwise("sales")
    return both.select(
        *LEAF_KEYS,
        "month",
        name.alias("measure"),
        "observed",
        F.col("recomposed_l1").alias("band_low"),
        F.col("recomposed_l2").alias("band_high"),
        "direction",
        "repaired_inside",
        "repaired_scaled",
    )


def full_year_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Months sold so far plus the year-end forecast at every hierarchy node, against last year."""
    run = run_for(spark, folder)
    return outlook.full_year(run.leaf_rates, run.naive_year_end(), run.last_month.year)


def item_forecast_year_end(spark: SparkSession, folder: str) -> DataFrame:
    """Year-end leaf forecasts broken down to items by their share of the last twelve months."""
    run = run_for(spark, folder).keep_item_months()
    return outlook.item_forecasts(run.item_months, run.naive_year_end(), add_months(run.last_month, -11))


def month_end_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """On every day, where each store and department's units will stand at the end of the month."""
    days = ingest.daily_cells(load_tables(spark, folder)).groupBy(*LEAF_KEYS, "date")
    return nowcast.month_end(days.agg(F.coalesce(F.sum("qty_sold"), F.lit(0)).cast("bigint").alias("units")))


def stockout_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which an item that usually sells sold nothing, with the units lost."""
    return stockouts.stockout_gaps(load_tables(spark, folder))


def price_response(spark: SparkSession, folder: str) -> DataFrame:
    """Price elasticity of every store and department with its standard error."""
    return elasticity.price_response(load_tables(spark, folder))


def _item_rates(run: Run) -> DataFrame:
    """Reconciled rates of all item nodes, one row per node and forecast month, with the month's working ``days``."""
    days = {r["month"]: r["days"] for r in run.working_days.collect()}
    rates, months = item_nodes.month_rates(run.tables, days)
    ahead = [add_months(months[-1], h) for h in range(1, run.year_end_horizon + 1)]
    nodes = item_nodes.naive_choice(item_nodes.roll_up(rates, len(months)), len(months), run.holdout, len(ahead))
    found = crossed.reconcile_items(nodes.withColumn("grows", F.col("family") == "Naive"))
    steps = [F.struct(F.lit(m).alias("month"), F.lit(days[m]).alias("days")) for m in ahead]
    steps = F.array(*steps).cast("array<struct<month:date,days:int>>")  # empty after a December
    return found.select("*", F.posexplode(steps).alias("h", "_m")).select(
        *item_nodes.ITEM_NODE_COLS,
        "_m.*",
        F.when(F.col("grows"), "Naive").otherwise("Seasonal_naive").alias("family"),
        F.get("base", "h").alias("base"),
        "weight",
        F.get("rates", "h").alias("rate"),
        (F.col("variance") + F.col("h") * F.col("growth")).alias("variance"),
    ).withColumn("units", F.col("rate") * F.col("days"))


def item_coherent_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Year-end forecasts of every item in every store from its own history, which add up at every level above."""
    return _item_rates(run_for(spark, folder)).select(
        *item_nodes.ITEM_NODE_COLS, "month", "family", "base", "weight", "rate", "units"
    )


def item_forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction intervals of the coherent item forecasts at five levels, for items, stores and all nodes above."""
    levels = F.array(*[F.struct(F.lit(pct).alias("level_pct"), F.lit(z).alias("z")) for pct, z in INTERVAL_Z.items()])
    rows = _item_rates(run_for(spark, folder)).select("*", F.inline(levels))
    width = F.col("z") * F.sqrt("variance")
    return rows.select(
        *item_nodes.ITEM_NODE_COLS,
        "month",
        "level_pct",
        "units",
        "variance",
        clamp0((F.col("rate") - width) * F.col("days")).alias("lower"),
        clamp0((F.col("rate") + width) * F.col("days")).alias("upper"),
    )


def hierarchy_coherence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Largest gap between a parent's forecast and the sum of its children's, per candidate model and step."""
    run = run_for(spark, folder)
    candidates = run.all_candidates(F.lit(run.holdout_cutoff), run.holdout)
    nodes = run.membership.select(*hierarchy.NODE_COLS, "node_id").distinct()
    return reconcile.coherence(candidates, nodes)


def fitted_models(spark: SparkSession, folder: str) -> DataFrame:
    """The model that each family fits to every node of the cleaned panel, with its parameters and error variance.

    Naive families have no parameters and no AICc.  A series that no model of
    a family fits is listed as ``failed``.
    """
    run = run_for(spark, folder).use_clean_panel()
    keys = [*hierarchy.NODE_COLS, "measure"]
    columns = [*keys, "family", "n_obs", "spec", "parameters", "sigma2", "aicc", "status"]
    last = F.lit(run.last_month)
    months = run.series.groupBy("node_id", "measure").agg(F.count(F.lit(1)).cast("int").alias("n_obs"))
    naive_fits = naive.residual_weights(run.series, last).join(months, ["node_id", "measure"])
    known = F.col("sigma2").isNotNull()
    out = naive_fits.select(
        *keys,
        "family",
        "n_obs",
        F.when(known, F.col("family")).alias("spec"),
        F.when(known, F.create_map().cast("map<string,double>")).alias("parameters"),
        "sigma2",
        F.lit(None).cast("double").alias("aicc"),
        F.when(known, "ok").otherwise("failed").alias("status"),
    )
    for family in models.FAMILIES:
        fits = run.model_fits(family, last, 0).withColumn("family", F.lit(family))
        out = out.unionByName(fits.select(*columns))
    return out
