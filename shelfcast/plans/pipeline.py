"""The forecasting pipeline as lazily built, shared DataFrames.

A :class:`Run` holds the raw tables and builds each intermediate table once
per run; every downstream table is an ordinary DataFrame plan on top of it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import anomaly, calendars, decompose, evaluate, hierarchy, ingest, models, naive, panel
from shelfcast.operators import publish, reconcile
from shelfcast.functions.columns import per_day, round_even
from shelfcast.sources.tables import LEAF_KEYS, SalesTables

RECONCILED = ("bu", "mint", "mint_ols")
NAIVE_FAMILIES = ("Naive", "Seasonal_naive")


def fit_partitions(spark) -> int:
    """Partitions for per-series model fits: few bytes but much CPU per series.

    An explicit count keeps adaptive execution from merging the small
    shuffle into a single task.
    """
    return max(8, 4 * spark.sparkContext.defaultParallelism)


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


@dataclass
class Run:
    """One forecasting run over a set of input tables.

    ``holdout`` is the number of months scored; the default holdout cutoff is
    the last history month minus ``holdout``.
    """

    tables: SalesTables
    holdout: int = 6
    period: int = 12
    _cache: dict = field(default_factory=dict, repr=False)

    @property
    def spark(self):
        return self.tables.spark

    @cached_property
    def bounds(self) -> DataFrame:
        return calendars.history_bounds(self.tables)

    @cached_property
    def last_date(self) -> dt.date:
        """Date of the last history day (one scalar read from the calendar)."""
        return self.bounds.first()["last_date"]

    @cached_property
    def last_month(self) -> dt.date:
        return self.last_date.replace(day=1)

    @cached_property
    def holdout_cutoff(self) -> dt.date:
        return add_months(self.last_month, -self.holdout)

    @property
    def year_end_horizon(self) -> int:
        return 12 - self.last_month.month

    @cached_property
    def working_days(self) -> DataFrame:
        return calendars.working_days(self.bounds)

    @cached_property
    def holidays(self) -> DataFrame:
        return calendars.holidays(self.bounds)

    @cached_property
    def item_months(self) -> DataFrame:
        return ingest.item_months(self.tables)

    def keep_item_months(self) -> "Run":
        """Save the item months in the checkpoint folder, for jobs that read them besides the leaves."""
        self.__dict__["item_months"] = self.item_months.checkpoint()
        return self

    @cached_property
    def leaf_months(self) -> DataFrame:
        return ingest.leaf_months(self.item_months)

    @cached_property
    def leaf_rates(self) -> DataFrame:
        """Leaf rate panel, saved once to the checkpoint folder.

        Everything downstream (hierarchy, every candidate model, scoring) reads
        this small table, so the ingest below it runs once per run.
        """
        return panel.leaf_daily_rates(self.leaf_months, self.working_days).checkpoint()

    @cached_property
    def node_rates(self) -> DataFrame:
        return hierarchy.node_rates(self.leaf_rates)

    @cached_property
    def series(self) -> DataFrame:
        """Long node series (node, measure, month, y), saved once to the checkpoint folder."""
        return hierarchy.series(self.node_rates).checkpoint()

    @cached_property
    def membership(self) -> DataFrame:
        return hierarchy.membership(self.leaf_rates.select(*LEAF_KEYS).distinct())

    @cached_property
    def n_nodes(self) -> int:
        """Number of hierarchy nodes: a scalar bounded by stores x departments."""
        return self.membership.select("node_id").distinct().count()

    # --- outlier repair and the cleaned panel ------------------------------------------

    def leaf_measures(self, leaves: list[tuple[str, str]] | None = None) -> DataFrame:
        """Raw leaf totals in long form: one row per leaf, measure (qty_sold / sales_amount) and month."""
        lm = self.leaf_rates
        if leaves:
            cond = None
            for store, dept in leaves:
                c = (F.col("store_id") == store) & (F.col("dept_id") == dept)
                cond = c if cond is None else cond | c
            lm = lm.where(cond)
        return lm.select(
            *LEAF_KEYS,
            "month",
            F.inline(
                F.array(
                    F.struct(F.lit("qty_sold").alias("measure"), F.col("qty_sold").cast("double").alias("value")),
                    F.struct(F.lit("sales_amount").alias("measure"), F.col("sales_amount").cast("double").alias("value")),
                )
            ),
        )

    def decomposed(self, leaves: list[tuple[str, str]] | None = None) -> DataFrame:
        """STL of every leaf's monthly units and revenue."""
        return decompose.decompose(self.leaf_measures(leaves), [*LEAF_KEYS, "measure"], "value", self.period)

    def flagged(self, leaves: list[tuple[str, str]] | None = None) -> DataFrame:
        """Decomposition with anomaly band and flag per leaf, measure and month.

        The decomposition is saved first, as the flags read it twice.
        """
        return anomaly.flag(self.decomposed(leaves).checkpoint(), [*LEAF_KEYS, "measure"])

    def repaired(self, leaves: list[tuple[str, str]] | None = None) -> DataFrame:
        """Flagged months with the repaired value per leaf, measure and month."""
        return anomaly.repair(self.flagged(leaves))

    def clean_panel(self) -> DataFrame:
        """Leaf panel with outliers repaired per measure, whole totals, working-day rates and gaps filled."""
        panel.assert_panel(self.leaf_rates, LEAF_KEYS)
        rep = self.repaired()
        whole = round_even(F.col("observed_clean"))
        totals = rep.groupBy(*LEAF_KEYS, "month").agg(
            F.max(F.when(F.col("measure") == "qty_sold", whole)).alias("qty_sold"),
            F.max(F.when(F.col("measure") == "sales_amount", whole)).alias("sales_amount"),
        )
        days = F.broadcast(self.working_days)
        rates = totals.join(days, "month", "left").select(
            *LEAF_KEYS,
            "month",
            "qty_sold",
            "sales_amount",
            per_day(F.col("qty_sold"), F.col("days")).alias("daily_qty"),
            per_day(F.col("sales_amount"), F.col("days")).alias("daily_sales"),
        )
        return panel.fill_gaps(rates, LEAF_KEYS, ["daily_qty", "daily_sales"])

    # --- naive-family candidates -------------------------------------------------

    def naive_base(self, cutoff, horizon: int, series: DataFrame | None = None, by=None) -> DataFrame:
        s = series if series is not None else self.series
        by = by or []
        n = naive.naive(s, cutoff, horizon, by).withColumn("model", F.lit("Naive_base"))
        sn = naive.seasonal_naive(s, cutoff, horizon, self.period, by).withColumn(
            "model", F.lit("Seasonal_naive_base")
        )
        return n.unionByName(sn)

    def candidates(
        self,
        base: DataFrame,
        weights: DataFrame,
        families: tuple[str, ...],
        by: list[str] | None = None,
    ) -> DataFrame:
        """Base forecasts plus their bottom-up, WLS and OLS minimum-trace versions.

        ``base`` has a ``model`` column ``<family>_base``; ``weights`` has
        ``family`` and ``weight`` per node and measure.
        """
        by = by or []
        cols = [*by, *hierarchy.NODE_COLS, "node_id", "measure", "model", "h", "month", "mean", "variance"]
        base = base.withColumn("family", F.regexp_replace("model", "_base$", "")).where(
            F.col("family").isin(*families)
        )
        grp = [*by, "measure", "family"]
        bu = reconcile.bottom_up(base, self.membership, grp).withColumn(
            "model", F.concat(F.col("family"), F.lit("_bu"))
        )
        complete = reconcile.complete_steps(base, self.n_nodes, grp)
        tagged = complete.select(
            "*",
            F.explode(
                F.array(
                    F.struct(F.concat("family", F.lit("_mint")).alias("target"), F.lit(True).alias("weighted")),
                    F.struct(F.concat("family", F.lit("_mint_ols")).alias("target"), F.lit(False).alias("weighted")),
                )
            ).alias("_t"),
        ).select("*", "_t.target", "_t.weighted").drop("_t", "model")
        w = weights.select(*by, "node_id", "measure", "family", "weight")
        tagged = tagged.join(w, [*by, "node_id", "measure", "family"], "left").withColumn(
            "weight", F.when(F.col("weighted"), F.col("weight")).otherwise(F.lit(1.0))
        )
        mint = reconcile.min_trace(
            tagged.withColumnRenamed("target", "model"), self.membership, [*by, "measure", "model"]
        )
        parts = [base.select(*cols), bu.select(*cols), mint.select(*cols)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def naive_candidates(
        self, cutoff, horizon: int, series: DataFrame | None = None, by=None, families: tuple[str, ...] = NAIVE_FAMILIES
    ) -> DataFrame:
        s = series if series is not None else self.series
        base = self.naive_base(cutoff, horizon, s, by)
        weights = naive.residual_weights(s, cutoff, by)
        return self.candidates(base, weights, families, by)

    # --- fitted model families (ETS, ARIMA) ---------------------------------------------

    def model_fits(self, family: str, cutoff, horizon: int, series: DataFrame | None = None, by=None) -> DataFrame:
        """The best model of one family for every node and measure up to ``cutoff`` (checkpointed)."""
        s = series if series is not None else self.series
        keys = [*(by or []), *hierarchy.NODE_COLS, "node_id", "measure"]
        known = s.where(F.col("month") <= cutoff)
        return models.best_fits(known, keys, family, self.period, horizon, fit_partitions(self.spark)).checkpoint()

    def all_candidates(self, cutoff, horizon: int, series: DataFrame | None = None, by=None) -> DataFrame:
        """All sixteen candidates: ETS, ARIMA, naive and seasonal naive, each base and reconciled three ways."""
        s = series if series is not None else self.series
        by = by or []
        cols = [*by, *hierarchy.NODE_COLS, "node_id", "measure", "model", "h", "month", "mean", "variance"]
        base = self.naive_base(cutoff, horizon, s, by).select(*cols)
        keys = [*by, *hierarchy.NODE_COLS, "node_id", "measure"]
        residuals = []
        for family in models.FAMILIES:
            fits = self.model_fits(family, cutoff, horizon, s, by)
            forecasts = models.forecast_rows(fits, keys, horizon).withColumn("model", F.lit(f"{family}_base"))
            base = base.unionByName(forecasts.select(*cols))
            residuals.append(models.residual_rows(fits, keys).withColumn("family", F.lit(family)))
        res = residuals[0].unionByName(residuals[1])
        nodes = s.where(F.col("month") <= cutoff)
        weights = naive.residual_weights(s, cutoff, by).unionByName(
            naive.weights_from_residuals(res, nodes, by)
        )
        return self.candidates(base, weights, ("ETS", "ARIMA", *NAIVE_FAMILIES), by)

    def year_end(self, candidates_fn) -> DataFrame:
        """Holdout choice per leaf and measure, then the winners' year-end forecasts in the published layout.

        Each series is taken up to both origins, the holdout's and the last month, so that
        one pass fits and reconciles all candidates.
        """
        origins = {self.holdout_cutoff: self.holdout, self.last_month: self.year_end_horizon}
        cutoff = F.explode(F.array(*[F.lit(o) for o in origins])).alias("cutoff")
        found = candidates_fn(F.col("cutoff"), max(origins.values()), self.series.select("*", cutoff), ["cutoff"]).checkpoint()
        hold, final = (found.where((F.col("cutoff") == o) & (F.col("h") <= n)).drop("cutoff") for o, n in origins.items())
        best = evaluate.best_model(self.holdout_scores(hold, F.lit(self.holdout_cutoff)))
        return publish.wide_forecast(self.chosen_forecasts(best, final), self.working_days)

    def use_clean_panel(self) -> "Run":
        """Forecast from the outlier-repaired, gap-filled panel instead of the raw rates."""
        clean = self.clean_panel().checkpoint()
        self.__dict__["series"] = hierarchy.series(hierarchy.node_rates(clean)).checkpoint()
        return self

    # --- scoring and choice ---------------------------------------------------------

    def holdout_scores(self, candidates: DataFrame, cutoff, series: DataFrame | None = None, by=None) -> DataFrame:
        s = series if series is not None else self.series
        return evaluate.accuracy(candidates, s, cutoff, by, self.period)

    def chosen_forecasts(self, best: DataFrame, final: DataFrame, by=None) -> DataFrame:
        """Leaf rows of ``final`` whose model won at that leaf and measure."""
        by = by or []
        leaf = final.where(F.col("level") == 0)
        keys = [*by, "store_id", "dept_id", "measure", "model"]
        return leaf.join(best.select(*keys), keys, "left_semi")

    def naive_year_end(self) -> DataFrame:
        """Published year-end leaf forecasts, choosing among the naive-family candidates."""
        return self.year_end(self.naive_candidates)
