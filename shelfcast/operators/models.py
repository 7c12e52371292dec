"""Model search: exponential smoothing (ETS) and seasonal ARIMA, chosen per series.

Every series is packed into one row and exploded to one row per candidate
model.  Tasks fit the candidates that they hold, an aggregate keeps the lowest
AICc per series, and only the winner forecasts.  A series is as long as the
history has months, so no task needs more than a batch of such rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import arima, smoothing
from shelfcast.operators.fitting import aicc, least_squares
from shelfcast.operators.hierarchy import NODE_COLS

FAMILIES = {"ETS": smoothing, "ARIMA": arima}
FIT_FIELDS = "parameters map<string,double>, sigma2 double, errors array<double>, means array<double>, variances array<double>"


def _packed(series: DataFrame, keys: list[str]) -> DataFrame:
    rows = F.array_sort(F.collect_list(F.struct("month", F.col("y").cast("double").alias("y"))))
    return series.groupBy(*keys).agg(rows.alias("_r")).select(*keys, F.col("_r.month").alias("months"), F.col("_r.y").alias("y"))


def _each(rows: DataFrame, **choices) -> DataFrame:
    for name, values in choices.items():
        rows = rows.select("*", F.explode(values).alias(name))
    return rows


def _smoothing_candidates(packed: DataFrame, period: int) -> DataFrame:
    texts = {"error": ("A", "M"), "trend": ("N", "A", "Ad"), "season": ("N", "A", "M")}
    rows = _each(packed, **{k: F.array(*map(F.lit, v)) for k, v in texts.items()})
    form = F.array(*texts)
    spec = F.concat(F.lit("ETS("), F.concat_ws(",", form), F.lit(")"))
    return rows.where("not (error = 'A' and season = 'M')").select(*packed.columns, form.alias("form"), spec.alias("spec"))


def _arima_candidates(packed: DataFrame, period: int) -> DataFrame:
    @F.pandas_udf("d int, sd int")
    def differences(y: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([arima.differences(v, period) for v in y], columns=["d", "sd"])

    short, seasonal = (F.sequence(F.lit(0), F.lit(most)) for most in (arima.MAX_ORDER, arima.MAX_SEASONAL))
    times = F.col("_d.d") + F.col("_d.sd")
    constant = F.when(times == 0, F.array(F.lit(1))).when(times == 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = _each(packed.withColumn("_d", differences("y")), p=short, q=short, sp=seasonal, sq=seasonal, constant=constant)
    order = [F.col(c) for c in ("p", "_d.d", "q", "sp", "_d.sd", "sq")]
    spec = F.format_string(f"ARIMA(%d,%d,%d)(%d,%d,%d)[{period}]", *order)
    form = F.array(*[c.cast("string") for c in [*order, F.col("constant")]])
    return rows.where(F.expr("p + q + sp + sq") <= arima.MAX_SUM).select(*packed.columns, form.alias("form"), spec.alias("spec"))


CANDIDATES = {"ETS": _smoothing_candidates, "ARIMA": _arima_candidates}


def _alike(pdf: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, tuple, np.ndarray, np.ndarray]]:
    """Rows of one form and length, with their values in units of their spread."""
    for (form, _), part in pdf.groupby([pdf["form"].map(tuple), pdf["y"].map(len)], sort=False):
        y = np.stack(part["y"])
        unit = y.std(axis=1)
        unit = np.where(unit > 0, unit, np.abs(y).max(axis=1).clip(1e-9))
        yield part, tuple(int(v) if v.isdigit() else v for v in form), y / unit[:, None], unit


def best_fits(series: DataFrame, keys: list[str], family: str, period: int, horizon: int, partitions: int) -> DataFrame:
    """The best model of ``family`` for every series, its parameters, errors and forecasts.

    ``series`` has one row per series (``keys``) and month with its value
    ``y``.  Returns the keys, ``months``, ``n_obs``, ``spec``, ``parameters``,
    ``sigma2`` (mean squared one-step error), ``aicc``, ``errors`` (of the last
    months), ``means`` and ``variances`` (one per step ahead) and ``status``:
    ``failed``, with nulls, where a value is missing or no candidate fits.
    """
    module = FAMILIES[family]
    ids = [k for k in keys if k not in NODE_COLS]
    id_type = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in ids)
    packed = _packed(series, keys)
    whole = packed.where(F.forall("y", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & (F.size("y") > 3))
    spread = whole.select(*ids, "y").repartition(partitions, *ids)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for part, form, y, _ in _alike(pdf):
                fits = module.usable(y, form, period)
                if not fits.any():
                    continue
                part, y = part[fits], y[fits]
                x, cost = least_squares(lambda x, rows: module.errors(x, y[rows], form, period), module.start(y, form, period))
                n = module.errors(x[:1], y[:1], form, period).shape[1]
                out = part[[*ids, "form", "spec"]].assign(x=list(x), aicc=aicc(cost, n, x.shape[1] + 1))
                yield out[np.isfinite(out["aicc"])]

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for part, form, y, unit in _alike(pdf):
                x = np.stack(part["x"])
                err, mean, variance = module.forecast(x, y, form, period, max(horizon, 1))
                values = {k: v * unit if module.in_units(k, form) else v for k, v in module.named(x, form, period).items()}
                yield part[[*ids, "spec", "aicc"]].assign(
                    parameters=[{k: float(v[i]) for k, v in values.items()} for i in range(len(part))],
                    sigma2=(err**2).mean(axis=1) * unit**2,
                    errors=list(err * unit[:, None]),
                    means=list(mean * unit[:, None]),
                    variances=list(variance * unit[:, None] ** 2),
                )

    # Series with the same candidate are fitted together; blocks make about as many such groups as there are tasks.
    block = F.pmod(F.xxhash64(*ids), F.lit(max(1, partitions // 16)))
    scored = CANDIDATES[family](spread, period).repartition(partitions, "form", block).mapInPandas(
        score, f"{id_type}, form array<string>, spec string, x array<double>, aicc double"
    )
    best = scored.groupBy(*ids).agg(F.min_by(F.struct("form", "spec", "x", "aicc"), F.struct("aicc", "spec", "form")).alias("_b"))
    chosen = whole.select(*ids, "y").join(best.select(*ids, "_b.*"), ids)
    fitted = chosen.mapInPandas(forecast, f"{id_type}, spec string, aicc double, {FIT_FIELDS}")
    status = F.when(F.col("spec").isNull(), "failed").otherwise("ok")
    return packed.select(*keys, "months", F.size("y").alias("n_obs")).join(fitted, ids, "left").withColumn("status", status)


def forecast_rows(fits: DataFrame, keys: list[str], horizon: int) -> DataFrame:
    """One row per series and step ahead; means and variances are null where no model fits."""
    steps = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(max(horizon, 1)))).alias("h")).where(F.col("h") <= horizon)
    return steps.select(
        *keys,
        "h",
        F.add_months(F.element_at("months", -1), F.col("h")).alias("month"),
        F.get("means", F.col("h") - 1).alias("mean"),
        F.get("variances", F.col("h") - 1).alias("variance"),
        "spec",
        "status",
    )


def residual_rows(fits: DataFrame, keys: list[str]) -> DataFrame:
    """One-step errors ``e`` by month; months lost to differencing have none."""
    last = F.slice("months", F.size("months") - F.size("errors") + 1, F.size("errors"))
    return fits.where("errors is not null").select(*keys, F.inline(F.arrays_zip(last.alias("month"), F.col("errors").alias("e"))))
