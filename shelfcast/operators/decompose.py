"""Seasonal-trend decomposition (STL, periodic season) of every series at once.

Each series (one key and measure, a few dozen months) is one
``applyInPandas`` group; Spark spreads the groups over executors, so the
number of series can grow without any one task holding more than one series.

The per-series step is robust STL with a periodic season: the season is the
(robustly weighted) mean of each calendar month's detrended values, centred
to sum to zero over a year; the trend is a local-linear LOESS with tricube
weights; outer passes down-weight large remainders with bisquare weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def default_trend_window(n: int, period: int = 12) -> int:
    """Trend window (odd number of months): half the series, at least period + 1, at most 60."""
    w = max(period + 1, min(60, int(np.ceil(n / 2))))
    return w if w % 2 == 1 else w + 1


def loess(x: np.ndarray, y: np.ndarray, span: int, weights: np.ndarray) -> np.ndarray:
    """Local-linear LOESS fit at every ``x`` using the ``span`` nearest points, tricube x robustness weights."""
    n = len(x)
    q = min(span, n)
    d = np.abs(x[:, None] - x[None, :])
    h = np.sort(d, axis=1)[:, q - 1]
    if span > n:
        h = h + (span - n) / 2.0
    h = np.maximum(h, 1e-12)
    u = np.clip(d / h[:, None], 0.0, 1.0)
    w = (1 - u**3) ** 3 * weights[None, :]
    sw = w.sum(axis=1)
    sw = np.where(sw > 0, sw, 1.0)
    xm = (w * x[None, :]).sum(axis=1) / sw
    ym = (w * y[None, :]).sum(axis=1) / sw
    dx = x[None, :] - xm[:, None]
    sxx = (w * dx * dx).sum(axis=1)
    sxy = (w * dx * (y[None, :] - ym[:, None])).sum(axis=1)
    slope = np.where(sxx > 1e-12, sxy / np.where(sxx > 1e-12, sxx, 1.0), 0.0)
    return ym + slope * (x - xm)


def stl(
    t: np.ndarray,
    y: np.ndarray,
    period: int = 12,
    trend_window: int | None = None,
    inner: int = 1,
    outer: int = 15,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Robust periodic STL of ``y`` at integer times ``t``; returns season, trend, remainder."""
    n = len(y)
    tw = trend_window or default_trend_window(n, period)
    pos = np.mod(t, period)
    rw = np.ones(n)
    trend = np.zeros(n)
    season = np.zeros(n)
    x = t.astype(float)
    for it in range(outer + 1):
        for _ in range(inner):
            detr = y - trend
            means = np.zeros(period)
            for p in range(period):
                m = pos == p
                wsum = rw[m].sum()
                means[p] = (rw[m] * detr[m]).sum() / wsum if wsum > 0 else (detr[m].mean() if m.any() else 0.0)
            present = np.unique(pos)
            means = means - means[present].mean()
            season = means[pos]
            trend = loess(x, y - season, tw, rw)
        resid = y - season - trend
        if it == outer:
            break
        h = 6.0 * np.median(np.abs(resid))
        if h <= 1e-12:
            break
        u = np.clip(np.abs(resid) / h, 0.0, 1.0)
        rw = (1 - u**2) ** 2
    return season, trend, y - season - trend


STL_FIELDS = [
    T.StructField("month", T.DateType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("season", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("remainder", T.DoubleType()),
    T.StructField("decomposed", T.BooleanType()),
]


def decompose(
    series: DataFrame,
    keys: list[str],
    value: str = "y",
    period: int = 12,
    trend_window: int | None = None,
    min_length: int | None = None,
) -> DataFrame:
    """Season, trend and remainder per series (``keys``) and month.

    Series shorter than ``min_length`` (default two full periods plus one)
    are returned undecomposed: trend = observed, season = remainder = 0,
    ``decomposed`` false.
    """
    min_len = min_length or 2 * period + 1
    schema = T.StructType([series.schema[k] for k in keys] + STL_FIELDS)
    data = series.select(*keys, "month", F.col(value).cast("double").alias("observed"))

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month").reset_index(drop=True)
        y = pdf["observed"].to_numpy(dtype=float)
        t = np.array([d.year * 12 + d.month - 1 for d in pdf["month"]], dtype=np.int64)
        ok = len(y) >= min_len and np.all(np.isfinite(y))
        if ok:
            s, tr, r = stl(t, y, period, trend_window)
        else:
            s, tr, r = np.zeros(len(y)), y.copy(), np.zeros(len(y))
        out = pdf[keys + ["month", "observed"]].copy()
        out["season"], out["trend"], out["remainder"] = s, tr, r
        out["decomposed"] = bool(ok)
        return out

    parts = max(8, 4 * data.sparkSession.sparkContext.defaultParallelism)
    return data.repartition(parts, *keys).groupBy(*keys).applyInPandas(per_series, schema)


def seasonal_strength(decomposed: DataFrame, keys: list[str]) -> DataFrame:
    """``max(0, 1 - var(remainder) / var(season + remainder))`` per series."""
    sr = F.col("season") + F.col("remainder")
    agg = decomposed.groupBy(*keys).agg(
        F.var_samp("remainder").alias("_vr"),
        F.var_samp(sr).alias("_vsr"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.max(F.col("decomposed").cast("int")).alias("_d"),
    )
    strength = F.when(
        (F.col("_d") == 1) & (F.col("_vsr") > 0), F.greatest(F.lit(0.0), 1 - F.col("_vr") / F.col("_vsr"))
    )
    return agg.select(*keys, "n_months", strength.alias("seasonal_strength"))

