"""The model search on seeded series made for each test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import arima, models, smoothing
from shelfcast.operators.fitting import least_squares


def _fit(module, y, form, m=12):
    return least_squares(lambda x, rows: module.errors(x, y[rows], form, m), module.start(y, form, m))[0]


def _arma(n, ar, ma, seed):
    e = np.random.default_rng(seed).normal(size=n + 1)
    y = np.zeros(n)
    for t in range(n):
        y[t] = (ar * y[t - 1] if t else 0.0) + e[t + 1] + ma * e[t]
    return y


def test_arima_recovers_its_coefficients():
    y = np.stack([_arma(3000, 0.6, 0.3, seed) for seed in range(3)])
    form = (1, 0, 1, 0, 0, 0, 1)
    got = arima.named(_fit(arima, y, form), form, 12)
    assert np.allclose(got["ar1"], 0.6, atol=0.08) and np.allclose(got["ma1"], 0.3, atol=0.08)


def test_smoothing_recovers_its_weight():
    e = np.random.default_rng(3).normal(size=(3, 2000))
    y = 50 + e + 0.4 * (np.cumsum(e, axis=1) - e)
    form = ("A", "N", "N")
    assert np.allclose(smoothing.named(_fit(smoothing, y, form), form, 12)["alpha"], 0.4, atol=0.06)


@pytest.mark.parametrize("form, lag", [((0, 1, 0, 0, 0, 0, 0), 1), ((0, 0, 0, 0, 1, 0, 0), 12)])
def test_plain_differences_forecast_like_the_naive_models(form, lag):
    y = np.random.default_rng(5).normal(50, 5, (2, 48))
    err, mean, variance = arima.forecast(np.zeros((2, 0)), y, form, 12, 14)
    assert np.allclose(mean, y[:, [48 - lag + h % lag for h in range(14)]])
    assert np.allclose(err, y[:, lag:] - y[:, :-lag])
    assert np.allclose(variance, (err**2).mean(axis=1)[:, None] * (np.arange(14) // lag + 1))


def test_smoothing_variance_follows_the_formula():
    y = np.random.default_rng(7).normal(50, 5, (1, 48))
    form = ("A", "N", "N")
    x = _fit(smoothing, y, form)
    err, _, variance = smoothing.forecast(x, y, form, 12, 5)
    alpha = smoothing.named(x, form, 12)["alpha"][0]
    assert np.allclose(variance[0], (err**2).mean() * (1 + np.arange(5) * alpha**2), rtol=1e-4)


@pytest.fixture(scope="module")
def series(spark):
    draw = np.random.default_rng(11)
    shape = 50 + 10 * np.sin(np.arange(48) * np.pi / 6)
    values = {"walk": 90 + draw.normal(0, 3, 48).cumsum(), "season": shape + draw.normal(0, 2, 48), "zero": np.zeros(48)}
    values |= {f"{k} x1000": 1000 * v for k, v in values.items()} | {"short": np.ones(2), "gap": np.array([1.0, np.nan] * 10)}
    rows = [(k, dt.date(2011 + t // 12, t % 12 + 1, 1), float(v)) for k, y in values.items() for t, v in enumerate(y)]
    return spark.createDataFrame(rows, "node_id string, month date, y double")


@pytest.mark.parametrize("family", ["ETS", "ARIMA"])
def test_search_ignores_the_unit_and_keeps_every_series(series, family, monkeypatch):
    monkeypatch.setattr(arima, "MAX_SUM", 2)
    fits = models.best_fits(series, ["node_id"], family, 12, 7, 8).cache()
    got = {r["node_id"]: r for r in fits.collect()}
    assert {k for k, r in got.items() if r["status"] == "failed"} == {"short", "gap"}
    for name in ("walk", "season", "zero"):
        one, thousand = got[name], got[f"{name} x1000"]
        assert one["spec"] == thousand["spec"]
        assert np.allclose(np.array(one["means"]) * 1000, thousand["means"], rtol=1e-3, atol=1e-6)
        assert np.abs(one["means"]).max() <= 200
    steps = models.forecast_rows(fits, ["node_id"], 7)
    assert steps.count() == 7 * len(got)
    assert steps.where("h = 1 and node_id = 'walk'").first()["month"] == dt.date(2015, 1, 1)
    last = models.residual_rows(fits, ["node_id"]).where("node_id = 'walk'").agg(F.max("month")).first()[0]
    assert last == dt.date(2014, 12, 1)
