"""Exponential smoothing (ETS): errors, parameters and forecasts of one form for many series.

A form is (error, trend, season) such as ``("M", "Ad", "A")``.  Smoothing
parameters and initial states are fitted together.  Arrays hold one series per
row, in units of its own size.
"""

from __future__ import annotations

import numpy as np

def _between(x: np.ndarray, low, high) -> np.ndarray:
    return low + (high - low) / (1 + np.exp(-np.clip(x, -30, 30)))


def _names(form: tuple[str, str, str], m: int) -> list[str]:
    _, trend, season = form
    names = ["alpha", "l"] + ["beta", "b"] * (trend != "N") + ["phi"] * (trend == "Ad")
    return names + (["gamma"] + [f"s{j + 1}" for j in range(m - 1)] if season != "N" else [])


def start(y: np.ndarray, form: tuple[str, str, str], m: int) -> np.ndarray:
    """First guess: weak smoothing, the level of the first months and average seasons."""
    mean = y.mean(axis=1)
    columns = {"alpha": -1.0, "beta": -2.0, "gamma": -2.0, "phi": 1.0, "b": 0.0, "l": y[:, :m].mean(axis=1)}
    if form[2] != "N":
        for j in range(m - 1):
            month = y[:, j::m].mean(axis=1)
            columns[f"s{j + 1}"] = month / mean if form[2] == "M" else month - mean
    return np.column_stack([np.broadcast_to(columns[name], len(y)) for name in _names(form, m)])


def named(x: np.ndarray, form: tuple[str, str, str], m: int) -> dict[str, np.ndarray]:
    """Parameters by name: 0 < beta < alpha < 1, 0 < gamma < 1 - alpha, 0.8 < phi < 0.98; seasons balance out."""
    p = dict(zip(_names(form, m), x.T))
    p["alpha"] = _between(p["alpha"], 0, 1)
    if "beta" in p:
        p["beta"] = _between(p["beta"], 0, p["alpha"])
    if "phi" in p:
        p["phi"] = _between(p["phi"], 0.8, 0.98)
    if "gamma" in p:
        p["gamma"] = _between(p["gamma"], 0, 1 - p["alpha"])
        p[f"s{m}"] = (m if form[2] == "M" else 0) - sum(p[f"s{j + 1}"] for j in range(m - 1))
    return p


def in_units(name: str, form: tuple[str, str, str]) -> bool:
    """Whether a parameter scales with the series."""
    return name in ("l", "b") or name[0] == "s" and form[2] == "A"


def means(x: np.ndarray, y: np.ndarray, form: tuple[str, str, str], m: int) -> np.ndarray:
    """One-step means; months without a value (NaN) are taken to come as forecast."""
    p = named(x, form, m)
    level, slope, phi = p["l"], p.get("b", 0.0), p.get("phi", 1.0)
    seasons = [p.get(f"s{j + 1}", 0.0) for j in range(m)]
    out = np.empty((y.shape[1], len(y)))
    for t, value in enumerate(y.T):
        base, season = level + phi * slope, seasons[t % m]
        out[t] = base * season if form[2] == "M" else base + season
        miss = np.where(np.isnan(value), 0.0, value - out[t])
        by_level, by_season = (miss / season, miss / base) if form[2] == "M" else (miss, miss)
        level = base + p["alpha"] * by_level
        if form[1] != "N":
            slope = phi * slope + p["beta"] * by_level
        if form[2] != "N":
            seasons[t % m] = season + p["gamma"] * by_season
    return out.T


def errors(x: np.ndarray, y: np.ndarray, form: tuple[str, str, str], m: int) -> np.ndarray:
    """Errors whose sum of squares orders parameters as the likelihood does.

    With multiplicative error these are relative errors times the geometric
    mean of the one-step means, which must be positive.
    """
    mu = means(x, y, form, m)
    if form[0] == "A":
        return y - mu
    mu = np.where(mu > 0, mu, np.nan)
    return (y / mu - 1) * np.exp(np.log(mu).mean(axis=1, keepdims=True))


def usable(y: np.ndarray, form: tuple[str, str, str], m: int) -> np.ndarray:
    """Seasonal forms need two full seasons, multiplicative ones positive values."""
    long_enough = form[2] == "N" or y.shape[1] >= 2 * m
    return long_enough & ((form[0] == "A") | (y > 0).all(axis=1))


def forecast(x: np.ndarray, y: np.ndarray, form: tuple[str, str, str], m: int, horizon: int):
    """One-step errors, means and variances of the next months.

    A small surprise in the first month ahead shows how far errors carry into
    later means; the variances add up these effects.
    """
    n = y.shape[1]
    ahead = np.hstack([y, np.full((len(y), horizon + 1), np.nan)])
    mu = means(x, ahead, form, m)
    nudge = 1e-4 * np.abs(mu[:, n]).clip(1e-3)
    nudged = ahead.copy()
    nudged[:, n] = mu[:, n] + nudge
    carry = (means(x, nudged, form, m) - mu)[:, n + 1 :] / nudge[:, None]
    past, mu, after = mu[:, :n], mu[:, n:-1], mu[:, n + 1 :]
    size = mu if form[0] == "M" else np.ones_like(mu)
    sigma2 = (((y - past) / (past if form[0] == "M" else 1.0)) ** 2).mean(axis=1)
    if form[2] == "M":
        carry = carry * mu[:, :1] / after
    variance = size**2
    for h in range(1, horizon):
        reach = size[:, h : h + 1] if form[2] == "M" else size[:, :h]
        variance[:, h] += (carry[:, :h][:, ::-1] ** 2 * reach**2).sum(axis=1)
    return y - past, mu, variance * sigma2[:, None]
