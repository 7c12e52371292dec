"""Seasonal ARIMA: differencing, errors, parameters and forecasts of one order for many series.

A form is (p, d, q, P, D, Q, constant).  Coefficients come from partial
autocorrelations below one, so every model is stationary and invertible.
Lag polynomials are arrays with one row per series and one column per lag.
"""

from __future__ import annotations

import numpy as np

from shelfcast.operators.decompose import stl

MAX_ORDER, MAX_SEASONAL, MAX_SUM = 5, 2, 6


def _moving(x: np.ndarray, poly: np.ndarray) -> np.ndarray:
    """Apply a lag polynomial; months before the first count as zero."""
    out = np.zeros((len(poly), x.shape[1]))
    for lag in np.flatnonzero(poly.any(axis=0)):
        if lag < x.shape[1]:
            out[:, lag:] += poly[:, lag : lag + 1] * x[:, : x.shape[1] - lag]
    return out


def _undo(x: np.ndarray, poly: np.ndarray, past: np.ndarray | None = None) -> np.ndarray:
    """The series that ``poly`` turns into ``x``, continuing ``past``."""
    lags = np.flatnonzero(poly[:, 1:].any(axis=0)) + 1
    if not len(lags):
        return x
    before = np.zeros((lags.max(), len(x))) if past is None else np.vstack([np.zeros((lags.max(), len(x))), past.T])
    first = len(before)
    out = np.vstack([before, x.T])
    coefs = poly[:, lags].T
    for t in range(first, len(out)):
        out[t] -= (coefs * out[t - lags]).sum(axis=0)
    return out[first:].T


def _difference(d: int, seasonal: int, m: int) -> np.ndarray:
    poly = np.ones(1)
    for lag in [1] * d + [m] * seasonal:
        poly = np.convolve(poly, [1.0] + [0.0] * (lag - 1) + [-1.0])
    return poly[None, :]


def _stationary(y: np.ndarray) -> bool:
    """KPSS test of a steady level at 5 %."""
    n = len(y)
    e = y - y.mean()
    spread = e @ e / n
    lags = int(3 * np.sqrt(n) / 13)
    for k in range(1, lags + 1):
        spread += 2 * (1 - k / (lags + 1)) * (e[k:] @ e[:-k]) / n
    return spread <= 1e-12 or (np.cumsum(e) ** 2).sum() / (n * n * spread) < 0.463


def differences(y: np.ndarray, m: int) -> tuple[int, int]:
    """How often to difference one series: by month while its level moves, by season if that is strong."""
    y = y / (np.std(y) or 1.0)
    seasonal = 0
    if len(y) > 2 * m:
        season, _, rest = stl(np.arange(len(y)), y, m)
        both = np.var(season + rest)
        seasonal = int(both > 0 and 1 - np.var(rest) / both >= 0.64)
    if seasonal:
        y = y[m:] - y[:-m]
    d = 0
    while d < 2 and len(y) > 8 and not _stationary(y):
        y, d = np.diff(y), d + 1
    return d, seasonal


def _coefficients(x: np.ndarray) -> np.ndarray:
    partial = 0.98 * np.tanh(x)
    out = np.empty_like(x)
    for k in range(x.shape[1]):
        before = out[:, :k].copy()
        out[:, :k] = before - partial[:, k : k + 1] * before[:, ::-1]
        out[:, k] = partial[:, k]
    return out


def _split(x: np.ndarray, form: tuple[int, ...]) -> list[np.ndarray]:
    p, _, q, sp, _, sq, _ = form
    *parts, mean = np.split(x, np.cumsum([p, sp, q, sq]), axis=1)
    return [*map(_coefficients, parts), mean if mean.shape[1] else np.zeros((len(x), 1))]


def _product(short: np.ndarray, seasonal: np.ndarray, m: int) -> np.ndarray:
    factor = np.hstack([np.ones((len(short), 1)), -short])
    width = factor.shape[1]
    out = np.zeros((len(short), width + m * seasonal.shape[1]))
    out[:, :width] = factor
    for k in range(seasonal.shape[1]):
        out[:, m * (k + 1) : m * (k + 1) + width] -= seasonal[:, k : k + 1] * factor
    return out


def _differenced(y: np.ndarray, form: tuple[int, ...], m: int) -> np.ndarray:
    poly = _difference(form[1], form[4], m)
    return _moving(y, np.repeat(poly, len(y), axis=0))[:, poly.shape[1] - 1 :]


def start(y: np.ndarray, form: tuple[int, ...], m: int) -> np.ndarray:
    """First guess: weak autoregression around the mean."""
    p, _, q, sp, _, sq, constant = form
    guess = np.array([0.1] * (p + sp) + [0.0] * (q + sq))
    x = np.tile(guess, (len(y), 1))
    return np.hstack([x, _differenced(y, form, m).mean(axis=1, keepdims=True)]) if constant else x


def errors(x: np.ndarray, y: np.ndarray, form: tuple[int, ...], m: int) -> np.ndarray:
    """One-step errors of the differenced series, the same months for every order."""
    ar, sar, ma, sma, mean = _split(x, form)
    return _undo(_moving(_differenced(y, form, m) - mean, _product(ar, sar, m)), _product(ma, sma, m))


def usable(y: np.ndarray, form: tuple[int, ...], m: int) -> np.ndarray:
    """The differenced series must be longer than the longest lag."""
    p, d, q, sp, seasonal, sq, _ = form
    return np.full(len(y), y.shape[1] - d - m * seasonal > max(p + m * sp, q + m * sq) + 3)


def named(x: np.ndarray, form: tuple[int, ...], m: int) -> dict[str, np.ndarray]:
    """Coefficients by name; moving-average terms are added, as is usual."""
    *parts, mean = _split(x, form)
    signed = zip(("ar", "sar", "ma", "sma"), parts, (1, 1, -1, -1))
    out = {f"{name}{k + 1}": sign * part[:, k] for name, part, sign in signed for k in range(part.shape[1])}
    return out | ({"constant": mean[:, 0]} if form[6] else {})


def in_units(name: str, form: tuple[int, ...]) -> bool:
    """Whether a parameter scales with the series."""
    return name == "constant"


def forecast(x: np.ndarray, y: np.ndarray, form: tuple[int, ...], m: int, horizon: int):
    """One-step errors, means and variances of the next months."""
    ar, sar, ma, sma, mean = _split(x, form)
    ar, ma = _product(ar, sar, m), _product(ma, sma, m)
    change = np.repeat(_difference(form[1], form[4], m), len(y), axis=0)
    err = errors(x, y, form, m)
    later = np.zeros((len(y), horizon))
    known = _moving(np.hstack([err, later]), ma)[:, -horizon:]
    moves = _undo(known, ar, _differenced(y, form, m) - mean)
    shock = later.copy()
    shock[:, 0] = 1.0
    carry = _undo(_undo(_moving(shock, ma), ar), change)
    sigma2 = (err**2).mean(axis=1, keepdims=True)
    return err, _undo(moves + mean, change, y), sigma2 * np.cumsum(carry**2, axis=1)
