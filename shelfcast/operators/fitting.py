"""Nonlinear least squares for many series of one length at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

STEP = 1e-5


def least_squares(errors: Callable[[np.ndarray, np.ndarray], np.ndarray], start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Levenberg-Marquardt per row of ``start``; returns the parameters and the sums of squared errors.

    ``errors(x, rows)`` gives the errors of parameters ``x`` for the series
    numbered ``rows``.  A row is done when a step gains less than a
    ten-thousandth or no step gains anything.  Parameters without finite errors
    are never taken; a row that starts there has an infinite sum.
    """
    x = start.copy()
    size = x.shape[1]
    err = errors(x, np.arange(len(x)))
    cost = _cost(err)
    damp = np.full(len(x), 0.01)
    left = np.flatnonzero(np.isfinite(cost) & (cost > 0)) if size else np.array([], dtype=int)
    while len(left):
        moved = (x[left][:, None, :] + STEP * np.eye(size)).reshape(-1, size)
        slopes = (errors(moved, np.repeat(left, size)).reshape(len(left), size, -1) - err[left][:, None]) / STEP
        slopes = np.nan_to_num(slopes, nan=0.0, posinf=0.0, neginf=0.0)
        normal = slopes @ slopes.transpose(0, 2, 1)
        ridge = damp[left][:, None] * np.einsum("rkk->rk", normal) + 1e-9
        step = np.linalg.solve(normal + ridge[:, :, None] * np.eye(size), slopes @ err[left][:, :, None])[:, :, 0]
        trial = x[left] - step
        new_err = errors(trial, left)
        new_cost = _cost(new_err)
        better = new_cost < cost[left]
        small = better & (cost[left] - new_cost < 1e-4 * cost[left])
        won = left[better]
        x[won], err[won], cost[won] = trial[better], new_err[better], new_cost[better]
        damp[left] *= np.where(better, 0.1, 10.0)
        left = left[~small & (damp[left] < 1e6) & (cost[left] > 1e-20)]
    return x, cost


def _cost(err: np.ndarray) -> np.ndarray:
    total = (err**2).sum(axis=1)
    return np.where(np.isfinite(total), total, np.inf)


def aicc(cost: np.ndarray, n: int, k: int) -> np.ndarray:
    """Corrected Akaike criterion of a Gaussian fit with ``k`` parameters, the variance included."""
    if n - k - 1 <= 0:
        return np.full(len(cost), np.inf)
    return n * np.log(np.maximum(cost / n, 1e-12)) + 2 * k + 2 * k * (k + 1) / (n - k - 1)
