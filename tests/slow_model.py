"""Brute-force reference implementation of the forecast model, used to validate the library's fit.

It shares no code with the library. It keeps one row per observation, grid-searches the noise
scale, and handles the Laplace prior by iteratively reweighted least squares.
"""

from __future__ import annotations

from datetime import date

import numpy as np

Z = 1.2815515655446004
EPOCH = date(1970, 1, 1)


class ReferenceModel:
    def __init__(
        self, observations: list[tuple[date, float]], bend_scale: float = 0.05
    ):
        days, y = np.array(
            [((ds - EPOCH).days, y) for ds, y in sorted(observations)], dtype=float
        ).T
        self.first = days[0]
        self.span = days[-1] - days[0]
        self.y_scale = np.abs(y).max() or 1.0
        n_eligible = int(0.8 * len(y))
        n_changepoints = max(0, min(25, n_eligible - 1))
        self.bends = [
            (days[round(j * (n_eligible - 1) / n_changepoints)] - self.first)
            / self.span
            for j in range(1, n_changepoints + 1)
        ]
        self.waves = [
            (7, i)
            for i in range(1, 4)
            if self.span >= 14 and np.diff(np.unique(days)).min() < 7
        ]
        self.waves += [(365.25, i) for i in range(1, 11) if self.span >= 730]
        self.is_bend = np.array(
            [False] * 2 + [True] * n_changepoints + [False] * 2 * len(self.waves)
        )
        self.scales = np.array(
            [5.0] * 2 + [bend_scale] * n_changepoints + [10.0] * 2 * len(self.waves)
        )
        self.x, self.y = self._features(days), y / self.y_scale

        grid = np.geomspace(1e-5, 1.5, 25)
        for _ in range(3):
            trials = [self._best_for(sigma) for sigma in grid]
            best = int(np.argmin([cost for cost, _ in trials]))
            self.sigma = grid[best]
            self.weights = trials[best][1]
            grid = np.geomspace(
                grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)], 13
            )

    def _features(self, days: np.ndarray) -> np.ndarray:
        t = (days - self.first) / self.span
        fourier_terms = [
            trig_fn(2 * np.pi * i * days / period)
            for period, i in self.waves
            for trig_fn in (np.sin, np.cos)
        ]
        return np.column_stack(
            [
                np.ones(len(t)),
                t,
                *[np.clip(t - changepoint, 0, None) for changepoint in self.bends],
                *fourier_terms,
            ]
        )

    def _best_for(self, sigma: float) -> tuple[float, np.ndarray]:
        gram = self.x.T @ self.x
        moments = self.x.T @ self.y
        w = np.ones(len(self.scales))
        for _ in range(300):
            precision = np.where(
                self.is_bend, 1 / (self.scales * (np.abs(w) + 1e-12)), self.scales**-2
            )
            w = np.linalg.solve(gram + sigma**2 * np.diag(precision), moments)
        prior = (
            np.where(
                self.is_bend, np.abs(w) / self.scales, (w / self.scales) ** 2 / 2
            ).sum()
            + 2 * sigma**2
        )
        return (
            len(self.y) * np.log(sigma)
            + ((self.y - self.x @ w) ** 2).sum() / (2 * sigma**2)
            + prior,
            w,
        )

    def predict(self, ds: date) -> tuple[float, float]:
        """Return the forecast and its standard deviation."""
        epoch_day = (ds - EPOCH).days
        mean_abs_delta = (
            np.abs(self.weights[self.is_bend]).mean() if self.bends else 0.0
        )
        scaled_horizon = max((epoch_day - self.first) / self.span - 1, 0)
        sd = np.sqrt(
            self.sigma**2
            + 2 * len(self.bends) * mean_abs_delta**2 * scaled_horizon**3 / 3
        )
        return (
            self.y_scale * (self._features(np.array([epoch_day])) @ self.weights)[0],
            self.y_scale * sd,
        )

    def assert_agrees(self, row) -> None:
        yhat, sd = self.predict(row.ds)
        actual = (row.yhat_lower, row.yhat, row.yhat_upper)
        expected = (yhat - Z * sd, yhat, yhat + Z * sd)
        np.testing.assert_allclose(actual, expected, rtol=0, atol=0.05 * sd + 0.01)
