"""Maximum a posteriori (MAP) estimation for a linear model with normal and Laplace priors.

With v the noise variance, the fit minimises

    n/2 ln v + RSS / 2v + v / (2 NOISE_PRIOR_SCALE^2) + sum (w / scale)^2 / 2 + sum |w| / scale

over the coefficients w, the first sum for normal and the second for Laplace priors. For fixed v
this is a lasso problem, and for fixed w the optimal v has a closed form, so the solver alternates
between the two.
"""

from __future__ import annotations

import math

import numpy as np

from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

NOISE_PRIOR_SCALE = 0.5

# A perfect fit drives the variance to 0, where the priors would no longer keep the system non-singular.
_MIN_VARIANCE = 1e-13
_JITTER = 1e-14
_MAX_STEPS = 1000
# Relative tolerances on the variance, for detecting convergence and duplicate optima respectively.
_CONVERGED, _SAME_OPTIMUM = 1e-7, 1e-2
_NUM_RESTARTS = 6


def fit_map_estimate(
    design: np.ndarray,
    y: np.ndarray,
    counts: np.ndarray,
    within_ss: float,
    scales: np.ndarray,
    is_laplace: np.ndarray,
) -> tuple[np.ndarray, float, bool]:
    """Return the MAP coefficients, the noise standard deviation, and whether every optimisation run converged.

    Row i aggregates counts[i] observations with mean y[i], and `within_ss` is the within-group sum
    of squares around those means. `scales` and `is_laplace` define each column's prior.
    """
    n = float(counts.sum())
    sqrt_counts = np.sqrt(counts)
    design, y = design * sqrt_counts[:, None], y * sqrt_counts
    gram, moments = design.T @ design, design.T @ y
    ridge = np.where(is_laplace, 0.0, scales**-2.0)
    lasso = np.where(is_laplace, 1 / scales, 0.0)
    optima: list[tuple[float, float, np.ndarray]] = []

    def compute_rss(weights: np.ndarray) -> float:
        residuals = y - design @ weights
        return float(residuals @ residuals) + within_ss

    def optimize_from(variance: float) -> bool:
        """Run alternating minimisation from an initial variance and record any new optimum. False if not converged."""
        weights = optima[0][2] if optima else np.zeros(len(scales))
        for _ in range(_MAX_STEPS):
            fixed_var = max(variance, _MIN_VARIANCE)
            if any(
                math.isclose(
                    fixed_var, max(known, _MIN_VARIANCE), rel_tol=_SAME_OPTIMUM
                )
                for _, known, _ in optima
            ):
                return True
            weights, solved = _solve_lasso(
                gram + np.diag(fixed_var * ridge + _JITTER * n),
                moments,
                fixed_var * lasso,
                weights,
            )
            rss = compute_rss(weights)
            variance = 2 * rss / (n + math.sqrt(n * n + 4 * rss / NOISE_PRIOR_SCALE**2))
            if variance_converged := math.isclose(
                max(variance, _MIN_VARIANCE), fixed_var, rel_tol=_CONVERGED
            ):
                break
        prior_penalty = (
            fixed_var / (2 * NOISE_PRIOR_SCALE**2)
            + ridge @ weights**2 / 2
            + lasso @ np.abs(weights)
        )
        optima.append(
            (
                n / 2 * math.log(fixed_var) + rss / (2 * fixed_var) + prior_penalty,
                variance,
                weights,
            )
        )
        return variance_converged and solved

    # The posterior can have two modes: a linear trend with high noise, and a piecewise trend with low
    # noise. Starting from a high and a low variance finds both. With no more rows than columns the second
    # does not exist: the series can be fitted exactly, and the density is unbounded as the noise tends to 0.
    converged = optimize_from(1.0)
    if len(y) > len(scales):
        ols_weights = np.linalg.solve(
            gram + np.eye(len(scales)) * (100 * _JITTER * n), moments
        )
        converged &= optimize_from(compute_rss(ols_weights) / (n + 4))
    if len(optima) > 1:
        high, low = (max(variance, _MIN_VARIANCE) for _, variance, _ in optima)
        for start in np.geomspace(low, high, _NUM_RESTARTS + 2)[1:-1]:
            converged &= optimize_from(start)
    _, variance, weights = min(optima, key=lambda optimum: optimum[0])
    return weights, math.sqrt(variance), converged


def _solve_lasso(
    gram: np.ndarray, moments: np.ndarray, penalty: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise w'Gw / 2 - moments'w + penalty'|w|. Return the weights and whether the solver converged.

    Uses an active-set method with direct solves, because adjacent changepoint features are almost
    collinear, which would stall coordinate descent.
    """
    weights = start.copy()
    unpenalized = penalty == 0
    threshold = penalty * (1 + 1e-8)
    sign = np.where(unpenalized, 0.0, np.sign(weights))
    for _ in range(_MAX_STEPS):
        (active,) = (unpenalized | (sign != 0)).nonzero()
        candidate = np.zeros(len(weights))
        candidate[active] = np.linalg.solve(
            gram.take(active, 0).take(active, 1), (moments - penalty * sign)[active]
        )
        (sign_flips,) = (candidate * sign < 0).nonzero()
        if len(sign_flips):
            step_sizes = weights[sign_flips] / (weights - candidate)[sign_flips]
            first_flip = step_sizes.argmin()
            if step_sizes[first_flip] == 0:
                return weights, True
            weights += step_sizes[first_flip] * (candidate - weights)
            weights[sign_flips[first_flip]] = sign[sign_flips[first_flip]] = 0.0
            continue
        weights = candidate
        neg_gradient = moments - gram @ weights
        kkt_violation = np.abs(neg_gradient) - threshold
        kkt_violation[active] = 0.0
        entering_index = kkt_violation.argmax()
        if kkt_violation[entering_index] <= 0:
            return weights, True
        sign[entering_index] = np.sign(neg_gradient[entering_index])
    return weights, False
