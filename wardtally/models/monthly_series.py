"""A robust multiplicative model of monthly counts: piecewise-constant level * trend * seasonality.

Fitting alternates between two steps. Given trend and seasonality, a shortest-path search detects changepoints, where
one outlier month costs less than a level shift but two in a row cost more (Fearnhead and Rigaill, 2019). Given the
changepoints, a negative binomial regression with Huber loss estimates levels, trend and seasonality, so every month
contributes with bounded influence. No later data can show the latest month to be an outlier, so a significant change
in that month is treated as a level shift.

Trend and seasonality are shrunk toward a prior from a pooled series, with the strength chosen by marginal likelihood.
"""

from dataclasses import dataclass
from itertools import product, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd

# A shape holds the annual trend and twelve monthly seasonal coefficients, on a log scale.
FLAT_SHAPE = np.zeros(13)

# Candidate prior standard deviations for trend and seasonality. Short series use the first of each.
_GROWTH_SPREADS = (0.02, 0.25)
_SEASON_SPREADS = (0.04, 0.15, 5.0)

_HALF_LIFE_MONTHS = 24
_HUBER_DEVIATIONS = 2.0
# Costs in nats, equivalent to 3.5 standard deviations for an outlier month and 4.2 for a level shift.
_ODD_MONTH_COST, _SHIFT_COST = 6.0, 9.0
# Expected misdated visits per month for an inactive class. Seasonality does not apply to them.
_BACKGROUND_RATE = 0.05
_MIN_NOISE = 0.03
# A seasonal burst's maximum length in months, and its minimum monthly visits as a multiple of the baseline level.
_SEASON_MONTHS, _SEASON_HEIGHT = 6, 10


@dataclass(frozen=True)
class Pattern:
    """A fitted model: the current `level`, its `shape`, and `first_season` burst counts by month of the year."""

    level: float
    shape: np.ndarray
    first_season: np.ndarray

    def expected(self, month_offsets: np.ndarray) -> np.ndarray:
        """Forecast visits at the given offsets, where 0 is the first month after the history."""
        return np.maximum(
            self.level * _trend_seasonal_factors(month_offsets, self.shape),
            self.first_season[month_offsets % 12],
        )


def fit_pattern(history: pd.Series, prior: np.ndarray = FLAT_SHAPE) -> Pattern:
    """Fit a pattern to positive counts indexed by negative month offsets. Missing months count as zero visits."""
    series = _Series(history)
    stepwise = series.regimes(prior)
    start = np.argmax((stepwise.levels[stepwise.numbers] > 0) | (series.visits > 3))
    is_short = series.ahead[start] >= -12
    seasonal = _Regimes(
        1 * (series.ahead >= series.ahead[start]),
        np.array([0, series.visits[start:].mean()]),
        0,
    )
    param_grid = list(product(_GROWTH_SPREADS, _SEASON_SPREADS, (stepwise, seasonal)))

    def fit_candidate(
        trend_std: float, seasonal_std: float, regimes: _Regimes
    ) -> tuple:
        shape = prior
        prior_stds = np.array([trend_std, *[seasonal_std] * 12])
        for _ in range(3):
            _, shape, complexity = series.regress(
                regimes, shape, prior, prior_stds, 1.0
            )
            regimes = series.regimes(shape)
        return regimes.cost + complexity, regimes, shape, prior_stds

    _, regimes, shape, prior_stds = min(
        starmap(fit_candidate, param_grid[:1] if is_short else param_grid),
        key=itemgetter(0),
    )
    recency_weights = 2.0 ** (series.ahead / _HALF_LIFE_MONTHS)
    levels, shape, _ = series.regress(
        regimes, shape, prior, prior_stds, recency_weights
    )
    in_current_regime = regimes.numbers == regimes.numbers[-1]
    level = levels[-1] or np.average(
        np.minimum(series.visits, 1), weights=recency_weights * in_current_regime
    )
    return Pattern(level, shape, series.first_season(level, series.ahead[start]))


class _Regimes(NamedTuple):
    """A segmentation: each month's regime index, each regime's level (0 when inactive), and the total cost."""

    numbers: np.ndarray
    levels: np.ndarray
    cost: float


class _Series:
    def __init__(self, history: pd.Series):
        # Skip empty years deep inside a gap (e.g. from a date mistyped by centuries); those at its edges are enough.
        years = np.unique(
            np.append(history.index, -1)[:, None] // 12 + np.arange(-2, 3)
        )
        months = (12 * years[:, None] + np.arange(12)).ravel()
        self.ahead = months[(months >= history.index.min()) & (months < 0)]
        self.visits = history.reindex(self.ahead, fill_value=0).to_numpy(float)
        self.noise = max(self._noise(), _MIN_NOISE**2)

    def regimes(self, shape: np.ndarray) -> _Regimes:
        """Find the minimum-cost segmentation into constant-level regimes."""
        factors = _trend_seasonal_factors(self.ahead, shape)
        levels = np.append(
            0,
            np.exp(
                np.unique(np.log((self.visits / factors)[self.visits > 0]).round(2))
            ),
        )
        costs = self._half_deviances(
            np.where(levels > 0, factors[:, None] * levels, _BACKGROUND_RATE)
        )
        costs[1:-1] = np.minimum(costs[1:-1], _ODD_MONTH_COST)
        totals, backpointers = np.zeros(len(levels)), []
        for month_costs in costs:
            shift_total = totals.min() + _SHIFT_COST
            backpointers.append(
                np.where(
                    shift_total <= totals + 1e-9,
                    totals.argmin(),
                    np.arange(len(levels)),
                )
            )
            totals = np.minimum(totals, shift_total) + month_costs
        path = [totals.argmin()]
        for predecessors in backpointers[:0:-1]:
            path.append(predecessors[path[-1]])
        is_regime_start = np.diff(path[::-1], prepend=-1) != 0
        return _Regimes(
            np.cumsum(is_regime_start) - 1,
            levels[path[::-1]][is_regime_start],
            totals.min(),
        )

    def regress(
        self,
        regimes: _Regimes,
        shape: np.ndarray,
        prior: np.ndarray,
        prior_stds: np.ndarray,
        weights: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit levels and shape by IRLS and return them with the shape's marginal-likelihood complexity penalty."""
        active = np.flatnonzero(regimes.levels)
        design = np.column_stack(
            [_design_matrix(self.ahead), regimes.numbers[:, None] == active]
        )
        weights = weights * np.isin(regimes.numbers, active)
        penalty = np.append(prior_stds**-2, np.full(len(active), 1e-9))
        prior_mean = np.append(prior, np.zeros(len(active)))
        coefs = np.append(shape, np.log(regimes.levels[active]))
        for _ in range(60):
            expected = np.exp(np.clip(design @ coefs, -50, 50))
            variance_ratio = 1 + self.noise * expected
            residuals = np.abs(self.visits - expected) / np.sqrt(
                expected * variance_ratio + 1
            )
            robust_weights = (
                weights / variance_ratio / np.maximum(residuals / _HUBER_DEVIATIONS, 1)
            )
            covariance = np.linalg.inv(
                design.T * (robust_weights * expected) @ design + np.diag(penalty)
            )
            step = covariance @ (
                design.T @ (robust_weights * (self.visits - expected))
                - penalty * (coefs - prior_mean)
            )
            coefs = coefs + step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-4:
                break
        levels, (shape, log_levels) = np.zeros(len(regimes.levels)), np.split(
            coefs, [len(shape)]
        )
        levels[active] = np.exp(np.clip(log_levels, -50, 50))
        log_det_ratio = np.linalg.slogdet(
            covariance[: len(shape), : len(shape)] / prior_stds**2
        )[1]
        return (
            levels,
            shape,
            (np.square((shape - prior) / prior_stds).sum() - log_det_ratio) / 2,
        )

    def first_season(self, level: float, start_month: int) -> np.ndarray:
        """Return counts for a short burst in the last year, assumed to recur unless that month was quiet a year earlier."""
        is_burst = self.visits >= _SEASON_HEIGHT * max(level, 0.5)
        is_recurring = (
            is_burst
            & (self.ahead >= -12)
            & (self.ahead < start_month + 12)
            & (is_burst.sum() <= _SEASON_MONTHS)
        )
        return np.bincount(self.ahead[is_recurring] % 12, self.visits[is_recurring], 12)

    def _half_deviances(self, expected: np.ndarray) -> np.ndarray:
        visits = self.visits[:, None]
        size = 1 / self.noise
        count_term = visits * np.log(np.maximum(visits, 1) / expected)
        return count_term - (visits + size) * np.log(
            (visits + size) / (expected + size)
        )

    def _noise(self) -> float:
        """Estimate overdispersion (relative variance beyond Poisson) from the median log change between months."""
        log_diffs = np.diff(np.log(np.where(self.visits > 0, self.visits, np.nan)))
        variances = [
            (np.nanmedian(np.abs(diffs)) / 0.6745) ** 2 / num_terms
            for diffs, num_terms in (
                (log_diffs, 2),
                (log_diffs[12:] - log_diffs[:-12], 4),
            )
            if np.isfinite(diffs).sum() >= 6
        ]
        return min(variances, default=0) - 1 / np.median(self.visits[self.visits > 0])


def _design_matrix(month_offsets: np.ndarray) -> np.ndarray:
    return np.column_stack([month_offsets / 12, np.eye(12)[month_offsets % 12]])


def _trend_seasonal_factors(month_offsets: np.ndarray, shape: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(_design_matrix(month_offsets) @ shape, -50, 50))
