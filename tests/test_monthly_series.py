"""Test that the monthly series model tracks persistent patterns and is robust to outliers, using synthetic counts."""

import numpy as np
import pandas as pd
import pytest

from wardtally.models.monthly_series import fit_pattern

AUTUMN_SEASONALITY = [0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0]
WINTER_SEASONALITY = [0, 0, 0, 0.5, 1, 1, 0.4, 0, 0, 0, 0, 0]
COSINE_SEASONALITY = list(1 + 0.4 * np.cos(np.arange(12) * np.pi / 6))

# (history, expected 12-month forecast) pairs, as multiples of a typical month's volume.
SERIES_SHAPES = {
    "opens in the last month": ([1], [1] * 12),
    "opens with a trickle": ([1 / 60, 1], [1] * 12),
    "ramps up": ([0.05, 0.2, 0.6, 1, 1], [1] * 12),
    "triples in the last month": ([1] * 50 + [3], [3] * 12),
    "doubled half a year ago": ([1] * 40 + [2] * 6, [2] * 12),
    "shrinks while young": ([3] * 6 + [1] * 3, [1] * 12),
    "closes": ([1] * 30 + [0] * 2, [0] * 12),
    "reopens": ([1] * 20 + [0] * 15 + [1], [1] * 12),
    "a first autumn": (AUTUMN_SEASONALITY, AUTUMN_SEASONALITY),
    "a first winter": (WINTER_SEASONALITY, WINTER_SEASONALITY),
    "three winters": (WINTER_SEASONALITY * 3, WINTER_SEASONALITY),
    "an autumn that did not return": (AUTUMN_SEASONALITY + [0] * 12, [0] * 12),
    "a placeholder date last year": ([1] * 40 + [40] + [1] * 5, [1] * 12),
    "a month that was never loaded": ([1] * 40 + [0] + [1], [1] * 12),
    "a wave that shifts": (
        COSINE_SEASONALITY * 3
        + COSINE_SEASONALITY[:9]
        + [2 * value for value in COSINE_SEASONALITY[9:]],
        [2 * value for value in COSINE_SEASONALITY],
    ),
    "steady growth": (list(1.02 ** np.arange(48)), list(1.02 ** np.arange(48, 60))),
}


def fit_and_forecast(counts, outlier_months=()):
    history = pd.Series(
        dict.fromkeys(outlier_months, 1) | dict(zip(range(-len(counts), 0), counts))
    )
    return fit_pattern(history[history > 0]).expected(np.arange(12))


@pytest.mark.parametrize("strays", [(), (-70,), (-1400, -90)])
@pytest.mark.parametrize("shape", SERIES_SHAPES)
def test_forecast_is_accurate_across_scales_with_and_without_outliers(shape, strays):
    history, future = map(np.array, SERIES_SHAPES[shape])
    for scale in (300, 5000, 2_000_000):
        forecast = fit_and_forecast(
            np.random.default_rng(scale).poisson(scale * history), strays
        )
        assert np.abs(forecast - scale * future).sum() <= scale * max(
            0.15 * future.sum(), 0.02
        )


@pytest.mark.parametrize("level", [0.3, 4, 60, 3000])
def test_noise_is_not_detected_as_level_shift(level):
    rng = np.random.default_rng(1)
    forecasts = np.array(
        [
            fit_and_forecast(rng.poisson(level * rng.lognormal(0, 0.08, 72)))
            for _ in range(8)
        ]
    )
    noise_std = np.sqrt(level + (0.08 * level) ** 2)
    assert np.abs(forecasts - level).mean() < 0.4 * noise_std
