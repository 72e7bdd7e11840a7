"""Least-squares fitting of the power law ``y = a * x^b``, in linear rather than log space.

For a fixed ``b``, the optimal ``a`` is ``sum(y x^b) / sum(x^2b)``, reducing the fit to a search
over ``b`` (variable projection; Golub and Pereyra, 1973). A grid search brackets each local optimum
and bisection refines it. The fit is vectorized with NumPy across all series in an Arrow batch.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EXPONENT = 10.0

_EXPONENT_GRID = np.linspace(-MAX_EXPONENT, MAX_EXPONENT, 101)
# Evaluated only to detect whether the global optimum lies beyond the exponent limit.
_EXTENDED_EXPONENTS = MAX_EXPONENT * 1.6 ** np.arange(15)
_BISECTION_STEPS = 48
_FIT_TOLERANCE = 1e-12


def power_curve(x: Column, a: Column, b: Column) -> Column:
    """Evaluate ``a * x^b``."""
    return a * F.pow(x, b)


def fit_power_curve(points: Column) -> Column:
    """Fit ``struct<a, b>`` to an array of structs with the fields ``x``, ``count`` and ``mean``.

    Each point represents ``count`` observations at a distinct positive ``x``. Returns null
    unless there are at least two points and the squared error has a unique minimum with
    ``|b| < MAX_EXPONENT``.
    """
    return F.arrow_udf(_fit_batch, "struct<a:double,b:double>")(points)


class _CandidateFit(NamedTuple):
    """The best fit for each series at a fixed exponent."""

    a: np.ndarray
    explained: np.ndarray
    improves_upward: np.ndarray


class _SeriesBatch:
    """Points from multiple series, flattened into contiguous arrays."""

    def __init__(self, series: pa.ListArray) -> None:
        points = series.flatten()
        self.sizes = series.value_lengths().to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.count = points.field("count").to_numpy().astype(float)
        self.y_sum = points.field("mean").to_numpy() * self.count
        self.log_x = np.log(points.field("x").to_numpy().astype(float))
        self.least_log_x = np.minimum.reduceat(self.log_x, self.starts)
        self.greatest_log_x = np.maximum.reduceat(self.log_x, self.starts)

    def try_exponent(self, b: np.ndarray | float) -> _CandidateFit:
        """Evaluate the fit at a shared exponent or at one exponent per series."""
        b = np.broadcast_to(b, self.sizes.shape)
        # Normalize x by the endpoint where x^b is largest to keep every power within (0, 1].
        log_scale = np.where(b > 0, self.greatest_log_x, self.least_log_x)
        log_x = self.log_x - np.repeat(log_scale, self.sizes)
        power = np.exp(np.repeat(b, self.sizes) * log_x)
        cross = self.y_sum * power
        square = self.count * power * power
        cross_sum, square_sum, cross_slope, square_slope = (
            np.add.reduceat(terms, self.starts)
            for terms in (cross, square, cross * log_x, square * log_x)
        )
        scaled_a = cross_sum / square_sum
        return _CandidateFit(
            a=scaled_a * np.exp(-b * log_scale),
            explained=scaled_a * cross_sum,
            improves_upward=scaled_a * (cross_slope - scaled_a * square_slope) > 0,
        )


def _find_local_optima(
    series: pa.ListArray, curves: _SeriesBatch
) -> tuple[np.ndarray, np.ndarray, _CandidateFit]:
    """Return the series index, exponent and fit of each local optimum within the exponent limit."""
    is_improving = np.array(
        [curves.try_exponent(b).improves_upward for b in _EXPONENT_GRID]
    )
    grid_idx, series_idx = np.nonzero(is_improving[:-1] & ~is_improving[1:])
    candidates = _SeriesBatch(series.take(series_idx))
    low = _EXPONENT_GRID[grid_idx]
    high = _EXPONENT_GRID[grid_idx + 1]
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        in_upper_half = candidates.try_exponent(mid).improves_upward
        low = np.where(in_upper_half, mid, low)
        high = np.where(in_upper_half, high, mid)
    return series_idx, high, candidates.try_exponent(high)


def _fit_batch(batch: pa.Array) -> pa.Array:
    (eligible_rows,) = np.nonzero(batch.value_lengths().to_numpy() >= 2)
    series = batch.take(eligible_rows)
    with np.errstate(over="ignore", invalid="ignore"):
        curves = _SeriesBatch(series)
        series_idx, exponent, optimum = _find_local_optima(series, curves)
        best_score = np.max(
            [
                curves.try_exponent(b).explained
                for b in (*-_EXTENDED_EXPONENTS, *_EXTENDED_EXPONENTS)
            ],
            axis=0,
        )
        np.maximum.at(best_score, series_idx, optimum.explained)
    is_best = optimum.explained >= best_score[series_idx] * (1 - _FIT_TOLERANCE)
    is_unique = np.bincount(series_idx[is_best], minlength=len(series))[series_idx] == 1
    is_valid = is_best & is_unique & (np.abs(exponent) < MAX_EXPONENT)

    a, b = np.full((2, len(batch)), np.nan)
    fitted_rows = eligible_rows[series_idx[is_valid]]
    a[fitted_rows], b[fitted_rows] = optimum.a[is_valid], exponent[is_valid]
    return pa.StructArray.from_arrays(
        [a, b], names=["a", "b"], mask=pa.array(np.isnan(b))
    )
