"""Coefficients of the forecast model for one Arrow batch of series, for use inside tasks."""

import logging
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from tillcast.functions.additive_model import (
    CHANGEPOINT_PRIOR_SCALE,
    TREND_PRIOR_SCALE,
    MAX_CHANGEPOINTS,
    MIN_OBSERVATIONS,
    SEASONALITY_PRIOR_SCALE,
    SEASONALITIES,
    Seasonality,
)
from tillcast.functions.posterior_mode import PosteriorMode, posterior_mode

COEFFICIENT_SCHEMA = (
    "k double, m double, sigma double, delta array<double>, "
    + "".join(f"{wave.column} array<double>, " for wave in SEASONALITIES)
    + "converged boolean"
)

# The regression columns: slope and offset, each wave, a hinge per changepoint, and the target.
_SEASONALITY_BOUNDS = np.cumsum([2] + [2 * wave.harmonics for wave in SEASONALITIES])
_SEASONALITY_SLICES = [
    slice(start, stop)
    for start, stop in zip(_SEASONALITY_BOUNDS, _SEASONALITY_BOUNDS[1:])
]
_N_SMOOTH = _SEASONALITY_BOUNDS[-1]
_N_COLUMNS = _N_SMOOTH + MAX_CHANGEPOINTS + 1

_SERIES_PER_SOLVE, _DAYS_PER_SOLVE = 1024, 1 << 15


def with_coefficients(series: pa.RecordBatch) -> pa.RecordBatch:
    """Append the fitted coefficients to each series; they are null where it is too short."""
    n_obs = series["n_obs"].to_numpy()
    fitted = n_obs >= MIN_OBSERVATIONS
    usable = series.filter(pa.array(fitted))
    shapes = [
        (len(usable), _N_SMOOTH),
        (len(usable), MAX_CHANGEPOINTS),
        len(usable),
        len(usable),
    ]
    mode = PosteriorMode(*map(np.zeros, shapes), np.zeros(len(usable), bool))
    for rows, n_days in _bucket_by_length(n_obs[fitted]):
        for whole, part in zip(mode, _fit(usable.take(rows), n_days), strict=True):
            whole[rows] = part

    n_changes = usable["changepoints"].value_lengths().to_numpy()
    scalars = {"k": mode.smooth[:, 0], "m": mode.smooth[:, 1], "sigma": mode.sigma}
    columns = {name: pa.array(values) for name, values in scalars.items()}
    columns["delta"] = _to_list_array(mode.sparse, n_changes)
    for wave, slot in zip(SEASONALITIES, _SEASONALITY_SLICES, strict=True):
        n_weights = np.full(len(usable), 2 * wave.harmonics)
        columns[wave.column] = _to_list_array(mode.smooth[:, slot], n_weights)
    places = pa.array(np.cumsum(fitted) - 1, mask=~fitted)
    for name, values in columns.items():
        series = series.append_column(name, values.take(places))
    if not mode.converged.all():
        logging.getLogger(__name__).warning(
            "%d fits did not converge", (~mode.converged).sum()
        )
    return series.append_column("converged", pa.array(mode.converged).take(places))


def _bucket_by_length(n_obs: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of series to solve together, each with the number of days that it is padded to.

    That number follows from a series' own length, so its fit does not depend on its company.
    """
    step = np.maximum(2 ** np.floor(np.log2(n_obs) - 1).astype(int), 4)
    padded = -(-n_obs // step) * step
    for n_days in np.unique(padded).tolist():
        rows = np.flatnonzero(padded == n_days)
        at_most = min(max(_DAYS_PER_SOLVE // n_days, 1), _SERIES_PER_SOLVE)
        for group in np.array_split(rows, -(-len(rows) // at_most)):
            yield group, n_days


def _fit(series: pa.RecordBatch, n_days: int) -> PosteriorMode:
    """Fit series of at most ``n_days``."""
    columns = _build_design_matrices(series, n_days)

    # Stretching a column by its prior's scale gives it a unit prior; by 0, removes it.
    stretch = np.ones((len(series), _N_COLUMNS))
    stretch[:, :2] = TREND_PRIOR_SCALE
    for wave, slot in zip(SEASONALITIES, _SEASONALITY_SLICES, strict=True):
        stretch[:, slot] = (
            SEASONALITY_PRIOR_SCALE
            * series[wave.name].to_numpy(zero_copy_only=False)[:, None]
        )

    # The padding is left out, as it would change the rounding, to which short series are sensitive.
    n_obs = series["n_obs"].to_numpy()
    gram = np.empty((len(series), _N_COLUMNS, _N_COLUMNS))
    for own, length, products in zip(columns, n_obs, gram, strict=True):
        np.matmul(own[:length].T, own[:length], out=products)
    gram *= stretch[:, :, None]
    gram *= stretch[:, None, :]
    mode = posterior_mode(gram, n_obs, _N_SMOOTH, rate=1 / CHANGEPOINT_PRIOR_SCALE)
    return mode._replace(smooth=mode.smooth * stretch[:, :_N_SMOOTH])


def _build_design_matrices(series: pa.RecordBatch, n_days: int) -> np.ndarray:
    """A matrix per series with a row per day. Rows and hinges beyond its own are zero."""
    history = series["history"]
    changepoints = series["changepoints"]
    observations = history.flatten()
    days, observed = _to_padded_matrix(
        history, observations.field("ds").cast(pa.int32()), n_days
    )
    values, _ = _to_padded_matrix(
        history, observations.field("y").cast(pa.float64(), safe=False), n_days
    )
    knots, is_knot = _to_padded_matrix(
        changepoints, changepoints.flatten().cast(pa.int32()), MAX_CHANGEPOINTS
    )
    elapsed = np.where(observed, days - days[:, :1], 0)
    span = elapsed.max(axis=1, keepdims=True)
    knots = np.where(is_knot, knots - days[:, :1], span)

    columns = np.empty((len(series), n_days, _N_COLUMNS))
    columns[:, :, 0], columns[:, :, 1] = elapsed / span, 1
    for wave, slot in zip(SEASONALITIES, _SEASONALITY_SLICES, strict=True):
        columns[:, :, slot] = _build_fourier_features(wave).take(
            days % wave.cycle, axis=0
        )
    hinges = np.maximum(elapsed[:, :, None] - knots[:, None, :], 0)
    np.divide(hinges, span[:, :, None], out=columns[:, :, _N_SMOOTH:-1])
    columns[:, :, -1] = values / series["y_scale"].to_numpy()[:, None]
    columns[~observed] = 0
    return columns


def _to_padded_matrix(
    lists: pa.ListArray, elements: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Lists as the rows of a matrix that is filled up with zeros, and which cells are theirs."""
    filled = np.arange(width) < lists.value_lengths().to_numpy()[:, None]
    values = elements.to_numpy()
    matrix = np.zeros(filled.shape, values.dtype)
    matrix[filled] = values
    return matrix, filled


def _to_list_array(matrix: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """The first ``lengths`` cells of each row."""
    offsets = pa.array(np.cumulative_sum(lengths, include_initial=True), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    )


@cache
def _build_fourier_features(wave: Seasonality) -> np.ndarray:
    """Sine then cosine of each harmonic, with a row for every day of the wave's cycle."""
    angles = np.outer(np.arange(wave.cycle), wave.frequencies)
    return np.stack([np.sin(angles), np.cos(angles)], axis=-1).reshape(wave.cycle, -1)
