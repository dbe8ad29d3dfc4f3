"""Euclidean geometry on one Arrow batch of equally long vectors, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Squared distances come from a matrix product. This is a generous bound on their rounding error,
# as a fraction of the squared lengths of the vectors involved.
ROUNDING_TOLERANCE = 1e-13

_CHUNK_CELLS = 1 << 16


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of vectors as a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distance of each left row to each right row; exactly 0 between equal rows."""
    lengths = squared_norms(left)[:, None]
    squared = (-2 * left) @ right.T
    squared += lengths
    squared += squared_norms(right)
    squared[squared <= ROUNDING_TOLERANCE * lengths] = 0
    return squared


def distance_chunks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Squared distances for a few left rows at a time, with the slice of those rows."""
    for rows in _row_chunks(len(left), len(right)):
        yield rows, squared_distances(left[rows], right)


def with_rounding_margin(squared: np.ndarray, points: np.ndarray) -> np.ndarray:
    """One squared distance per point, widened to take in every distance that ties with it."""
    return (squared + ROUNDING_TOLERANCE * (squared + squared_norms(points)))[:, None]


def assign_nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of each point's nearest centre. The first of equally near centres wins.

    This is the inner loop of k-means. With a row per centre, NumPy reduces along the long axis,
    which is several times faster than an ``argmin`` over the few centres of each point.
    """
    labels = np.empty(len(points), dtype=np.int32)
    handicaps = squared_norms(centres)[:, None] / 2
    countdown = np.arange(len(centres), 0, -1, dtype=np.int32)[:, None]
    for rows in _row_chunks(len(points), len(centres)):
        closeness = centres @ points[rows].T
        closeness -= handicaps
        best = closeness.max(axis=0)
        ties = closeness >= best - ROUNDING_TOLERANCE * (
            squared_norms(points[rows]) - best
        )
        labels[rows] = len(centres) - (ties * countdown).max(axis=0)
    return labels


def _row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Slices of rows whose distances fit the processor's cache."""
    step = max(_CHUNK_CELLS // n_columns, 64)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def membership_matrix(labels: np.ndarray, n_groups: int) -> np.ndarray:
    """A matrix of zeros and ones with a row per group, whose products sum rows by group."""
    return (labels == np.arange(n_groups)[:, None]).astype(float)


def sums_by_label(labels: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """The sum of the rows of ``values`` in each of any number of groups."""
    width = values.shape[1]
    cells = labels[:, None].astype(np.intp) * width + np.arange(width)
    return np.bincount(cells.ravel(), values.ravel(), n_groups * width).reshape(
        n_groups, width
    )
