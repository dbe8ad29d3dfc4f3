"""Correlations and principal components of standardised vectors, from a single-pass Gram matrix."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, greatest, least, lit, try_divide, when

from tillcast.functions.expressions import double_array_sql
from tillcast.functions.vectors import as_matrix
from tillcast.operators.array_sums import array_sum, cell_sums
from tillcast.operators.feature_table import Scaler

# Relative differences below these are rounding noise, in variances and in loadings.
_VARIANCE_TOLERANCE = 1e-12
_LOADING_TOLERANCE = 1e-9


class Components(NamedTuple):
    """Unit-length principal components by decreasing variance, with their explained variance ratios."""

    loadings: np.ndarray
    ratios: list[float | None]

    def scores(self) -> list[Column]:
        """Project ``vector`` onto each component, as ``pca1``, ``pca2`` and so on."""
        columns = []
        for number, component in enumerate(self.loadings, start=1):
            products = f"zip_with(vector, {double_array_sql(component)}, (z, loading) -> z * loading)"
            columns.append(
                expr(f"aggregate({products}, 0D, (a, b) -> a + b) AS pca{number}")
            )
        return columns

    def explained_variance(self) -> pa.Table:
        """Return each 1-based ``component`` and its ``ratio``, null if the total variance is zero."""
        numbers = pa.array(range(1, len(self.ratios) + 1), pa.int32())
        return pa.table(
            {"component": numbers, "ratio": pa.array(self.ratios, pa.float64())}
        )


def fit_components(points: DataFrame, width: int, n_components: int = 2) -> Components:
    """Fit the leading principal components of centred vectors of length ``width``.

    Each component's sign is chosen so that its largest loading, the first if tied, is positive. A
    zero-variance component has all-zero loadings, so every row scores 0 on it.
    """
    if not 1 <= n_components <= width:
        raise ValueError(
            f"n_components must be between 1 and {width}, not {n_components}"
        )
    gram = array_sum(points.select("vector"), _gram_matrix, width * width).reshape(
        width, width
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues, loadings = (
        eigenvalues[::-1][:n_components],
        eigenvectors.T[::-1][:n_components],
    )

    total, magnitudes = gram.trace(), np.abs(loadings)
    is_largest = np.isclose(
        magnitudes,
        magnitudes.max(axis=1, keepdims=True),
        rtol=_LOADING_TOLERANCE,
        atol=0,
    )
    signs = np.sign(loadings[np.arange(n_components), is_largest.argmax(axis=1)])
    has_variance = eigenvalues > _VARIANCE_TOLERANCE * total
    ratios = [
        min(abs(eigenvalue / total), 1.0) if total else None
        for eigenvalue in eigenvalues * has_variance
    ]
    return Components(loadings * (signs * has_variance)[:, None], ratios)


def correlations(points: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute the Pearson ``correlation`` of ``feature_a`` with each later ``feature_b``.

    It is the mean product of the z-scores from ``scaler``, and null for a constant feature.
    """
    width = len(scaler.features)
    names = lit(scaler.features)
    has_variance = lit([stddev > 0 for stddev in scaler.deviations])
    index_a = expr(f"int(cell div {width})")
    index_b = expr(f"cell % {width}")
    mean_product = try_divide("total", points.agg(count("*")).scalar())
    clipped = greatest(least(mean_product, lit(1.0)), lit(-1.0))
    return (
        cell_sums(points.select("vector"), _gram_matrix, width * width)
        .filter(index_a < index_b)
        .select(
            names[index_a].alias("feature_a"),
            names[index_b].alias("feature_b"),
            when(has_variance[index_a] & has_variance[index_b], clipped).alias(
                "correlation"
            ),
        )
    )


def _gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
    matrix = as_matrix(batch["vector"])
    return matrix.T @ matrix
