"""Feature table utilities: feature naming, long and wide reshaping, and standardisation.

Feature names can come from data values, so they may be numerous, differ only in case or contain any
character. Such features are stored in one array column with their names in its metadata, so the
query plan does not grow with the feature count. Any other column is a feature named after itself.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, when, zip_with

from tillcast.functions.expressions import array_literal, sql_double, quote_identifier

_FEATURE_NAME = "feature"
_FEATURE_NAMES = "features"

# Relative tolerance below which differences are treated as floating-point error.
_EQUALITY_TOLERANCE = 1e-14


def feature_array(values: Column, column: str, features: Sequence[str]) -> Column:
    """Alias an array of doubles as ``column``, storing the feature names in its metadata."""
    return values.alias(column, metadata={_FEATURE_NAMES: list(features)})


def get_feature_locations(df: DataFrame) -> dict[str, tuple[str, int | None]]:
    """Map each feature name to its column and array index (None for a standalone column)."""
    locations = {}
    for field in df.schema:
        if (names := field.metadata.get(_FEATURE_NAMES)) is None:
            locations[field.metadata.get(_FEATURE_NAME, field.name)] = field.name, None
        else:
            locations |= {name: (field.name, index) for index, name in enumerate(names)}
    return locations


def to_wide(df: DataFrame) -> DataFrame:
    """Return one column per feature.

    Features from an array get a sanitised column name and keep their original name as metadata.
    """

    def to_column(feature: str, column: str, index: int | None) -> Column:
        if index is None:
            return col(quote_identifier(column))
        name = (
            "_".join(re.findall(r"[a-z0-9]+", feature.lower()))[:56] + f"_{index + 1}"
        )
        return col(quote_identifier(column))[index].alias(
            name, metadata={_FEATURE_NAME: feature}
        )

    return df.select(
        [
            to_column(name, *location)
            for name, location in get_feature_locations(df).items()
        ]
    )


def to_long(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot features into rows of ``id_cols``, ``position`` (1-based), ``feature`` and ``value``."""
    names = array_literal(features, "string")
    return _explode_values(df, id_cols, features).select(
        *id_cols,
        expr("_index + 1 AS position"),
        names[col("_index")].alias("feature"),
        "value",
    )


@dataclass(frozen=True)
class Scaler:
    """Each feature's mean and population standard deviation, which is 0 for a constant feature."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    n_rows: int = 0

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit the scaler in a single pass. Features must not contain nulls."""
        non_constant = f"max(value) - min(value) > {sql_double(_EQUALITY_TOLERANCE)} * abs(max(value))"
        moments_df = (
            _explode_values(df, [], features)
            .groupBy("_index")
            .agg(
                avg("value"),
                expr(f"if({non_constant}, stddev_pop(value), 0D)"),
                F.count("*"),
            )
        )
        means = [0.0] * len(features)
        deviations = [0.0] * len(features)
        n_rows = 0
        for index, mean, deviation, count in moments_df.collect():
            means[index], deviations[index], n_rows = mean, deviation, count
        return cls(list(features), means, deviations, n_rows)

    def exchanged(self, removed: "Scaler", added: "Scaler") -> "Scaler":
        """Return a scaler updated incrementally from the moments of the removed and added rows.

        The result has the features of ``added``. New features are treated as 0 in all other rows.
        """
        scalers = (self, removed, added)
        counts = np.array([self.n_rows, -removed.n_rows, added.n_rows])
        means = np.array(
            [scaler.aligned(scaler.means, added.features) for scaler in scalers]
        )
        variances = (
            np.array(
                [
                    scaler.aligned(scaler.deviations, added.features)
                    for scaler in scalers
                ]
            )
            ** 2
        )
        mean = counts @ means / counts.sum()
        second_moments = variances + (means - mean) ** 2
        variance = counts @ second_moments / counts.sum()
        tolerance = _EQUALITY_TOLERANCE * (np.abs(counts) @ second_moments + mean**2)
        deviation = np.sqrt(np.where(variance > tolerance, variance, 0))
        return Scaler(
            added.features, mean.tolist(), deviation.tolist(), int(counts.sum())
        )

    def aligned(self, values: Sequence[float], features: Sequence[str]) -> list[float]:
        """Reindex ``values`` from this scaler's features to ``features``, filling new ones with 0."""
        by_feature = dict(zip(self.features, values, strict=True))
        return [by_feature.get(feature, 0.0) for feature in features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``vector``, the z-scores in feature order. Constant features get a z-score of 0."""
        means, deviations = (
            array_literal(x, "double") for x in (self.means, self.deviations)
        )
        centred = zip_with(
            expr(_feature_array_sql(df, self.features)), means, lambda x, mean: x - mean
        )
        z_scores = zip_with(
            centred, deviations, lambda x, d: when(d > 0, x / d).otherwise(0.0)
        )
        return df.withColumn("vector", z_scores)


def _feature_array_sql(df: DataFrame, features: Sequence[str]) -> str:
    """Build SQL for the features as an array of doubles, reading adjacent elements as one slice."""
    locations = get_feature_locations(df)

    def get_slice_key(indexed_feature: tuple[int, str]) -> tuple[str, int] | None:
        column, index = locations[indexed_feature[1]]
        return None if index is None else (column, index - indexed_feature[0])

    parts = ["CAST(array() AS array<double>)"]
    for slice_key, run in groupby(enumerate(features), get_slice_key):
        columns, indices = zip(*(locations[feature] for _, feature in run))
        if slice_key:
            parts.append(
                f"slice({quote_identifier(columns[0])}, {indices[0] + 1}, {len(indices)})"
            )
        else:
            parts.append(
                f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)})"
            )
    return f"concat({', '.join(parts)})"


def _explode_values(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *id_cols, f"posexplode({_feature_array_sql(df, features)}) AS (_index, value)"
    )
