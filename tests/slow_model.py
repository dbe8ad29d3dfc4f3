"""Reference implementation of the forecast model, using an independent, slower solver."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np

from tests.comparing import sql_rows

Series = dict[date, float]


def load_series_by_key(
    source: str, sql: str, *keys: str, value: str = "y"
) -> dict[object, Series]:
    """Return the non-null daily values for each key, ordered by date."""
    series_by_key = defaultdict(dict)
    for row in sql_rows(source, f"FROM ({sql}) WHERE {value} IS NOT NULL ORDER BY ds"):
        key = tuple(row[key] for key in keys)
        series_by_key[key[0] if len(key) == 1 else key][row["ds"]] = row[value]
    return dict(series_by_key)


def days_after(last_date: date, n_days: int = 90) -> list[date]:
    return [last_date + timedelta(offset) for offset in range(1, n_days + 1)]


class ReferenceModel:
    """Forecast model that finds the MAP estimate by iteratively reweighted least squares."""

    def __init__(
        self,
        series: Series,
        weekly: bool = True,
        yearly: bool = True,
        start_variance: float = 1.0,
    ):
        self.days = list(series)
        self.scale = max(map(abs, series.values())) or 1
        self.y = np.array(list(series.values())) / self.scale
        self.waves = [(7, 3)] * weekly + [(365.25, 10)] * yearly
        n, n_eligible = len(series), len(series) * 4 // 5
        n_changepoints = min(25, n_eligible - 1)
        self.changepoints = [
            self.days[round(j * (n_eligible - 1) / n_changepoints)]
            for j in range(1, n_changepoints + 1)
        ]
        self.changes = slice(2, 2 + n_changepoints)

        design = self.design(self.days)
        gram, xty = design.T @ design, design.T @ self.y
        prior_scale = np.full(design.shape[1], 10.0)
        prior_scale[:2], prior_scale[self.changes], variance = 5, 0.1, start_variance
        for _ in range(1500):
            system = gram * np.outer(prior_scale, prior_scale) + variance * np.eye(
                len(prior_scale)
            )
            self.weights = prior_scale * np.linalg.solve(system, prior_scale * xty)
            prior_scale[self.changes] = np.sqrt(
                np.abs(self.weights[self.changes]) / 20 + 1e-14
            )
            rss = np.sum((self.y - design @ self.weights) ** 2)
            variance = max((np.sqrt(n * n + 16 * rss) - n) / 8, 1e-6)
        self.sigma = np.sqrt(variance)

    def time(self, days) -> np.ndarray:
        return np.array(
            [(day - self.days[0]) / (self.days[-1] - self.days[0]) for day in days]
        )

    def design(self, days) -> np.ndarray:
        t = self.time(days)
        epoch_days = np.array([(day - date(1970, 1, 1)).days for day in days])
        columns = [t, np.ones(len(t))]
        columns += [np.maximum(t - s, 0) for s in self.time(self.changepoints)]
        for period, harmonics in self.waves:
            for order in range(1, harmonics + 1):
                angle = 2 * np.pi * order * epoch_days / period
                columns += [np.sin(angle), np.cos(angle)]
        return np.column_stack(columns)

    def objective(self, weights: np.ndarray, sigma: float) -> float:
        rss = np.sum((self.y - self.design(self.days) @ weights) ** 2)
        noise_term = len(self.y) * np.log(sigma) + rss / (2 * sigma**2) + 2 * sigma**2
        trend, deltas, seasonal = np.split(weights, [2, self.changes.stop])
        return (
            noise_term
            + trend @ trend / 50
            + seasonal @ seasonal / 200
            + 20 * np.abs(deltas).sum()
        )

    def predict(self, days) -> np.ndarray:
        return self.scale * self.design(days) @ self.weights

    def half_width(self, days, z: float = 1.2816) -> np.ndarray:
        abs_deltas = np.abs(self.weights[self.changes])
        horizon = np.maximum(self.time(days) - 1, 0)
        trend_variance = 2 * len(abs_deltas) * abs_deltas.mean() ** 2 * horizon**3 / 3
        return z * self.scale * np.sqrt(self.sigma**2 + trend_variance)

    def assert_predicts(
        self, rows, prediction_col: str = "yhat", date_col: str = "ds"
    ) -> None:
        predictions = [row[prediction_col] for row in rows]
        days = [row[date_col] for row in rows]
        np.testing.assert_allclose(
            predictions, self.predict(days), atol=1e-3 * self.scale
        )


def get_model_coefficients(model_row) -> np.ndarray:
    """Return a stored model's coefficients in the column order of :meth:`ReferenceModel.design`."""
    row = model_row
    return np.array([row.k, row.m, *row.delta, *row.beta_weekly, *row.beta_yearly])
