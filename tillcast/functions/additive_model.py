"""Additive forecast model: a piecewise-linear trend plus weekly and yearly seasonality.

Based on Taylor and Letham, "Forecasting at Scale" (2018). With ``t`` scaled from 0 on a
series' first day to 1 on its last, and ``s`` the changepoints on that scale::

    y / y_scale = m + k t + sum(delta * max(t - s, 0)) + weekly + yearly + noise

Each seasonal component is a truncated Fourier series, and the noise has standard deviation
``sigma``. Each fitted model is one row, and this module builds column expressions over those rows.
"""

import math
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillcast.functions.expressions import sql_double


class Seasonality(NamedTuple):
    """A seasonal pattern. ``cycle`` is the number of whole days after which it repeats exactly."""

    name: str
    period: float
    harmonics: int
    cycle: int

    @property
    def column(self) -> str:
        return f"beta_{self.name}"

    @property
    def frequencies(self) -> list[float]:
        return [
            2 * math.pi * order / self.period for order in range(1, self.harmonics + 1)
        ]


# Fixed hyperparameters: seasonalities, changepoint settings, and the prior scales for the
# base trend (normal), the Fourier coefficients (normal) and the slope changes (Laplace).
SEASONALITIES = (
    Seasonality("weekly", 7, 3, cycle=7),
    Seasonality("yearly", 365.25, 10, cycle=1461),
)
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
TREND_PRIOR_SCALE = 5.0
SEASONALITY_PRIOR_SCALE = 10.0
CHANGEPOINT_PRIOR_SCALE = 0.05
MIN_OBSERVATIONS = 2


def _scaled_time_sql(date_sql: str) -> str:
    return (
        f"(datediff({date_sql}, first_ds) / greatest(datediff(last_ds, first_ds), 1))"
    )


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (total, term) -> total + term)"


def changepoints() -> Column:
    """Return candidate changepoint dates, evenly spaced over the early rows of ``history``."""
    last_index = f"(int(floor({CHANGEPOINT_RANGE} * size(history))) - 1)"
    count = f"least({MAX_CHANGEPOINTS}, {last_index})"
    changepoint_date = f"history[int(rint(j * {last_index} / {count}))].ds"
    return expr(f"""CASE
            WHEN {count} > 0 THEN transform(sequence(1, {count}), j -> {changepoint_date})
            WHEN size(history) >= {MIN_OBSERVATIONS} THEN array()
        END""")


def trend_segments() -> Column:
    """Return the linear trend segments in date order, as structs of ``slope`` and ``offset``."""
    offset_adjustments = f"zip_with(slice(delta, 1, j), slice(changepoints, 1, j), (d, s) -> d * {_scaled_time_sql('s')})"
    return expr(
        f"""transform(sequence(0, array_size(delta)), j -> named_struct(
            'slope', k + {_array_sum_sql("slice(delta, 1, j)")}, 'offset', m - {_array_sum_sql(offset_adjustments)}))"""
    )


def active_trend_segment() -> Column:
    """Return the segment in ``pieces`` covering ``ds``, using only codegen-compatible functions."""
    position = "array_position(sort_array(array_append(changepoints, ds)), ds)"
    return expr(f"get(pieces, int({position}) - 1)")


def trend() -> Column:
    """Evaluate the trend segment ``piece`` at ``ds``, in the units of the series."""
    return expr(f"y_scale * (piece.offset + piece.slope * {_scaled_time_sql('ds')})")


def seasonal_component(seasonality: Seasonality) -> Column:
    """Evaluate a seasonal component at ``ds``, in the units of the series."""
    return expr(f"y_scale * ({_seasonal_sum_sql(seasonality, 'ds', n_days=1)})")


def half_width(coverage: float) -> Column:
    """Return the half-width of the prediction interval at ``ds`` for the given ``coverage``.

    The variance combines noise and future slope changes, which are assumed to match the fitted
    ones in frequency and magnitude. It is computed in closed form, so intervals are deterministic.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie strictly between 0 and 1, not {coverage}")
    z = sql_double(NormalDist().inv_cdf((1 + coverage) / 2))
    scaled_horizon = f"greatest({_scaled_time_sql('ds')} - 1, 0D)"
    return expr(
        f"{z} * y_scale * sqrt(sigma * sigma + drift * pow({scaled_horizon}, 3))"
    )


def drift() -> Column:
    """Return the variance added by slope changes over a horizon as long as the history."""
    mean_abs_delta = (
        f"{_array_sum_sql('transform(delta, d -> abs(d))')} / greatest(size(delta), 1)"
    )
    return expr(f"2 * size(delta) * pow({mean_abs_delta}, 2) / 3")


def forecast_horizon_total(horizon: int) -> Column:
    """Sum the forecast over the ``horizon`` days after ``last_ds`` without generating daily rows.

    The trend is linear over the horizon, so its mean equals its value at the midpoint.
    """
    midpoint = f"(1 + {sql_double((horizon + 1) / 2)} / greatest(datediff(last_ds, first_ds), 1))"
    trend_adjustment = _array_sum_sql(
        f"zip_with(delta, changepoints, (d, s) -> d * ({midpoint} - {_scaled_time_sql('s')}))"
    )
    seasonal_total = " + ".join(
        _seasonal_sum_sql(seasonality, "date_add(last_ds, 1)", horizon)
        for seasonality in SEASONALITIES
    )
    return expr(
        f"y_scale * ({horizon} * (m + k * {midpoint} + {trend_adjustment}) + {seasonal_total})"
    )


def _seasonal_sum_sql(
    seasonality: Seasonality, start_date_sql: str, n_days: int
) -> str:
    """Build SQL that sums a seasonal component over ``n_days`` consecutive days.

    Each harmonic is evaluated at the midpoint of the range and multiplied by a constant gain.
    """
    midpoint = f"(pmod(unix_date({start_date_sql}), {seasonality.cycle}) + {sql_double((n_days - 1) / 2)})"
    terms = []
    for index, frequency in enumerate(seasonality.frequencies):
        gain = math.sin(frequency * n_days / 2) / math.sin(frequency / 2)
        angle = f"{sql_double(frequency)} * {midpoint}"
        sin_coef, cos_coef = (
            f"get({seasonality.column}, {2 * index + offset})" for offset in (0, 1)
        )
        terms.append(
            f"{sql_double(gain)} * ({sin_coef} * sin({angle}) + {cos_coef} * cos({angle}))"
        )
    return " + ".join(terms)
