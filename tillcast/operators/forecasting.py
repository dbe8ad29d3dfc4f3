"""Fit one model per packed time series and generate predictions from the model rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline_outer, lit
from pyspark.sql.types import StructType

from tillcast.functions import additive_model as model
from tillcast.functions.coefficients import COEFFICIENT_SCHEMA, with_coefficients
from tillcast.operators.series import HORIZON, history_and_future

DEFAULT_COVERAGE = 0.8

# The columns that must be persisted to predict from a model later.
MODEL_COLUMNS = [
    "status",
    "n_obs",
    "first_ds",
    "last_ds",
    "y_scale",
    "k",
    "m",
    "sigma",
    "changepoints",
    "delta",
    "beta_weekly",
    "beta_yearly",
]
PREDICTION_COLUMNS = ["yhat", "yhat_lower", "yhat_upper"]
IS_FITTED = "status = 'fitted'"


def fit_models(
    series_df: DataFrame, weekly: Column | bool = True, yearly: Column | bool = True
) -> DataFrame:
    """Fit each packed series and add :data:`MODEL_COLUMNS`, dropping days with a null ``y``.

    A series with fewer than two observations gets ``status`` 'skipped' and null coefficients, and
    does not block the others. ``weekly`` and ``yearly`` toggle seasonality for all series, or per
    series if given as a column. A fit that hits the iteration limit has ``converged`` set to false
    and is logged by its task.
    """
    observed_df = series_df.withColumn(
        "history", expr("filter(history, day -> day.y IS NOT NULL)")
    )
    max_abs_y = "double(greatest(array_max(history.y), -array_min(history.y)))"
    prepared_df = observed_df.withColumns(
        {
            "weekly": lit(weekly),
            "yearly": lit(yearly),
            "status": expr(
                f"if(size(history) < {model.MIN_OBSERVATIONS}, 'skipped', 'fitted')"
            ),
            "n_obs": expr("bigint(size(history))"),
            "first_ds": expr("try_element_at(history, 1).ds"),
            "last_ds": expr("try_element_at(history, -1).ds"),
            "y_scale": expr(f"coalesce(nullif({max_abs_y}, 0D), 1D)"),
            "changepoints": model.changepoints(),
        }
    )
    fields = prepared_df.schema.fields + StructType.fromDDL(COEFFICIENT_SCHEMA).fields
    return prepared_df.mapInArrow(_fit_batches, StructType(fields))


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(with_coefficients, batches)


def predict(
    models_df: DataFrame, days: Column | str, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Return one prediction per model and element of ``days``, an array column of ``(ds, y)``.

    Adds ``ds``, ``y``, the components ``trend``, ``weekly_wave`` and ``yearly_wave``, their
    unclipped sum ``yhat``, and a prediction interval. A skipped model predicts nulls, and a model
    with no days keeps one row with a null ``ds``.
    """
    df = (
        models_df.withColumns(
            {"pieces": model.trend_segments(), "drift": model.drift()}
        )
        .select("*", inline_outer(days))
        .withColumn("piece", model.active_trend_segment())
    )
    components = {"trend": model.trend()}
    components |= {
        f"{season.name}_wave": model.seasonal_component(season)
        for season in model.SEASONALITIES
    }
    # Wrap yhat in a generator so it is computed once. With a plain column, Spark would inline
    # the full expression into every downstream filter.
    yhat = explode(array(expr(" + ".join(components))))
    df = df.withColumns(components).withColumn("yhat", yhat)
    return df.withColumns(prediction_interval(coverage)).drop(
        "history", "holdout", "pieces", "piece"
    )


def prediction_interval(coverage: float) -> dict[str, Column]:
    """Build ``yhat_lower`` and ``yhat_upper`` at the given coverage for :func:`predict` output."""
    half_width = model.half_width(coverage)
    return {
        "yhat_lower": col("yhat") - half_width,
        "yhat_upper": col("yhat") + half_width,
    }


def forecast(
    models_df: DataFrame, horizon: int = HORIZON, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Predict each fitted series over its observed days and the following ``horizon`` days."""
    return predict(models_df.filter(IS_FITTED), history_and_future(horizon), coverage)
