"""Evaluate forecasts against holdout data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, weekday, when

from tillcast.operators.forecasting import (
    PREDICTION_COLUMNS,
    DEFAULT_COVERAGE,
    fit_models,
    predict,
)
from tillcast.operators.series import HOLDOUT, split_holdout, unpack_split

COMPARISON_COLUMNS = ["ds", "y", *PREDICTION_COLUMNS, "error", "abs_error", "pct_error"]


def backtest(
    series_df: DataFrame, n_days: int = HOLDOUT, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Hold out each packed series' latest ``n_days`` observations and predict them.

    The forecast horizon is ``n_days`` calendar days after the last training date. If gaps extend
    the holdout beyond the horizon, those rows are kept with null predictions.
    """
    predictions_df = predict(
        fit_models(split_holdout(series_df, n_days)), "holdout", coverage
    )
    in_horizon = datediff("ds", "last_ds") <= n_days
    masked_columns = {
        column: when(in_horizon, col(column)) for column in PREDICTION_COLUMNS
    }
    return with_errors(predictions_df.withColumns(masked_columns))


def weekday_baseline(
    series_df: DataFrame, keys: Sequence[str], n_days: int = HOLDOUT
) -> DataFrame:
    """Predict each holdout day from the training mean, minimum and maximum for its weekday."""
    weekday_window = Window.partitionBy(*keys, weekday("ds"))
    y_train = expr("if(split = 'train', double(y), NULL)")
    aggregations = zip(PREDICTION_COLUMNS, [avg, F.min, F.max], strict=True)
    predictions_df = unpack_split(split_holdout(series_df, n_days), keys).withColumns(
        {
            column: agg_fn(y_train).over(weekday_window)
            for column, agg_fn in aggregations
        }
    )
    return with_errors(predictions_df.filter("split = 'test'"))


def with_errors(predictions_df: DataFrame) -> DataFrame:
    """Add ``error`` (actual minus forecast), ``abs_error`` and ``pct_error``.

    ``pct_error`` has the sign of the actual, and is null rather than infinite when the actual is 0.
    """
    return predictions_df.withColumn("error", expr("y - yhat")).withColumns(
        {
            "abs_error": F.abs("error"),
            "pct_error": expr("try_divide(100 * abs(error), y)"),
        }
    )


def compute_accuracy_metrics(
    errors_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute holdout and scored day counts, bias, MAE and MAPE for each key."""
    return errors_df.groupBy(*keys).agg(
        count("ds").alias("n_test"),
        count("error").alias("n_scored"),
        avg("error").alias("bias"),
        avg("abs_error").alias("mae"),
        avg("pct_error").alias("mape"),
    )
