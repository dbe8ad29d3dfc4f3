"""Streaming daily totals and forecast monitoring, with state kept at daily grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, expr, lit

from tillcast.functions.money import to_euros
from tillcast.operators.execution import materialize
from tillcast.operators.forecasting import (
    PREDICTION_COLUMNS,
    MODEL_COLUMNS,
    fit_models,
    predict,
)
from tillcast.operators.series import (
    HOLDOUT,
    HORIZON,
    split_at_cutoff,
    days_after,
    latest_day,
    pack_series,
)
from tillcast.plans.daily_series import category_series, sales_per_day, units_per_day
from tillcast.plans.scopes import categorised_lines, priced_lines
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.sales_stream import DEFAULT_FEED, Feed, SalesStream

_MONITOR_SCHEMA = """category string, ds date, y long,
    yhat double, yhat_lower double, yhat_upper double, outside boolean"""


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    state_folder: str | None = None,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Maintain the ``daily_sales`` table: line count, units and revenue for priced products."""
    stream = SalesStream(spark, source, "stream_daily_sales", state_folder, feed)
    table = stream.table("daily_sales", ["ds"])
    daily_df = sales_per_day(priced_lines(stream.arriving()))
    stream.run(daily_df.withColumn("revenue", to_euros("revenue")), table.upsert)
    return table.read()


def stream_forecast_monitor(
    spark: SparkSession,
    source: str,
    state_folder: str | None = None,
    feed: Feed = DEFAULT_FEED,
    watch_days: int = HOLDOUT,
) -> DataFrame:
    """Maintain the ``monitor`` table, flagging daily category sales outside the forecast interval.

    The first run that finds sales in the warehouse fits a model per category, with a cutoff
    ``watch_days`` before the latest sales date. It saves the ``models``, plus ``forecasts`` up to
    the default horizon past that date. All dates after the cutoff are evaluated against those
    models, without refitting. Categories with no model are included but not evaluated.
    """
    stream = SalesStream(spark, source, "stream_forecast_monitor", state_folder, feed)
    keys = ["category", "ds"]
    models_table = stream.table("models", ["category"])
    monitor_table = stream.table("monitor", keys)
    if not models_table.exists() and stream.has_history():
        fitted_df = materialize(_fit_models_to_cutoff(stream.warehouse, watch_days))
        if not fitted_df.isEmpty():
            models_table.replace(fitted_df, "first fit")
    if not models_table.exists():
        return stream.postponed(_MONITOR_SCHEMA)
    models_df = models_table.read()
    forecasts_table = stream.table("forecasts", keys)
    if not forecasts_table.exists():
        forecast_df = predict(models_df, days_after("cutoff", watch_days + HORIZON))
        forecasts_table.replace(
            forecast_df.select(*keys, *PREDICTION_COLUMNS), "first fit"
        )
    cutoff = models_df.first().cutoff

    def compare_to_forecast(actuals_df: DataFrame, batch_id: str) -> None:
        is_outlier = expr("y < yhat_lower OR y > yhat_upper").alias("outside")
        scored_df = predict(
            pack_series(actuals_df, ["category"]).join(models_df, "category", "left"),
            "history",
        )
        monitor_table.upsert(
            scored_df.select(*keys, "y", *PREDICTION_COLUMNS, is_outlier), batch_id
        )

    sales_df = categorised_lines(stream.arriving()).dropna(
        subset=["category", "unitssold"]
    )
    stream.run(
        units_per_day(sales_df.filter(col("ds") > lit(cutoff)), "category"),
        compare_to_forecast,
    )
    return monitor_table.read()


def _fit_models_to_cutoff(warehouse: Warehouse, watch_days: int) -> DataFrame:
    series_df = materialize(category_series(categorised_lines(warehouse)))
    with_cutoff_df = series_df.withColumn(
        "cutoff", date_sub(latest_day(series_df), watch_days)
    )
    return fit_models(split_at_cutoff(with_cutoff_df, "cutoff", n_days=0)).select(
        "category", "cutoff", *MODEL_COLUMNS
    )
