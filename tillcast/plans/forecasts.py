"""Sales forecasts for the chain and for its categories, countries, segments and stores."""

import logging
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    grouping,
    inline,
    lit,
    size,
    struct,
    try_divide,
)

from tillcast.operators.execution import materialize
from tillcast.operators.forecasting import (
    PREDICTION_COLUMNS,
    DEFAULT_COVERAGE,
    IS_FITTED,
    MODEL_COLUMNS,
    prediction_interval,
    fit_models,
    forecast,
    predict,
)
from tillcast.operators.lookup import lookup
from tillcast.operators.series import HORIZON, days_after, pack_series
from tillcast.plans.daily_series import (
    METRICS,
    to_metric_series,
    category_series,
    chain_series,
    sales_per_day,
    store_series,
    units_per_day,
)
from tillcast.plans.scopes import (
    categorised_lines,
    dated_lines,
    join_known_stores,
    priced_lines,
)
from tillcast.plans.store_segments import SegmentOptions, label_stores
from tillcast.sources.run_folder import RunFolder
from tillcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Fit problems that a run reports separately, as (output table, model filter, logged reason).
_FIT_WARNINGS = [
    ("skipped_series", f"NOT {IS_FITTED}", "too short to fit"),
    ("unconverged_series", "NOT converged", "whose fit did not converge"),
]


def metric_columns(metric: str) -> list[str]:
    """Return a metric's forecast, lower and upper bound column names in the chain forecast."""
    return [f"{metric}_forecast", f"{metric}_lower", f"{metric}_upper"]


def chain_forecast(
    daily: DataFrame, horizon: int = HORIZON, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Forecast chain-wide daily units and revenue separately, pivoted to one row per ``date``.

    Both forecasts cover the same dates: every day with sales, plus ``horizon`` days after the last.
    """
    calendar = concat("history", days_after("array_max(history.ds)", horizon))
    series = pack_series(to_metric_series(daily), ["metric"]).withColumn(
        "calendar", calendar
    )
    pivot_columns = [
        expr(f"max({column}) FILTER (WHERE metric = '{metric}') AS {alias}")
        for metric in METRICS
        for column, alias in zip(
            PREDICTION_COLUMNS, metric_columns(metric), strict=True
        )
    ]
    predictions = predict(fit_models(series), "calendar", coverage)
    return (
        predictions.groupBy(col("ds").alias("date")).agg(*pivot_columns).orderBy("date")
    )


def components(lines: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Decompose the daily units forecast into additive trend, weekly and yearly components."""
    predictions = forecast(fit_models(chain_series(lines)), horizon)
    return predictions.selectExpr(
        "ds", "trend", "weekly_wave weekly", "yearly_wave yearly", "yhat"
    )


def forecast_all_series(
    series: DataFrame, key: str, run: RunFolder, horizon: int = HORIZON
) -> DataFrame:
    """Forecast every series, and write any ``skipped_series`` and ``unconverged_series``."""
    models = materialize(fit_models(series))
    counts = models.selectExpr(
        *[f"count_if({condition})" for _, condition, _ in _FIT_WARNINGS]
    ).first()
    for (name, condition, reason), count in zip(_FIT_WARNINGS, counts, strict=True):
        if count:
            run.parquet(name, models.filter(condition).select(key, "n_obs", "last_ds"))
            log.warning("%d series %s; see %s/%s", count, reason, run.path, name)
    return forecast(models, horizon).select(key, "ds", "y", *PREDICTION_COLUMNS)


def overall_forecast(
    spark: SparkSession,
    source: str,
    horizon: int = HORIZON,
    coverage: float = DEFAULT_COVERAGE,
    output_root: str | None = None,
) -> DataFrame:
    """Forecast chain-wide daily units and revenue with intervals; write the CSV ``forecast_results``."""
    run = RunFolder(spark, "overall_forecast", output_root)
    daily = sales_per_day(priced_lines(Warehouse(spark, source)))
    return run.csv("forecast_results", chain_forecast(daily, horizon, coverage))


def forecast_components(
    spark: SparkSession, source: str, horizon: int = HORIZON
) -> DataFrame:
    """Decompose the chain-wide units forecast into trend, weekly and yearly components."""
    return components(priced_lines(Warehouse(spark, source)), horizon)


def category_forecast(
    spark: SparkSession,
    source: str,
    horizon: int = HORIZON,
    output_root: str | None = None,
) -> DataFrame:
    """Forecast each category's daily units for its observed dates and the next ``horizon`` days."""
    series = category_series(categorised_lines(Warehouse(spark, source)))
    run = RunFolder(spark, "category_forecast", output_root)
    return forecast_all_series(series, "category", run, horizon)


def store_forecast(
    spark: SparkSession,
    source: str,
    horizon: int = HORIZON,
    output_root: str | None = None,
) -> DataFrame:
    """Forecast each store's daily units for its observed dates and the next ``horizon`` days."""
    run = RunFolder(spark, "store_forecast", output_root)
    return forecast_all_series(
        store_series(Warehouse(spark, source)), "store_id", run, horizon
    )


def segment_forecast(
    spark: SparkSession,
    source: str,
    horizon: int = HORIZON,
    output_root: str | None = None,
    **segments: Unpack[SegmentOptions],
) -> DataFrame:
    """Segment the stores, then forecast the daily units of each segment.

    The assignments are written to ``store_segments``. This records which stores each forecast
    covers and gives the join accurate size statistics, so it can avoid shuffling the sales lines.
    """
    run = RunFolder(spark, "segment_forecast", output_root)
    warehouse = Warehouse(spark, source)
    labelled_stores = label_stores(warehouse, **segments)
    assignments = run.parquet(
        "store_segments", labelled_stores.select("store_id", "cluster")
    )
    lines = dated_lines(warehouse).select("store_id", "ds", "unitssold")
    daily = units_per_day(
        lookup(lines, assignments, "store_id", additive=["unitssold"]), "cluster"
    )
    return forecast_all_series(pack_series(daily, ["cluster"]), "cluster", run, horizon)


def forecast_fit(
    spark: SparkSession, source: str, output_root: str | None = None
) -> DataFrame:
    """Fit one model per category and write the models to the Parquet table ``category_models``."""
    models = fit_models(category_series(categorised_lines(Warehouse(spark, source))))
    run = RunFolder(spark, "forecast_fit", output_root)
    saved_models = run.parquet(
        "category_models", models.select("category", *MODEL_COLUMNS, "converged")
    )
    return saved_models.drop("converged")


def forecast_predict(
    spark: SparkSession,
    source: str,
    horizon: int = HORIZON,
    model_path: str | None = None,
) -> DataFrame:
    """Predict from the category models saved at ``model_path``, or fit and save them first."""
    models = (
        spark.read.parquet(model_path) if model_path else forecast_fit(spark, source)
    )
    return (
        predict(models.filter(IS_FITTED), days_after("last_ds", horizon))
        .filter("ds IS NOT NULL")
        .selectExpr("category", "ds", "datediff(ds, last_ds) AS days_ahead", "yhat")
    )


def forecast_intervals(
    spark: SparkSession,
    source: str,
    widths: tuple[int, ...] = (80, 95),
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each category with one interval per width, covering noise and trend uncertainty."""
    models = fit_models(category_series(categorised_lines(Warehouse(spark, source))))
    intervals = [
        struct(
            lit(width).alias("width_pct"),
            col("yhat"),
            *(
                bound.alias(name)
                for name, bound in prediction_interval(width / 100).items()
            ),
        )
        for width in widths
    ]
    return forecast(models, horizon).select("category", "ds", inline(array(*intervals)))


def forecast_reconciliation(
    spark: SparkSession, source: str, horizon: int = HORIZON
) -> DataFrame:
    """Reconcile country forecasts top-down so they sum to the more stable chain-wide forecast.

    A country with a negative forecast gets a zero share. If all are negative, the shares are equal.
    """
    warehouse = Warehouse(spark, source)
    lines = dated_lines(warehouse).filter("unitssold IS NOT NULL")
    daily = (
        units_per_day(join_known_stores(lines, warehouse, "country"), "country")
        .groupingSets([["country", "ds"], ["ds"]], "country", "ds")
        .agg((grouping("country") == 1).alias("is_chain"), F.sum("y").alias("y"))
    )
    models = materialize(
        fit_models(pack_series(daily, ["is_chain", "country"])).filter(IS_FITTED)
    )
    aligned_models = models.withColumn("origin", models.agg(F.max("last_ds")).scalar())

    date_window = Window.partitionBy("ds")
    weight = expr("if(is_chain, NULL, greatest(yhat, 0D))")
    share = coalesce(
        try_divide(weight, F.sum(weight).over(date_window)),
        try_divide(lit(1), F.count(weight).over(date_window)),
    )
    chain_total = F.max(expr("if(is_chain, yhat, NULL)")).over(date_window)
    return (
        predict(aligned_models, days_after("origin", horizon))
        .withColumns({"total_yhat": chain_total, "share": share})
        .filter("NOT is_chain AND ds IS NOT NULL")
        .selectExpr(
            "country", "ds", "yhat", "total_yhat", "total_yhat * share AS reconciled"
        )
    )


def store_sales_anomalies(
    spark: SparkSession, source: str, threshold: float = 3.0, min_days: int = 100
) -> DataFrame:
    """Find daily store sales more than ``threshold`` standard deviations from the fitted value.

    Stores with fewer than ``min_days`` observed days are skipped: their noise estimate is unreliable.
    """
    series = store_series(Warehouse(spark, source)).filter(size("history") >= min_days)
    return (
        predict(fit_models(series), "history")
        .selectExpr(
            "store_id", "ds", "y", "yhat", "(y - yhat) / (sigma * y_scale) AS score"
        )
        .filter(F.abs("score") > threshold)
    )
