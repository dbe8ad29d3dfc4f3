"""Backtests that measure forecast accuracy on held-out days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from tillcast.functions.additive_model import MIN_OBSERVATIONS, half_width
from tillcast.operators.backtesting import (
    COMPARISON_COLUMNS,
    compute_accuracy_metrics,
    backtest,
    weekday_baseline,
    with_errors,
)
from tillcast.operators.execution import materialize
from tillcast.operators.forecasting import fit_models, predict
from tillcast.operators.quantiles import exact_quantiles
from tillcast.operators.series import (
    HOLDOUT,
    HORIZON,
    split_at_cutoff,
    split_holdout,
    latest_day,
)
from tillcast.plans.daily_series import category_series, chain_series, store_series
from tillcast.plans.scopes import categorised_lines, dated_lines
from tillcast.sources.run_folder import RunFolder
from tillcast.sources.warehouse import Warehouse


def chain_backtest(lines: DataFrame, holdout: int = HOLDOUT) -> DataFrame:
    """Compare actual and forecast total daily units over the holdout, sorted by date."""
    comparison = backtest(chain_series(lines), holdout)
    return comparison.select(COMPARISON_COLUMNS).sortWithinPartitions("ds")


def forecast_backtest(
    spark: SparkSession,
    source: str,
    holdout: int = HOLDOUT,
    output_root: str | None = None,
) -> DataFrame:
    """Backtest the chain's latest sales days and also write the ``forecast_evaluation`` CSV."""
    run = RunFolder(spark, "forecast_backtest", output_root)
    lines = dated_lines(Warehouse(spark, source))
    return run.csv("forecast_evaluation", chain_backtest(lines, holdout))


def forecast_accuracy(
    spark: SparkSession, source: str, holdout: int = HOLDOUT
) -> DataFrame:
    """Compute the MAE and MAPE of the chain-level forecast over the holdout."""
    return compute_accuracy_metrics(
        chain_backtest(dated_lines(Warehouse(spark, source)), holdout)
    ).drop("bias")


def store_backtest_accuracy(
    spark: SparkSession, source: str, holdout: int = HOLDOUT
) -> DataFrame:
    """Compute each store's forecast error and bias over its own latest sales days."""
    comparison = backtest(
        store_series(Warehouse(spark, source), keep_null_days=True), holdout
    )
    return compute_accuracy_metrics(
        comparison, ["store_id", "n_obs"]
    ).withColumnRenamed("n_obs", "n_train")


def weekday_baseline_backtest(
    spark: SparkSession, source: str, holdout: int = HOLDOUT
) -> DataFrame:
    """Backtest each store's weekday-mean baseline, the benchmark that a model must beat."""
    series = store_series(Warehouse(spark, source), keep_null_days=True)
    return weekday_baseline(series, ["store_id"], holdout).select(
        "store_id", *COMPARISON_COLUMNS
    )


def store_forecast_skill(
    spark: SparkSession, source: str, holdout: int = HOLDOUT
) -> DataFrame:
    """Compare each store's model with its weekday-mean baseline on holdout days that both predict.

    ``skill`` is the relative reduction in MAE against the baseline. A negative value means that
    the baseline is the better forecast for the store.
    """
    series = materialize(store_series(Warehouse(spark, source), keep_null_days=True))
    join_keys = ["store_id", "ds"]
    model_errors = backtest(series, holdout).selectExpr(
        *join_keys, "abs_error AS model"
    )
    baseline = weekday_baseline(series, ["store_id"], holdout)
    return (
        model_errors.join(
            baseline.selectExpr(*join_keys, "abs_error AS baseline"), join_keys
        )
        .groupBy("store_id")
        .agg(
            expr("count(model, baseline) AS n_compared"),
            expr("avg(model) FILTER (WHERE baseline IS NOT NULL) AS model_mae"),
            expr("avg(baseline) FILTER (WHERE model IS NOT NULL) AS baseline_mae"),
        )
        .withColumn("skill", expr("1 - try_divide(model_mae, baseline_mae)"))
    )


def forecast_vs_actual(
    spark: SparkSession, source: str, holdout: int = HOLDOUT
) -> DataFrame:
    """Compare forecasts with actuals over each category's latest sales days to locate errors."""
    series = category_series(categorised_lines(Warehouse(spark, source)))
    return backtest(series, holdout).select("category", *COMPARISON_COLUMNS)


def rolling_origin_backtest(
    spark: SparkSession, source: str, n_folds: int = 6, step: int = HOLDOUT
) -> DataFrame:
    """Backtest each category at cutoffs ``step`` days apart, fitting all folds in one stage."""
    series = materialize(category_series(categorised_lines(Warehouse(spark, source))))
    folds = (
        series.withColumn("latest", latest_day(series))
        .withColumn("fold", explode(lit(list(range(1, n_folds + 1)))))
        .withColumn("cutoff", date_sub("latest", col("fold") * step))
    )
    comparison = with_errors(
        predict(fit_models(split_at_cutoff(folds, "cutoff", step)), "holdout")
    )
    return compute_accuracy_metrics(
        comparison, ["category", "fold", "cutoff", "n_obs"]
    ).selectExpr(
        "category", "fold", "cutoff", "n_obs AS n_train", "n_test", "mae", "mape"
    )


def seasonality_selection(
    spark: SparkSession, source: str, holdout: int = HOLDOUT
) -> DataFrame:
    """Compute each store's holdout MAE for every combination of weekly and yearly seasonality.

    The lowest MAE is flagged as ``chosen``. Ties prefer no yearly seasonality, then no weekly.
    """
    series = store_series(Warehouse(spark, source))
    variants = (
        split_holdout(
            series.filter(size("history") >= holdout + MIN_OBSERVATIONS), holdout
        )
        .withColumn("weekly", explode(lit([False, True])))
        .withColumn("yearly", explode(lit([False, True])))
    )
    models = fit_models(variants, weekly=col("weekly"), yearly=col("yearly"))
    variant_keys = ["store_id", "weekly", "yearly"]
    rank = row_number().over(
        Window.partitionBy("store_id").orderBy("mae", "yearly", "weekly")
    )
    return compute_accuracy_metrics(
        with_errors(predict(models, "holdout")), [*variant_keys, "n_obs"]
    ).select(
        *variant_keys, col("n_obs").alias("n_train"), "mae", (rank == 1).alias("chosen")
    )


def forecast_band_calibration(
    spark: SparkSession,
    source: str,
    widths: tuple[int, ...] = (80, 95),
    horizon: int = HORIZON,
    step: int = HOLDOUT,
    min_days: int = 100,
) -> DataFrame:
    """Measure the coverage of the stores' prediction intervals for each ``step`` of the horizon.

    Stores with at least ``min_days`` of training history are fitted up to ``horizon`` days before
    the latest date. Each later day's score is its absolute error over the interval's half-width.
    ``coverage`` is the fraction of scores that are at most 1, and ``factor`` is the multiplier that
    the half-width needs to reach the nominal coverage.
    """
    series = materialize(store_series(Warehouse(spark, source)))
    cutoff = date_sub(latest_day(series), horizon)
    split_series = split_at_cutoff(
        series.withColumn("cutoff", cutoff), "cutoff", horizon
    )
    predicted = predict(
        fit_models(split_series.filter(size("history") >= min_days)), "holdout"
    )
    scores_by_width = [
        struct(
            lit(width).alias("width_pct"),
            (expr("abs(y - yhat)") / half_width(width / 100)).alias("value"),
        )
        for width in widths
    ]
    period = expr(f"int(ceil(datediff(ds, cutoff) / {step}) * {step}) AS horizon_days")
    observed = predicted.filter("y IS NOT NULL")
    scores = materialize(observed.select(period, inline(array(*scores_by_width))))

    keys = ["width_pct", "horizon_days"]
    probabilities = {f"p{width}": width / 100 for width in widths}
    factor = coalesce(*[when(col("width_pct") == w, col(f"p{w}")) for w in widths])
    periods = spark.range(step, horizon + step, step, 1).selectExpr(
        "int(id) AS horizon_days"
    )
    return (
        periods.withColumn("width_pct", explode(lit(list(widths))))
        .join(
            exact_quantiles(scores, keys, probabilities, interpolate=False),
            keys,
            "left",
        )
        .join(
            scores.groupBy(keys).agg(expr("avg(int(value <= 1)) AS coverage")),
            keys,
            "left",
        )
        .select(
            *keys,
            expr("coalesce(n, 0) AS n_scored"),
            "coverage",
            factor.alias("factor"),
        )
    )
