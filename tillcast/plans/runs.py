"""End-to-end jobs that read from the warehouse and write results to a new run folder."""

import logging
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from tillcast.functions.money import revenue, to_euros
from tillcast.operators import group_reports as reports
from tillcast.operators.aggregates import sum_by
from tillcast.operators.backtesting import compute_accuracy_metrics
from tillcast.operators.execution import materialize, run_concurrently
from tillcast.operators.feature_table import to_wide
from tillcast.operators.forecasting import PREDICTION_COLUMNS
from tillcast.operators.kmeans import DEFAULT_SEARCH_CONFIG, Search
from tillcast.operators.segment_model import DEFAULT_K, segment
from tillcast.operators.series import HOLDOUT, HORIZON
from tillcast.plans.backtests import chain_backtest
from tillcast.plans.daily_series import METRICS, category_series, sales_per_day, span_of
from tillcast.plans.forecasts import (
    chain_forecast,
    components,
    forecast_all_series,
    metric_columns,
)
from tillcast.plans.scopes import costed_lines, dated_sales
from tillcast.plans.segment_reports import (
    BOX_METRICS,
    PROFILE_FEATURES,
    SUMMARY_FEATURES,
    assignments,
    category_mix,
)
from tillcast.plans.store_features import features_from_ledger, model_features
from tillcast.plans.store_ledger import store_ledger
from tillcast.plans.store_segments import MAX_K, build_features_for_model, sweep_stores
from tillcast.sources.run_folder import RunFolder
from tillcast.sources.saved_models import SavedModels
from tillcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def sales_forecast_run(
    spark: SparkSession,
    source: str,
    output_root: str | None = None,
    horizon: int = HORIZON,
    holdout: int = HOLDOUT,
) -> DataFrame:
    """Run the chain forecast, category forecasts and backtest from a single fact table scan.

    Writes the CSVs ``forecast_results``, ``forecast_components``, ``forecast_evaluation`` and
    ``run_summary``, and the Parquet table ``category_forecast``, to a new run folder.
    Returns the three forecasts, read back from that folder and unioned in long format.
    """
    run = RunFolder(spark, "sales_forecast", output_root)
    warehouse = Warehouse(spark, source)

    # Aggregate once, at a grain fine enough for all three stages to reuse the result.
    products = warehouse.products.select("product_id", "category", "priced", "price")
    lines = dated_sales(warehouse, products, how="left")
    daily = materialize(sales_per_day(lines, "category", "priced"))
    daily_units = daily.withColumnRenamed("units_sold", "unitssold")
    priced_sales = sum_by(daily.filter("priced").drop("category", "priced"), ["ds"])

    def write_category_forecast() -> DataFrame:
        forecasts = forecast_all_series(
            category_series(daily_units), "category", run, horizon
        )
        return run.parquet("category_forecast", forecasts)

    def write_evaluation() -> DataFrame:
        evaluation = run.csv(
            "forecast_evaluation", chain_backtest(daily_units, holdout)
        )
        n_categories = daily.agg(count_distinct("category").alias("n_categories"))
        summary = _merge_single_rows(
            span_of(priced_sales), n_categories, compute_accuracy_metrics(evaluation)
        )
        log.info("Forecast run: %s", run.csv("run_summary", summary).first().asDict())
        return evaluation

    overall, categories, evaluation, _ = run_concurrently(
        spark,
        lambda: run.csv("forecast_results", chain_forecast(priced_sales, horizon)),
        write_category_forecast,
        write_evaluation,
        lambda: run.csv(
            "forecast_components", components(daily_units.filter("priced"), horizon)
        ),
    )
    return _union_results(overall, categories, evaluation)


def _merge_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), single_row_dfs
    )
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def _union_results(
    overall: DataFrame, categories: DataFrame, evaluation: DataFrame
) -> DataFrame:
    dfs = [
        categories.selectExpr("'category'", "category", "ds", "y", *PREDICTION_COLUMNS),
        evaluation.selectExpr("'backtest'", "'units'", "ds", "y", *PREDICTION_COLUMNS),
    ]
    for metric in METRICS:
        value_columns = metric_columns(metric)
        dfs.append(
            overall.selectExpr(
                "'overall'", f"'{metric}'", "date", "NULL", *value_columns
            )
        )
    output_columns = ["output", "series", "ds", "y", *PREDICTION_COLUMNS]
    return reduce(DataFrame.union, (df.toDF(*output_columns) for df in dfs))


def store_segmentation_run(
    spark: SparkSession,
    source: str,
    output_root: str | None = None,
    max_k: int = MAX_K,
    search: Search = DEFAULT_SEARCH_CONFIG,
    n_scored: int | None = None,
) -> DataFrame:
    """Build features, choose k, cluster the stores, run PCA, and write every report as CSV.

    Also writes the labelled wide table ``store_features`` and the ``model`` to the new run folder
    for later scoring. Returns ``store_assignments``, read back from that folder. See
    :func:`sweep_stores` for ``max_k``, ``search`` and ``n_scored``.
    """
    run = RunFolder(spark, "store_segmentation", output_root)
    sweep = sweep_stores(Warehouse(spark, source), max_k, search, n_scored)
    log.info(
        "Chose k = %d, with a silhouette of %.3f",
        sweep.best_k,
        sweep.scores[sweep.best_k],
    )
    stores = materialize(sweep.labelled_stores())

    def write_features_and_model() -> None:
        run.parquet("store_features", to_wide(stores))
        SavedModels(spark, f"{run.path}/model").save(sweep.model())

    def write_pca_projection() -> None:
        pca = sweep.space.components()
        run.csv(
            "store_map",
            stores.select("store_id", "storename", "cluster", *pca.scores()),
        )
        run.csv(
            "explained_variance",
            spark.createDataFrame(pca.explained_variance()).coalesce(1),
        )

    def write_sweep() -> None:
        run.csv("k_sweep", sweep.curves().coalesce(1))

    write_reports = partial(_write_segment_reports, run, stores)
    outputs, *_ = run_concurrently(
        spark,
        write_reports,
        write_sweep,
        write_pca_projection,
        write_features_and_model,
    )
    return outputs["store_assignments"]


def saved_segmentation_report(
    spark: SparkSession,
    source: str,
    output_root: str | None = None,
    model_path: str | None = None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Label the stores using the model at ``model_path``, and write every segment report as CSV.

    The model is not refitted and no silhouette scores are computed. Without ``model_path``, a model
    with ``k`` clusters is first fitted and saved in the new run folder. Returns the summary,
    profile, category mix and box plot statistics as one long-format table.
    """
    run = RunFolder(spark, "segmentation_report", output_root)
    warehouse = Warehouse(spark, source)
    ledger = materialize(store_ledger(warehouse))
    saved_models = SavedModels(spark, model_path or f"{run.path}/model")
    if model_path is None:
        features = features_from_ledger(ledger, warehouse)
        _, model = segment(features, ["store_id"], model_features(features), k)
        saved_models.save(model)
    if model_path or saved_models.exists():
        model = saved_models.load()
    stores = materialize(
        model.score(build_features_for_model(model, ledger, warehouse))
    )
    outputs = _write_segment_reports(run, stores)

    id_columns = ["cluster", "n_stores"]
    summary = outputs["cluster_summary"].unpivot(
        id_columns, SUMMARY_FEATURES, "item", "mean_value"
    )
    tables = {
        "summary": summary,
        "profile": outputs["cluster_profile"].withColumnRenamed("feature", "item"),
        # Recompute the mix, because an empty category name would be read back from CSV as null.
        "category_mix": category_mix(stores, "cluster").withColumnRenamed(
            "category", "item"
        ),
        "box_stats": outputs["cluster_box_stats"].withColumnRenamed("metric", "item"),
    }
    long_tables = [
        table.unpivot([*id_columns, "item"], None, "statistic", "value").select(
            lit(name).alias("report"),
            "cluster",
            "item",
            "statistic",
            "n_stores",
            "value",
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, long_tables)


def _write_segment_reports(run: RunFolder, stores: DataFrame) -> dict[str, DataFrame]:
    """Write the reports for labelled stores concurrently, and read them back keyed by name."""

    def write_report(name: str, table: DataFrame) -> dict[str, DataFrame]:
        return {name: run.csv(name, table)}

    def write_box_plot_reports() -> dict[str, DataFrame]:
        metrics_with_fences = reports.with_fences(stores, "cluster", BOX_METRICS)
        box_stats = reports.box_stats(metrics_with_fences, "cluster")
        outliers = reports.find_outliers(metrics_with_fences, "cluster")
        return write_report("cluster_box_stats", box_stats) | write_report(
            "cluster_outliers", outliers
        )

    tables = {
        "store_assignments": assignments(stores),
        "cluster_summary": reports.summary(stores, "cluster", SUMMARY_FEATURES).orderBy(
            "cluster"
        ),
        "cluster_profile": reports.profile(stores, "cluster", PROFILE_FEATURES),
        "cluster_category_mix": category_mix(stores, "cluster"),
        "cluster_members": reports.paginate_members(stores, "cluster"),
    }
    writers = [partial(write_report, name, table) for name, table in tables.items()]
    return reduce(
        or_, run_concurrently(stores.sparkSession, *writers, write_box_plot_reports)
    )


def csv_export(
    spark: SparkSession, source: str, output_root: str | None = None
) -> DataFrame:
    """Export each store's units and revenue as the CSV ``store_totals``, and read it back."""
    run = RunFolder(spark, "csv_export", output_root)
    warehouse = Warehouse(spark, source)
    totals = (
        costed_lines(warehouse)
        .groupBy("store_id")
        .agg(
            F.sum("unitssold").alias("total_units"),
            F.sum(revenue()).alias("total_revenue"),
        )
        .withColumn("total_revenue", to_euros("total_revenue"))
    )
    return run.csv("store_totals", warehouse.stores.join(totals, "store_id"))
