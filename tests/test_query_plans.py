"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from tillcast.operators.lookup import lookup
from tillcast.plans import (
    backtests,
    baskets,
    daily_series,
    demand,
    forecasts,
    runs,
    sale_lines,
    site_types,
    store_features,
    store_segments,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FACT_SCAN = r"FileScan parquet \[[^]]*unitssold"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def fact_plans(spark, monkeypatch):
    """Provide a job runner that returns the result and checkpoint plans that scan `unitssold`."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def collect_fact_plans(job, source: str) -> list[str]:
        plans.append(get_physical_plan(job(spark, source)))
        return [plan for plan in plans if re.search(FACT_SCAN, plan)]

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return collect_fact_plans


@pytest.mark.parametrize(
    "job",
    [
        daily_series.daily_category_units,
        daily_series.daily_sales,
        runs.sales_forecast_run,
        store_features.store_category_share,
    ],
)
def test_sales_are_aggregated_before_joining_large_product_dimension(
    small, configure, fact_plans, job
):
    configure(NO_BROADCAST)
    (plan,) = fact_plans(job, small)
    below_join = plan[re.search(r"Join \[product_id", plan).end() :]
    assert (
        "partial_sum(unitssold"
        in below_join[: re.search(FACT_SCAN, below_join).start()]
    )


@pytest.mark.parametrize(
    "job",
    [
        store_features.store_feature_matrix,
        store_features.store_sales_features,
        store_segments.segment_migration,
    ],
)
def test_feature_jobs_scan_fact_table_once(small, fact_plans, job):
    (plan,) = fact_plans(job, small)
    assert len(re.findall(FACT_SCAN, plan)) == 1


def test_small_checkpoint_is_joined_without_salting(spark, medium):
    assert "_salt" not in get_physical_plan(
        site_types.site_type_box_stats(spark, medium)
    )


def test_shuffle_join_spreads_hot_key_across_partitions(spark, configure):
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "200",
    }
    configure(NO_BROADCAST | shuffle_conf)
    fact_df = spark.range(40_000).selectExpr(
        "id AS line", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    joined_df = lookup(fact_df, spark.range(1000).toDF("key"), "key")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 40_000 / 10


def test_broadcast_threshold_applies_to_uncompressed_size(spark, tmp_path):
    path = str(tmp_path / "names")
    spark.range(0, 1000, 1, 1).selectExpr(
        "id", "repeat('x', 200) AS name"
    ).write.parquet(path)
    fact_df = spark.range(5000)
    dim_df = spark.read.parquet(path)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(fact_df, dim_df, "id", max_bytes=260_000)
    )
    joined_df = lookup(fact_df, dim_df, "id", max_bytes=200_000)
    assert joined_df.count() == 1000 and "Broadcast" not in get_physical_plan(joined_df)


def test_small_dimensions_are_broadcast_without_shuffling_facts(spark, small):
    plan = get_physical_plan(sale_lines.sales_star_join(spark, small))
    assert plan.count("BroadcastHashJoin") == 3 and "hashpartitioning" not in plan


def test_scan_prunes_unused_columns(spark, small):
    plan = get_physical_plan(daily_series.daily_units(spark, small))
    assert "struct<idcalendar:bigint,unitssold:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        backtests.store_backtest_accuracy,
        demand.store_product_forecast,
        forecasts.forecast_intervals,
        forecasts.store_sales_anomalies,
    ],
)
def test_forecast_scans_once_and_fits_once_after_aggregation(spark, small, job):
    plan = get_physical_plan(job(spark, small))
    assert len(re.findall(FACT_SCAN, plan)) == 1
    _, below_fit = plan.split("MapInArrow")
    assert "partial_sum(unitssold" in below_fit


@pytest.mark.parametrize(
    "job",
    [
        backtests.forecast_vs_actual,
        backtests.seasonality_selection,
        backtests.store_backtest_accuracy,
        baskets.receipt_baskets,
        demand.forecast_stock_shortfall,
        forecasts.forecast_intervals,
        forecasts.store_forecast,
        forecasts.store_sales_anomalies,
        store_features.store_feature_matrix,
        store_features.store_sales_features,
    ],
)
def test_codegen_method_size_is_within_jit_limit(spark, small, configure, capsys, job):
    configure({"spark.sql.adaptive.enabled": "false"})
    job(spark, small).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000
