"""Tests for exact and approximate counts, quantiles, row numbering and box plot statistics."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_table, run_sql, sql_rows
from tests.warehouses import (
    HIGHEST_ID,
    LOWEST_ID,
    calendar,
    make_product_row,
    store,
    write_warehouse,
)
from tillcast.functions.expressions import poisson_draw
from tillcast.operators import group_reports
from tillcast.operators.aggregates import (
    bitmap_bit,
    bitmap_word,
    count_distinct_bits,
    collect_distinct_up_to,
    with_position,
)
from tillcast.operators.quantiles import QUARTILES, exact_quantiles
from tillcast.plans import affinity, baskets, sketches
from tillcast.plans.affinity_sql import PRODUCT_AFFINITY
from tillcast.plans.baskets_sql import RECEIPT_BASKETS
from tillcast.plans.scopes_sql import COSTED_STORE_LINES
from tillcast.plans.store_features import share_features, wide_store_features
from tillcast.plans.store_features_sql import STORE_SALES_FEATURES


def assert_close_counts(estimates, exact_counts) -> None:
    scaled_errors = np.abs(np.subtract(estimates, exact_counts)) / np.maximum(
        0.05 * np.array(exact_counts), 2
    )
    assert np.mean(scaled_errors <= 1) >= 0.99 and scaled_errors.max() <= 3
    assert not np.array(estimates)[np.equal(exact_counts, 0)].any()


def test_bitmap_distinct_count_handles_word_boundaries(spark):
    values = [LOWEST_ID, -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**32, 2**38, HIGHEST_ID]
    rows = [("edges", value) for value in [*values, *values, None]] + [(None, None)]
    rows += [("dense", value) for value in range(-200, 200)]
    df = spark.createDataFrame(rows, "key string, x long")
    by_word = df.groupBy("key", bitmap_word(df.x))
    counts = (
        by_word.agg(count_distinct_bits(bitmap_bit(df.x)).alias("n"))
        .groupBy("key")
        .agg(F.sum("n"))
    )
    assert set(counts.collect()) == {("edges", len(values)), ("dense", 400), (None, 0)}


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_position(spark.range(500).repartition(7), "id")
    assert sorted(numbered_df.collect()) == [(value, value + 1) for value in range(500)]


def test_collect_distinct_returns_none_above_limit(spark):
    assert collect_distinct_up_to(spark.range(3), "id", at_most=3) == [0, 1, 2]
    assert collect_distinct_up_to(spark.range(4), "id", at_most=3) is None


def test_bootstrap_counts_are_poisson(spark):
    counts = spark.range(50_000).select(poisson_draw(1, "id").alias("n")).toPandas().n
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.03)


@pytest.mark.parametrize("sketch_accuracy", [2, 50, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, sketch_accuracy):
    rng = np.random.default_rng(10)
    groups = {str(n): rng.normal(size=n) for n in [1, 2, 3, 4, 5, 6, 7, 30_000]}
    groups |= {
        "ties": rng.integers(0, 4, 9998),
        "halves": [0] * 50 + [1] * 50,
        None: [2] * 9,
    }
    rows = [
        {"name": name, "value": float(x)}
        for name, values in groups.items()
        for x in values
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist([*rows, {"name": "1"}])
    ).repartition(5)
    probabilities = {"lowest": 0.0, **QUARTILES, "rare": 0.999, "highest": 1.0}
    results = exact_quantiles(df, ["name"], probabilities, sketch_accuracy).collect()
    assert {row.name: row.n for row in results} == {
        name: len(x) for name, x in groups.items()
    }
    for row in results:
        np.testing.assert_allclose(
            row[2:], np.quantile(groups[row.name], list(probabilities.values()))
        )


def test_nearest_rank_quantiles_return_observed_values(spark):
    df = spark.range(1, 101).selectExpr("id <= 15 AS few", "double(id) AS value")
    result_df = exact_quantiles(
        df, ["few"], {"p20": 0.2, "p95": 0.95}, 10, interpolate=False
    )
    assert sorted(result_df.collect()) == [(False, 85, 32, 96), (True, 15, 3, 15)]


def test_member_pagination_respects_page_size_and_order(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stores = spark.range(500).selectExpr(
        "id store_id", "id % 2 cluster", "string(-id) storename"
    )
    pages = sorted(
        group_reports.paginate_members(stores, "cluster", page_size=20).collect()
    )
    assert max(page.n_stores for page in pages) == 20
    for cluster, _, names in group_reports.list_members(stores, "cluster").collect():
        assert (
            ", ".join(page.stores for page in pages if page.cluster == cluster) == names
        )


def test_affinity_is_exact_when_baskets_are_split_into_blocks(spark, awkward):
    result_df = affinity.product_affinity(spark, awkward, block_products=2)
    assert_same_table(result_df, run_sql(awkward, PRODUCT_AFFINITY))


def test_box_stats_with_single_outlier(spark):
    rows = [(key, "all", value) for key, value in enumerate([1, 2, 4, 8, 100])]
    stores = spark.createDataFrame(rows, "store_id long, kind string, x long")
    fences_df = group_reports.with_fences(stores, "kind", ["x"])
    assert group_reports.box_stats(fences_df, "kind").collect() == [
        ("all", "x", 5, 2, 4, 8, 1, 8, 1)
    ]
    assert group_reports.find_outliers(fences_df, "kind").collect() == [
        (4, "x", "all", "high", 100, 17)
    ]


def test_summary_rounds_half_to_even(spark):
    stores = spark.createDataFrame([(0, 0.125), (1, 0.375)], "cluster int, x double")
    summary = group_reports.summary(stores, "cluster", ["x"])
    assert sorted(summary.collect()) == [(0, 1, 0.12), (1, 1, 0.38)]


def test_wide_table_preserves_category_case_and_whitespace_in_parquet(
    spark, awkward, tmp_path
):
    path = str(tmp_path / "features")
    wide_store_features(spark, awkward).write.parquet(path)
    reloaded_df = spark.read.parquet(path)
    assert {"cat_share_Tea", "cat_share_tea", "cat_share_Tea "} < set(
        share_features(reloaded_df)
    )
    assert len(reloaded_df.columns) == 22 + len(share_features(reloaded_df))


@pytest.mark.parametrize("n_categories", [64, 65])
def test_baskets_count_any_number_of_categories(spark, tmp_path, n_categories):
    source = write_warehouse(
        tmp_path,
        factsales=[
            (1, key, 0, receipt, 1)
            for key in range(n_categories)
            for receipt in (-1, key)
        ],
        dimproduct=[
            make_product_row(key, f"category {key}") for key in range(n_categories)
        ],
        dimstore=[store(1)],
        dimdate=calendar(1),
    )
    assert_same_table(
        baskets.receipt_baskets(spark, source), run_sql(source, RECEIPT_BASKETS)
    )


def test_approx_store_features(spark, source):
    estimates = (
        sketches.approx_store_features(spark, source).toArrow().sort_by("store_id")
    )
    exact = (
        run_sql(source, STORE_SALES_FEATURES)
        .select(estimates.column_names)
        .sort_by("store_id")
    )
    assert_same_table(estimates.select([0, 1]), exact.select([0, 1]))
    assert_close_counts(estimates.columns[2:], exact.columns[2:])


def test_approx_distinct_rollup(spark, source):
    exact_sql = f"""
        SELECT ['country_month', 'country', NULL, 'chain'][grouping(country, month) + 1],
               country, month, count(*),
               count(DISTINCT (idstore, receipt)) FILTER (receipt IS NOT NULL),
               count(DISTINCT idproduct)
        FROM (SELECT *, date_trunc('month', fulldate)::DATE AS month FROM {COSTED_STORE_LINES})
        WHERE month IS NOT NULL
        GROUP BY ROLLUP (country, month)"""
    counts = {
        row[:4]: row[4:]
        for row in (tuple(row.values()) for row in sql_rows(source, exact_sql))
    }
    estimates = {
        row[:4]: row[4:]
        for row in sketches.approx_distinct_rollup(spark, source).collect()
    }
    assert set(estimates) == set(counts)
    assert_close_counts([estimates[group] for group in counts], list(counts.values()))


def test_approx_basket_quartiles(spark, source):
    exact_sql = f"""
        SELECT location, list(revenue) AS revenues
        FROM ({RECEIPT_BASKETS}) JOIN dimstore ON id = store_id
        WHERE revenue IS NOT NULL GROUP BY ALL"""
    revenues = {
        row["location"]: np.array(row["revenues"])
        for row in sql_rows(source, exact_sql)
    }
    rows = baskets.approx_basket_quartiles(spark, source).collect()
    assert {row[:2] for row in rows} == {
        (location, len(values)) for location, values in revenues.items()
    }
    for row in rows:
        for name, p in QUARTILES.items():
            assert (
                np.sum(revenues[row.location] < row[name])
                <= (p + 0.01) * row.n_baskets + 1
            )
            assert (
                np.sum(revenues[row.location] <= row[name])
                >= (p - 0.01) * row.n_baskets - 1
            )
