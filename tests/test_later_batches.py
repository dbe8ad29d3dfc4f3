"""Tests for micro-batch cost with existing state or a product dimension too large to broadcast."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.warehouses import (
    HIGHEST_ID,
    LOWEST_ID,
    calendar,
    make_out_of_order_batches,
    make_product_row,
    store,
    write_warehouse,
)
from tillcast.operators import lookup, number_sets
from tillcast.sources.seen_table import SeenTable
from tillcast.streaming.sales_stream import Feed
from tillcast.streaming.segments import stream_store_segments


def test_late_receipts_do_not_shuffle_a_row_per_stored_receipt(
    spark, tmp_path, monkeypatch
):
    original_gathered = number_sets._gathered
    shuffled_row_counts = []

    def spy_gathered(sets_df: DataFrame, *args):
        shuffled_row_counts.append(sets_df.count())
        return original_gathered(sets_df, *args)

    def make_receipts(*range_args: int) -> DataFrame:
        return spark.range(*range_args).selectExpr("7L AS key", "1000 * id AS value")

    table = SeenTable(spark, str(tmp_path), ["key"])
    table.add(make_receipts(0, 1000, 2), "load 0")
    monkeypatch.setattr(number_sets, "_gathered", spy_gathered)
    assert table.add(make_receipts(0, 1000, 25), "load 1").collect() == [(7, 20)]
    assert shuffled_row_counts == [40 + 1]


def test_large_dimension_joins_once_per_pass_and_replicates_only_hot_keys(
    spark, tmp_path, monkeypatch
):
    source = write_warehouse(
        tmp_path,
        factsales=[(1, 1, 0, 1, 1)],
        dimdate=calendar(1),
        dimproduct=[make_product_row(product_id) for product_id in range(1000)],
        dimstore=[store(1)],
    )
    df_class = type(spark.range(0))
    salted_row_counts = []
    original_join = df_class.join

    def spy_join(left: DataFrame, right: DataFrame, *args) -> DataFrame:
        if "_salt" in right.columns:
            salted_row_counts.append(right.count())
        return original_join(left, right, *args)

    monkeypatch.setattr(df_class, "join", spy_join)
    monkeypatch.setattr(lookup, "fits_a_broadcast", lambda df, _: "ds" in df.columns)
    assert stream_store_segments(spark, source).collect() == [(1, 1, 0, 0.0)]
    assert salted_row_counts == [999 + 16] * 2


def test_inventory_is_aggregated_once_for_model_and_once_for_all_batches(
    spark, tmp_path, monkeypatch
):
    source = write_warehouse(
        tmp_path / "warehouse",
        factsales=[(1, 1, 0, 1, 1)] * 2,
        factinventory=[(1, 1, 5)],
        dimdate=calendar(1),
        dimproduct=[make_product_row(1)],
        dimstore=[store(1)],
    )
    for batch in make_out_of_order_batches(source, 2):
        pq.write_to_dataset(batch, tmp_path / "arrivals")
    df_class = type(spark.range(0))
    inventory_reads = []
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        inventory_reads.extend(
            path for path in df.inputFiles() if "factinventory" in path
        )
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    feed = Feed(str(tmp_path / "arrivals"), files_per_batch=1)
    assert stream_store_segments(spark, source, feed=feed).collect() == [(1, 2, 0, 0.0)]
    assert len(inventory_reads) == 2


@pytest.mark.parametrize("n_rows", [0, 40_000])
def test_lookup_with_probe_spreads_hot_key_across_partitions(spark, configure, n_rows):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "200",
        }
    )
    skewed_key_expr = "if(id % 2 = 0, 0, nullif(id % 1002, 1)) AS key"
    fact_df = spark.range(n_rows).selectExpr("id AS line", skewed_key_expr)
    dim_df = spark.range(1000).selectExpr("id AS key", "-id AS name")
    joined_df = lookup.lookup(fact_df, dim_df, "key", how="left", probe=fact_df)
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows and all(
        size < n_rows / 10 for size in partition_sizes
    )
    assert set(joined_df.collect()) == set(
        fact_df.join(dim_df, "key", "left").collect()
    )


@pytest.mark.parametrize(("page_slots", "crowded_words"), [(1009, 1000), (3, 30)])
def test_new_values_are_counted_exactly_across_arrow_batches(
    spark, tmp_path, configure, monkeypatch, page_slots, crowded_words
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(number_sets, "PAGE_SLOTS", page_slots)
    monkeypatch.setattr(number_sets, "CROWDED_WORDS", crowded_words)
    rng, seen = random.Random(3), {key: set() for key in [None, "", "Tea", "tea"]}
    candidates = [
        LOWEST_ID,
        HIGHEST_ID,
        *range(-70, 70, 3),
        *range(-900_000, 900_000, 40_000),
    ]
    table = SeenTable(spark, str(tmp_path), ["key"], compact_after=2)
    for batch_id, n_values in enumerate([40, 3, 0, 40, len(candidates)]):
        samples = {key: rng.sample(candidates, n_values) for key in seen}
        rows = [(key, value) for key, values in samples.items() for value in values * 2]
        new_counts_df = table.add(
            spark.createDataFrame(rows, "key string, value long"), f"load {batch_id}"
        )
        expected_counts = {
            key: len(set(values) - seen[key]) for key, values in samples.items()
        }
        assert dict(new_counts_df.collect()) == {
            key: n_new for key, n_new in expected_counts.items() if n_new
        }
        seen = {key: seen[key].union(values) for key, values in samples.items()}
