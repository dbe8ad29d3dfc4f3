"""Tests for the batch ledger used to fit segment models, with many products and skewed stores."""

from tests.comparing import assert_same_table, run_sql
from tillcast.operators import combining, lookup, number_sets
from tillcast.plans.store_features import store_sales_features
from tillcast.plans.store_features_sql import STORE_SALES_FEATURES
from tillcast.streaming.segments import stream_store_segments


def test_large_product_dimension_join_does_not_shuffle_raw_sales(
    spark, medium, monkeypatch
):
    original_salted_join = lookup._salted_join
    shuffled_columns = []

    def spy_salted_join(fact_df, *args):
        shuffled_columns.append(fact_df.columns)
        return original_salted_join(fact_df, *args)

    monkeypatch.setattr(lookup, "_salted_join", spy_salted_join)
    monkeypatch.setattr(lookup, "fits_a_broadcast", lambda df, _: "ds" in df.columns)
    compared_columns = ["store_id", "total_rows"]
    result_df = stream_store_segments(spark, medium).select(compared_columns)
    assert_same_table(
        result_df, run_sql(medium, STORE_SALES_FEATURES).select(compared_columns)
    )
    assert shuffled_columns and not any(
        "receipt" in columns for columns in shuffled_columns
    )


def test_totals_are_exact_for_stores_spanning_multiple_chunks_and_rows(
    spark, medium, monkeypatch
):
    monkeypatch.setattr(combining, "CHUNK_ROWS", 1)
    monkeypatch.setattr(number_sets, "CROWDED_WORDS", 150)
    assert_same_table(
        store_sales_features(spark, medium), run_sql(medium, STORE_SALES_FEATURES)
    )
