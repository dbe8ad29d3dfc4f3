"""Tests for pre-aggregating sales lines into sums and sets for the batch ledger and streaming jobs."""

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_table, run_sql
from tests.warehouses import (
    HIGHEST_ID,
    LOWEST_ID,
    calendar,
    make_product_row,
    store,
    write_warehouse,
)
from tillcast.operators import combining, lookup, number_sets
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.seen_table import SeenTable
from tillcast.streaming.store_totals import stream_store_features
from tillcast.streaming.store_totals_sql import FINAL_STORE_FEATURES

NUMBERS = st.none() | st.integers(-130, 130) | st.integers(LOWEST_ID, HIGHEST_ID)


def write_sparse_receipts(directory) -> str:
    """Write a warehouse with one store and 500 sparse receipt IDs, as in a chain-wide sequence."""
    lines = [(1, 1, 0, 1000 * receipt, 1) for receipt in range(500)]
    tables = {
        "dimdate": calendar(1),
        "dimproduct": [make_product_row(1)],
        "dimstore": [store(1)],
    }
    return write_warehouse(directory, factsales=lines, **tables)


@given(st.lists(st.lists(NUMBERS)))
def test_bitmaps_contain_distinct_non_null_values(number_lists):
    bitmaps = pa.table(
        number_sets.build_bitmaps(pa.array(number_lists, pa.list_(pa.int64())))
    ).to_pylist()
    for numbers, row in zip(number_lists, bitmaps, strict=True):
        words = dict(zip(row["words"], row["bits"], strict=True))
        decoded = [
            64 * word + i
            for word, bits in words.items()
            for i in range(64)
            if bits >> i & 1
        ]
        assert sorted(decoded) == sorted(set(numbers) - {None}) and row["size"] == len(
            decoded
        )


def test_sparse_receipts_do_not_create_one_state_row_each(spark, tmp_path):
    source = write_sparse_receipts(tmp_path / "warehouse")
    state_dir = tmp_path / "state"
    assert (
        stream_store_features(spark, source, str(state_dir)).first().total_receipts
        == 500
    )
    assert ds.dataset(state_dir / "seen").count_rows() == 3


def test_counts_are_exact_for_stores_spanning_multiple_chunks_and_rows(
    spark, medium, monkeypatch
):
    monkeypatch.setattr(combining, "CHUNK_ROWS", 1)
    monkeypatch.setattr(number_sets, "CROWDED_WORDS", 150)
    assert_same_table(
        stream_store_features(spark, medium), run_sql(medium, FINAL_STORE_FEATURES)
    )


@pytest.mark.parametrize("max_words", [0, 100])
def test_membership_is_exact_for_boundary_and_null_ids(spark, monkeypatch, max_words):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_WORDS", max_words)
    member_ids = [LOWEST_ID, -1, 0, 63, HIGHEST_ID]
    non_member_ids = [LOWEST_ID + 1, -64, 1, 64, 127, None]
    facts = spark.createDataFrame(
        [(key,) for key in member_ids + non_member_ids], "id long"
    )
    members = spark.createDataFrame(
        [(key,) for key in [*member_ids, 0, None]], "id long"
    )
    rows = lookup.with_membership(facts, members, "id", "is_member").collect()
    assert len(rows) == 11 and dict(rows) == {
        key: key in member_ids for key in member_ids + non_member_ids
    }


def test_seen_table_resumes_from_row_per_word_format(spark, tmp_path):
    words_df = spark.createDataFrame(
        [(7, 0, 0b110, 2)], "key long, word long, bits long, n_new int"
    )
    KeyedTable(spark, str(tmp_path), ["key", "word"]).upsert(words_df, "load 0")
    table = SeenTable(spark, str(tmp_path), ["key"])
    values_df = spark.range(1, 6).selectExpr("7L AS key", "id AS value")
    assert table.add(values_df.filter("value < 3"), "load 0").collect() == [(7, 2)]
    assert table.add(values_df, "load 1").collect() == [(7, 3)]
    assert table.read().collect() == [(7, 0, 0b111110)]
