"""Tests for the persisted sets that streaming jobs use for exact distinct counts."""

import pytest

from tests.warehouses import (
    HIGHEST_ID,
    LOWEST_ID,
    calendar,
    make_product_row,
    store,
    write_warehouse,
)
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.seen_table import SeenTable
from tillcast.streaming.segments import stream_online_segments, stream_store_segments
from tillcast.streaming.store_totals import stream_store_features


def write_sequential_receipts(warehouse_dir) -> str:
    """Write a warehouse with 640 sequential receipt numbers for one store, product and day."""
    sales_rows = [(1, 1, 0, receipt, 1) for receipt in range(640)]
    dimensions = {
        "dimdate": calendar(1),
        "dimproduct": [make_product_row(1)],
        "dimstore": [store(1)],
    }
    return write_warehouse(warehouse_dir, factsales=sales_rows, **dimensions)


def test_deduplicates_values_across_replays_and_compaction(spark, tmp_path):
    table = SeenTable(spark, str(tmp_path), ["key"], compact_after=2)
    seen = set()
    batches = [
        [0, 0, 63, LOWEST_ID],
        [1, 63, -1, None],
        [0, 2, 3, HIGHEST_ID],
        [-1],
        [3, 4, 64],
    ]
    for batch_id, values in enumerate(batches):
        batch_df = spark.createDataFrame(
            [(None, value) for value in values], "key string, value long"
        )
        for _ in range(2):
            new_counts = table.add(batch_df, f"load {batch_id}").collect()
            assert sum(row.n_new for row in new_counts) == len(
                set(values) - seen - {None}
            )
        seen |= set(values)


def test_online_segments_pack_64_sequential_receipts_per_row(spark, tmp_path):
    source = write_sequential_receipts(tmp_path / "warehouse")
    state_dir = tmp_path / "state"
    assert (
        stream_online_segments(spark, source, str(state_dir)).first().total_rows == 640
    )
    assert not (state_dir / "checkpoint" / "state").exists()
    seen_table = SeenTable(
        spark, f"{state_dir}/seen", ["store_id", "category", "which"]
    )
    assert seen_table.read().count() == 640 / 64 + 2


def test_resume_fails_when_ledger_has_no_seen_table(spark, small, tmp_path):
    KeyedTable(spark, f"{tmp_path}/ledger", ["id"]).upsert(spark.range(1), "batch 0")
    with pytest.raises(ValueError, match="new state folder"):
        stream_online_segments(spark, small, str(tmp_path))


def test_segment_rescoring_does_not_use_state_store(spark, tmp_path):
    source = write_sequential_receipts(tmp_path / "warehouse")
    state_dir = tmp_path / "state"
    assert stream_store_segments(spark, source, str(state_dir)).collect() == [
        (1, 640, 0, 0.0)
    ]
    assert not (state_dir / "checkpoint" / "state").exists()


def test_store_features_count_receipts_without_state_store(spark, tmp_path):
    source = write_sequential_receipts(tmp_path / "warehouse")
    state_dir = tmp_path / "state"
    (row,) = stream_store_features(spark, source, str(state_dir)).collect()
    assert (row.total_receipts, row.n_products_sold, row.active_days) == (640, 1, 1)
    assert not (state_dir / "checkpoint" / "state").exists()
