"""Incrementally maintain the store ledger, with exact distinct counts over the whole stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.operators.aggregates import sum_by
from tillcast.operators.execution import materialize
from tillcast.plans.store_features import sales_features
from tillcast.plans.store_ledger import (
    LEDGER_KEYS,
    preaggregate_lines,
    distinct_counts,
    ledger_entries,
    with_products,
)
from tillcast.sources.keyed_table import BY_STORE, TotalsTable
from tillcast.sources.seen_table import SeenTable
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.sales_stream import DEFAULT_FEED, Feed, SalesStream

_STREAMED_FEATURES = [
    "total_rows",
    "total_units",
    "total_receipts",
    "total_revenue",
    "total_profit",
    "n_products_sold",
    "active_days",
]


def stream_store_features(
    spark: SparkSession,
    source: str,
    state_folder: str | None = None,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Maintain the ``store_features`` table: totals and distinct counts per store."""
    stream = SalesStream(spark, source, "stream_store_features", state_folder, feed)
    table = stream.table("store_features", ["store_id"], BY_STORE)

    def upsert_features(ledger_df: DataFrame, batch_id: str) -> None:
        features_df = sales_features(ledger_df, stream.warehouse)
        table.upsert(features_df.select("store_id", *_STREAMED_FEATURES), batch_id)

    maintain_ledger(stream, upsert_features)
    return table.read()


def maintain_ledger(
    stream: SalesStream, on_change: Callable[[DataFrame, str], None]
) -> None:
    """Add each micro-batch to ``ledger``, then pass the updated stores' rows to ``on_change``."""
    ledger_table = TotalsTable(
        stream.spark, f"{stream.folder}/ledger", LEDGER_KEYS, BY_STORE
    )
    seen_table = SeenTable(
        stream.spark, f"{stream.folder}/seen", [*LEDGER_KEYS, "which"]
    )
    if ledger_table.exists() and not seen_table.exists():
        raise ValueError(
            f"{stream.folder} lacks the table 'seen'; start on a new state folder"
        )

    def update_ledger(batch_warehouse: Warehouse, batch_id: str) -> None:
        if not ledger_table.has(batch_id):
            ledger_table.upsert(
                ledger_increments(batch_warehouse, seen_table, batch_id), batch_id
            )
        on_change(
            ledger_table.read(
                matching=ledger_table.touched_by(batch_id).select("store_id")
            ),
            batch_id,
        )

    stream.run_on_lines(update_ledger)


def ledger_increments(
    batch_warehouse: Warehouse, seen_table: SeenTable, batch_id: str
) -> DataFrame:
    """Return a batch's ledger deltas: its sums and counts of values newly added to ``seen_table``."""
    sales_df, receipts_and_days_df = preaggregate_lines(batch_warehouse)
    sales_df = materialize(with_products(sales_df, batch_warehouse, probe=sales_df))
    entries_df = ledger_entries(sales_df.withColumn("n_new_products", lit(0)))
    new_counts_df = seen_table.add(
        _costed_products(sales_df), batch_id, receipts_and_days_df
    )
    count_deltas_df = new_counts_df.select(*LEDGER_KEYS, *distinct_counts("n_new"))
    return sum_by(
        entries_df.unionByName(count_deltas_df, allowMissingColumns=True), LEDGER_KEYS
    )


def _costed_products(sales_df: DataFrame) -> DataFrame:
    """Select product IDs from costed lines. Unlike receipts and days, they have a ``category``."""
    costed_df = sales_df.filter("costed AND on_calendar")
    return costed_df.selectExpr(*LEDGER_KEYS, "2 AS which", "product_id AS value")
