"""The store ledger: running totals per store and category, from which all store features derive.

Every column of the ledger adds up, so batch jobs sum it from the whole fact table and streaming
jobs from increments, and both derive their features with the same code.

* ``cat_units`` covers every line of a known product.
* The other columns cover the lines with a known price and cost and a calendar row.
* ``total_receipts`` and ``active_days`` belong to no category and are booked under the null one.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tillcast.functions.money import cost_of_goods, profit, revenue
from tillcast.operators.aggregates import sum_by
from tillcast.operators.combining import combine_by
from tillcast.operators.lookup import with_membership
from tillcast.operators.number_sets import SET_COLUMNS, build_bitmaps, union_sizes
from tillcast.plans.scopes import with_match_flag
from tillcast.sources.warehouse import Warehouse

LEDGER_KEYS = ["store_id", "category"]

# The ledger's distinct count columns. The ``which`` column is an index into this list.
DISTINCT_COUNTS = ["total_receipts", "active_days", "n_products_sold"]

_PRODUCT_SALES_KEYS = ["product_id", "on_calendar"]


def store_ledger(warehouse: Warehouse, *keys: str) -> DataFrame:
    """Build the ledger in one scan of the sale lines, with ``keys`` as extra grouping columns.

    Lines are pre-aggregated into per-product sums and bitmaps of receipts and days. Prices are
    joined afterwards, so amounts are computed once per store and product instead of once per line.
    """
    store_keys = [*keys, "store_id"]
    sales, bitmaps = preaggregate_lines(warehouse, *keys)
    sales = with_products(
        sum_by(sales, [*store_keys, *_PRODUCT_SALES_KEYS]), warehouse, probe=sales
    )
    sales = sales.withColumn("n_new_products", lit(1))
    cardinalities = union_sizes(bitmaps, [*store_keys, "which"])
    counts = cardinalities.select(*store_keys, *distinct_counts("size")).drop(
        "n_products_sold"
    )
    entries = counts.unionByName(ledger_entries(sales, *keys), allowMissingColumns=True)
    return sum_by(entries, [*keys, *LEDGER_KEYS])


def preaggregate_lines(warehouse: Warehouse, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregate sale lines by store and ``keys`` in one scan and materialise the result.

    Returns the per-product sums for :func:`with_products`, and the receipt and day bitmaps of
    costed lines, distinguished by ``which``. Both may contain several partial aggregates per key.
    """
    store_keys = [*keys, "store_id"]
    costed_products = warehouse.products.filter("costed")
    lines = lines_with_store(warehouse).filter("product_id IS NOT NULL")
    lines = with_membership(lines, costed_products, "product_id", "is_costed").select(
        *store_keys,
        *_PRODUCT_SALES_KEYS,
        "unitssold",
        expr("if(is_costed AND on_calendar, receipt, NULL) AS receipt"),
        expr("if(is_costed AND on_calendar, unix_date(ds), NULL) AS day"),
    )
    sum_fields = {
        "n_lines": "long",
        "n_with_units": "long",
        "unitssold": "decimal(38, 0)",
    }
    bitmap_fields = {"which": "int", **SET_COLUMNS}
    null_columns = [
        lit(None).cast(dtype).alias(name)
        for name, dtype in (sum_fields | bitmap_fields).items()
    ]
    schema = lines.select(
        *store_keys, *_PRODUCT_SALES_KEYS, *null_columns
    ).schema.toNullable()
    partials = combine_by(
        lines,
        "store_id",
        partial(_preaggregate_chunk, store=store_keys),
        schema,
        warehouse.sales,
    )
    sales = partials.filter("which IS NULL").select(
        *store_keys, *_PRODUCT_SALES_KEYS, *sum_fields
    )
    return (
        sales.withColumn("unitssold", col("unitssold").cast("long")),
        partials.filter("size > 0").select(*store_keys, *bitmap_fields),
    )


def _preaggregate_chunk(lines: pa.Table, store: list[str]) -> pa.Table:
    # Cast to decimal because Arrow's int64 sum overflows silently.
    decimal_lines = lines.append_column(
        "units", lines["unitssold"].cast(pa.decimal128(38, 0))
    )
    aliases = {
        "count_all": "n_lines",
        "units_count": "n_with_units",
        "units_sum": "unitssold",
    }
    sales = decimal_lines.group_by(
        [*store, *_PRODUCT_SALES_KEYS], use_threads=False
    ).aggregate([([], "count_all"), ("units", "count"), ("units", "sum")])
    tables = [
        sales.select([*store, *_PRODUCT_SALES_KEYS, *aliases]).rename_columns(aliases)
    ]
    distinct_columns = ["receipt", "day"]
    stores = lines.group_by(store, use_threads=False).aggregate(
        [(c, "list") for c in distinct_columns]
    )
    for count_index, name in enumerate(distinct_columns):
        key_columns = {key: stores[key] for key in store}
        key_columns["which"] = pa.repeat(
            pa.scalar(count_index, pa.int32()), len(stores)
        )
        tables.append(
            pa.table(
                key_columns | build_bitmaps(stores[f"{name}_list"].combine_chunks())
            )
        )
    return pa.concat_tables(tables, promote_options="default")


def distinct_counts(count_expr: str) -> list[Column]:
    """Build the :data:`DISTINCT_COUNTS` columns: ``count_expr`` at index ``which``, 0 elsewhere."""
    return [
        expr(f"if(which = {i}, {count_expr}, 0) AS {c}")
        for i, c in enumerate(DISTINCT_COUNTS)
    ]


def lines_with_store(warehouse: Warehouse) -> DataFrame:
    """Return lines with a non-null store id, adding ``ds`` and the ``on_calendar`` match flag."""
    lines = warehouse.sales.filter("store_id IS NOT NULL")
    return with_match_flag(lines, warehouse.dates, "date_id", "on_calendar")


def with_products(
    sales: DataFrame, warehouse: Warehouse, probe: DataFrame
) -> DataFrame:
    """Add the product columns and an ``is_known`` flag. ``probe`` holds the materialised sums."""
    return with_match_flag(sales, warehouse.products, "product_id", "is_known", probe)


def ledger_entries(sales: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert store-product aggregates from :func:`with_products` into priced ledger entries.

    ``sales`` must have ``on_calendar``, ``unitssold``, ``n_lines``, ``n_with_units`` and
    ``n_new_products``. Rows with an unknown product keep ``passthrough_columns`` but get null measures.
    """
    costed_measures = {
        "total_rows": col("n_lines"),
        "rows_with_units": col("n_with_units"),
        "n_products_sold": col("n_new_products"),
        "total_units": col("unitssold"),
        "revenue": revenue(),
        "cost": cost_of_goods(),
        "profit": profit(),
    }
    is_costed_line = expr("costed AND on_calendar")
    return sales.select(
        *LEDGER_KEYS,
        *passthrough_columns,
        expr("if(is_known, unitssold, NULL) AS cat_units"),
        *(
            when(is_costed_line, value).alias(name)
            for name, value in costed_measures.items()
        ),
    )
