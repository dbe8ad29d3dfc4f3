"""Filters and dimension joins that select the sales lines in scope for each job.

The scopes differ intentionally. A revenue forecast needs a price, a margin also needs a cost, and
a units forecast needs neither, so one shared cleaned view would drop lines that most jobs can use.
No scope deduplicates lines, and returns count as negative sales.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillcast.operators.lookup import lookup
from tillcast.sources.warehouse import Warehouse


def dated_lines(warehouse: Warehouse) -> DataFrame:
    """Return sales lines with a known date, added as ``ds``."""
    return lookup(warehouse.sales, warehouse.dates.filter("ds IS NOT NULL"), "date_id")


def dated_sales(
    warehouse: Warehouse, products: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join dated sales to ``products``, for aggregation by product columns, ``ds`` and ``keys``.

    Each row represents ``n_lines`` lines totalling ``unitssold`` units. If ``products`` is too large
    to broadcast, sales are pre-aggregated to one row per product, date and key before the join.
    """
    sales = warehouse.sales.selectExpr(
        *keys, "product_id", "date_id", "1L AS n_lines", "unitssold"
    )
    enriched_sales = lookup(
        sales, products, "product_id", how=how, additive=["n_lines", "unitssold"]
    )
    return lookup(enriched_sales, warehouse.dates.filter("ds IS NOT NULL"), "date_id")


def categorised_lines(warehouse: Warehouse) -> DataFrame:
    """Return :func:`dated_sales` for known products, including the nullable ``category``."""
    return dated_sales(warehouse, warehouse.products.select("product_id", "category"))


def priced_lines(warehouse: Warehouse, *keys: str) -> DataFrame:
    """Return :func:`dated_sales` for products with a known price, including ``price``."""
    prices = warehouse.products.filter("priced").select("product_id", "price")
    return dated_sales(warehouse, prices, *keys)


def costed_lines(warehouse: Warehouse) -> DataFrame:
    """Return lines with a known price and cost and a date dimension match. ``ds`` may be null."""
    products = warehouse.products.filter("costed").drop("priced", "costed")
    return lookup(
        lookup(warehouse.sales, warehouse.dates, "date_id"), products, "product_id"
    )


def join_known_stores(
    df: DataFrame, warehouse: Warehouse, *attributes: str
) -> DataFrame:
    """Inner join to the store dimension, adding the given store ``attributes``.

    Where possible, jobs call this after aggregating by store, so that far fewer rows are joined.
    """
    return lookup(df, warehouse.stores.select("store_id", *attributes), "store_id")


def filter_known_products(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keep rows whose ``product_id`` exists in the product dimension."""
    return lookup(df, warehouse.products.select("product_id"), "product_id")


def with_match_flag(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    flag_column: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left join to ``dimension``, adding a boolean ``flag_column`` that is true if the key matched."""
    joined = lookup(
        df, dimension.withColumn(flag_column, lit(True)), key, how="left", probe=probe
    )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())
