"""Basket jobs. A basket is the costed lines of one store and receipt, including later returns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    lit,
    percentile_approx,
)

from tillcast.functions.money import profit, revenue, to_euros
from tillcast.operators.aggregates import (
    bitmap_bit,
    count_distinct_bits,
    collect_distinct_up_to,
)
from tillcast.operators.execution import materialize
from tillcast.operators.lookup import fits_a_broadcast, lookup
from tillcast.operators.quantiles import QUARTILES
from tillcast.operators.segment_model import DEFAULT_K, segment
from tillcast.operators.task_sizes import (
    SKEW_THRESHOLD_ROWS,
    split_hot_keys,
    choose_shuffle_partitions,
)
from tillcast.plans.scopes import join_known_stores
from tillcast.sources.warehouse import Warehouse

BASKET_KEYS = ["store_id", "receipt"]
BASKET_FEATURES = ["n_lines", "units", "revenue", "n_categories"]

_BITS_PER_LONG = 64


def receipt_baskets(
    spark: SparkSession, source: str, crowded_lines: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Compute each basket's first date, size, revenue, profit, and product and category counts.

    Baskets are small, so partial aggregation would yield about as many rows, each much wider. The
    raw lines are shuffled once instead. Only skewed baskets of about ``crowded_lines`` lines or
    more, e.g. from a stuck receipt number, are pre-aggregated per product across many tasks.
    """
    warehouse = Warehouse(spark, source)
    products, n_categories = _encode_categories(warehouse)
    products = products.filter("costed")
    n_partitions = choose_shuffle_partitions(warehouse.sales)
    regular, skewed = split_hot_keys(
        _lines_with_receipt(warehouse), BASKET_KEYS, crowded_lines
    )
    if fits_a_broadcast(products) and fits_a_broadcast(warehouse.dates):
        lines = _join_dimensions(
            regular.repartition(n_partitions, *BASKET_KEYS), warehouse, products
        )
    else:
        lines = _join_dimensions(regular, warehouse, products).repartition(
            n_partitions, *BASKET_KEYS
        )
    baskets = _aggregate_baskets(lines, n_categories)
    if skewed is not None:
        baskets = baskets.union(
            _aggregate_baskets(
                _join_dimensions(skewed, warehouse, products), n_categories
            )
        )
    return join_known_stores(baskets, warehouse)


def _aggregate_baskets(lines: DataFrame, n_categories: Column) -> DataFrame:
    per_product = lines.groupBy(
        *BASKET_KEYS, "product_id", "category_mark", "price", "cost"
    ).agg(
        F.min("ds").alias("first_ds"),
        count("*").alias("n_lines"),
        F.sum("unitssold").alias("unitssold"),
    )
    return per_product.groupBy(*BASKET_KEYS).agg(
        F.min("first_ds").alias("first_ds"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("unitssold").alias("units"),
        to_euros(F.sum(revenue())).alias("revenue"),
        to_euros(F.sum(profit())).alias("profit"),
        count("*").alias("n_products"),
        n_categories,
    )


def basket_segments(spark: SparkSession, source: str, k: int = DEFAULT_K) -> DataFrame:
    """Cluster all baskets into shopping trip types by size, revenue and category count."""
    warehouse = Warehouse(spark, source)
    products, n_categories = _encode_categories(warehouse)
    baskets = (
        _basket_lines(warehouse, products)
        .groupBy(*BASKET_KEYS)
        .agg(
            count("*").alias("n_lines"),
            F.sum("unitssold").alias("units"),
            to_euros(F.sum(revenue())).alias("revenue"),
            n_categories,
        )
        .fillna(0, BASKET_FEATURES)
    )
    baskets = materialize(join_known_stores(baskets, warehouse))
    labelled, _ = segment(baskets, BASKET_KEYS, BASKET_FEATURES, k)
    return labelled.select(*BASKET_KEYS, *BASKET_FEATURES, "cluster")


def approx_basket_quartiles(
    spark: SparkSession, source: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate basket revenue quartiles per location type, within a relative ``rank_error``."""
    warehouse = Warehouse(spark, source)
    baskets = (
        _basket_lines(
            warehouse, warehouse.products.select("product_id", "price", "costed")
        )
        .filter(revenue().isNotNull())
        .groupBy(*BASKET_KEYS)
        .agg(to_euros(F.sum(revenue())).alias("revenue"))
    )
    sketch = percentile_approx("revenue", list(QUARTILES.values()), int(1 / rank_error))
    quartiles = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        join_known_stores(baskets, warehouse, "location")
        .groupBy("location")
        .agg(count("*").alias("n_baskets"), sketch.alias("quartiles"))
        .select("location", "n_baskets", *quartiles)
    )


def _basket_lines(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    return _join_dimensions(_lines_with_receipt(warehouse), warehouse, products)


def _lines_with_receipt(warehouse: Warehouse) -> DataFrame:
    return warehouse.sales.filter("store_id IS NOT NULL AND receipt IS NOT NULL")


def _join_dimensions(
    lines: DataFrame, warehouse: Warehouse, products: DataFrame
) -> DataFrame:
    return lookup(
        lookup(lines, warehouse.dates, "date_id"),
        products.filter("costed"),
        "product_id",
    )


def _encode_categories(warehouse: Warehouse) -> tuple[DataFrame, Column]:
    """Return the products with a ``category_mark`` column, and its distinct-count aggregate.

    Up to 64 categories are encoded as one bit each, so the count needs no extra shuffle.
    """
    categories = collect_distinct_up_to(warehouse.products, "category", _BITS_PER_LONG)
    if categories:
        encoded = bitmap_bit(array_position(lit(categories), col("category")))
        distinct_count = count_distinct_bits("category_mark")
    else:
        encoded = col("category")
        distinct_count = count_distinct("category_mark")
    products = warehouse.products.withColumn("category_mark", encoded).drop("category")
    return products, distinct_count.alias("n_categories")
