"""Market basket analysis: find products that are bought together.

Pair counting is quadratic in basket size, and a till with a stuck receipt number can produce a
basket containing the entire catalogue. Small baskets, the vast majority, are grouped in one shuffle
and exploded into pairs locally. For the rest, infrequent products are pruned first, identical
baskets are expanded only once, the very largest are encoded as bitmasks instead of pairs, and
other large ones are split into tiles. The counts are exact.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillcast.operators.execution import materialize, shuffle_partitions
from tillcast.operators.lookup import lookup
from tillcast.operators.task_sizes import (
    SKEW_THRESHOLD_ROWS,
    bounded_tasks,
    split_hot_keys,
)
from tillcast.plans.baskets import BASKET_KEYS
from tillcast.plans.scopes import filter_known_products, join_known_stores
from tillcast.sources.warehouse import Warehouse

_BITS_PER_MASK = 63
_SMALL_BASKET_THRESHOLD = 32


def product_affinity(
    spark: SparkSession,
    source: str,
    min_baskets: int = 5,
    block_products: int = 256,
    crowded_lines: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Compute support, confidence and lift for product pairs in at least ``min_baskets`` baskets.

    Each pair is returned in both directions. A basket is the set of distinct products bought on
    one receipt in one store. Returns do not cancel purchases.
    """
    if min(min_baskets, block_products) < 1:
        raise ValueError("min_baskets and block_products must be positive")
    warehouse = Warehouse(spark, source)
    purchases = warehouse.sales.filter("receipt IS NOT NULL AND unitssold > 0")
    purchases = purchases.filter("store_id IS NOT NULL").select(
        *BASKET_KEYS, "product_id"
    )
    with bounded_tasks(warehouse.sales):
        regular, skewed = split_hot_keys(purchases, BASKET_KEYS, crowded_lines)
        baskets = _group_into_baskets(filter_known_products(regular, warehouse))
        baskets = join_known_stores(baskets, warehouse).persist(StorageLevel.DISK_ONLY)
        try:
            is_small = col("size") <= min(_SMALL_BASKET_THRESHOLD, block_products)
            items = baskets.filter(~is_small).selectExpr(
                *BASKET_KEYS, "explode(products) AS product_id"
            )
            if skewed is not None:
                skewed_items = filter_known_products(skewed.distinct(), warehouse)
                items = items.unionByName(join_known_stores(skewed_items, warehouse))
            n_baskets, products, pairs = _count_itemsets(
                baskets.filter(is_small),
                materialize(items),
                min_baskets,
                block_products,
            )
        finally:
            baskets.unpersist()

    pairs = lookup(
        pairs, products.toDF("product_id", "n_product", "mask"), "product_id"
    )
    pairs = lookup(
        pairs, products.toDF("partner_id", "n_partner", "partner_mask"), "partner_id"
    )
    both_directions = """stack(2, product_id, partner_id, n_product, n_partner,
                              partner_id, product_id, n_partner, n_product)
                     AS (product_id, partner_id, n_product, n_partner)"""
    return (
        pairs.selectExpr(
            "n_both + bit_count(mask & partner_mask) AS n_both", both_directions
        )
        .filter(col("n_both") >= min_baskets)
        .selectExpr(
            "product_id",
            "partner_id",
            "n_both",
            "n_product",
            "n_partner",
            f"n_both / {n_baskets} AS support",
            "n_both / n_product AS confidence",
            f"n_both / n_product / (n_partner / {n_baskets}) AS lift",
        )
    )


def _group_into_baskets(lines: DataFrame) -> DataFrame:
    """Return one row per basket with its distinct ``products`` and their count, ``size``.

    Uses a window so the lines are sorted once. An aggregation would also sort before the shuffle.
    """
    basket_window = Window.partitionBy(BASKET_KEYS).orderBy("product_id")
    full_frame = basket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed = lines.select(
        *BASKET_KEYS,
        collect_list("product_id").over(full_frame).alias("products"),
        row_number().over(basket_window).alias("place"),
    )
    last_lines = windowed.filter("place = size(products)")
    baskets = last_lines.select(
        *BASKET_KEYS, array_distinct("products").alias("products")
    )
    return baskets.withColumn("size", size("products"))


def _count_itemsets(
    small_baskets: DataFrame, items: DataFrame, min_baskets: int, block_products: int
) -> tuple[int, DataFrame, DataFrame]:
    """Return the basket count, the frequent products and the candidate frequent pairs.

    ``small_baskets`` has one row per basket. ``items`` has one per product of every other basket.
    """
    sizes = materialize(items.groupBy(BASKET_KEYS).agg(count("*").alias("size")))

    # A frequent pair must also occur outside these largest baskets, so a bitmask is enough for them.
    by_size = sizes.filter(col("size") > block_products).orderBy(
        desc("size"), *BASKET_KEYS
    )
    largest = by_size.head(min(min_baskets - 1, _BITS_PER_MASK))
    bit_cases = [
        when(
            (col("store_id") == row.store_id) & (col("receipt") == row.receipt),
            1 << index,
        )
        for index, row in enumerate(largest)
    ]
    basket_bit = coalesce(*bit_cases, lit(0))

    # Append a null sentinel product to each small basket to count those baskets in the same pass.
    occurrences = small_baskets.selectExpr(
        "explode(array_append(products, bigint(NULL))) product_id", "0 bit"
    )
    occurrences = occurrences.union(items.select("product_id", basket_bit)).groupBy(
        "product_id"
    )
    counts = materialize(
        occurrences.agg(count("*").alias("n"), bit_or("bit").alias("mask"))
    )
    n_small = sum(row.n for row in counts.filter("product_id IS NULL").collect())
    products = counts.filter(col("product_id").isNotNull() & (col("n") >= min_baskets))

    pruned_items = lookup(
        items.filter(basket_bit == 0), products.select("product_id"), "product_id"
    )
    pairs = (
        small_baskets.selectExpr("products", "explode(products) AS product_id")
        .selectExpr("product_id", "explode(products) AS partner_id", "1L AS n_both")
        .filter("product_id < partner_id")
        .unionByName(_count_pairs_in_tiles(pruned_items, sizes, block_products))
        .groupBy("product_id", "partner_id")
        .agg(F.sum("n_both").alias("n_both"))
        .filter(col("n_both") + len(largest) >= min_baskets)
    )
    return n_small + sizes.count(), products, materialize(pairs)


def _count_pairs_in_tiles(
    items: DataFrame, sizes: DataFrame, block_products: int
) -> DataFrame:
    """Return partial ``n_both`` counts for each pair with ``product_id < partner_id``."""
    large_baskets = sizes.filter(col("size") > block_products)
    n_blocks = ceil(coalesce("size", lit(1)) / block_products)
    blocks = materialize(
        lookup(items, large_baskets, *BASKET_KEYS, how="left")
        .withColumns(
            {"n_blocks": n_blocks, "block": pmod(xxhash64("product_id"), n_blocks)}
        )
        .groupBy(*BASKET_KEYS, "n_blocks", "block")
        .agg(sort_array(collect_list("product_id")).alias("products"))
        .filter("n_blocks > 1 OR size(products) > 1")
    )
    same_block = (
        blocks.groupBy("products")
        .count()
        .selectExpr("products", "products partners", "count")
    )
    left = blocks.filter("block < n_blocks - 1").selectExpr(
        *BASKET_KEYS,
        "products",
        "block AS low",
        "explode(sequence(block + 1, n_blocks - 1)) AS high",
    )
    right = blocks.filter("block > 0").selectExpr(
        *BASKET_KEYS,
        "products AS partners",
        "block AS high",
        "explode(sequence(0, block - 1)) AS low",
    )
    cross_block = left.join(right, [*BASKET_KEYS, "low", "high"]).selectExpr(
        "products", "partners", "1"
    )
    tiles = same_block.withColumn("same", lit(True)).union(
        cross_block.withColumn("same", lit(False))
    )
    return (
        tiles.repartition(shuffle_partitions(tiles), "products", "partners")
        .select("*", explode("products").alias("one"))
        .select("one", explode("partners").alias("other"), "count", "same")
        .filter("one < other OR NOT same")
        .select(*_ordered_pair("one", "other"), col("count").alias("n_both"))
    )


def _ordered_pair(left: str, right: str) -> tuple[Column, Column]:
    return least(left, right).alias("product_id"), greatest(left, right).alias(
        "partner_id"
    )
