"""Approximate distinct counts using HyperLogLog sketches, which have a bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    unix_date,
)

from tillcast.plans.scopes import costed_lines, join_known_stores
from tillcast.sources.run_folder import RunFolder
from tillcast.sources.warehouse import Warehouse

# 2^13 registers: at most 8 KB per sketch, with a relative standard error of about 1.1%.
SKETCH_BITS = 13


def approx_store_features(spark: SparkSession, source: str) -> DataFrame:
    """Count each store's costed lines and estimate its distinct receipts, products and days."""
    warehouse = Warehouse(spark, source)
    return (
        costed_lines(warehouse)
        .groupBy("store_id")
        .agg(
            count("*").alias("total_rows"),
            hll_sketch_estimate(_sketch("receipt")).alias("total_receipts"),
            hll_sketch_estimate(_sketch("product_id")).alias("n_products_sold"),
            hll_sketch_estimate(_sketch(unix_date("ds"))).alias("active_days"),
        )
        .join(warehouse.stores.select("store_id"), "store_id")
    )


def monthly_sketches(warehouse: Warehouse) -> DataFrame:
    """Compute the line count and the basket and product sketches per country and month."""
    lines = join_known_stores(
        costed_lines(warehouse).filter("ds IS NOT NULL"), warehouse, "country"
    )
    basket_key = expr("if(receipt IS NULL, NULL, xxhash64(store_id, receipt))")
    return lines.groupBy("country", trunc("ds", "month").alias("month")).agg(
        count("*").alias("n_lines"),
        _sketch(basket_key).alias("baskets"),
        _sketch("product_id").alias("products"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into estimates at the country-month, country and chain levels.

    Sketches are mergeable, so separate loads can be appended to the same table.
    """
    level = "CASE grouping_id() WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' ELSE 'chain' END"
    return (
        sketches.rollup("country", "month")
        .agg(
            expr(level).alias("level"),
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("baskets")).alias("n_baskets"),
            hll_sketch_estimate(hll_union_agg("products")).alias("n_products"),
        )
        .select("level", "country", "month", "n_lines", "n_baskets", "n_products")
    )


def approx_distinct_rollup(
    spark: SparkSession, source: str, output_root: str | None = None
) -> DataFrame:
    """Write ``monthly_sketches`` to a new run folder and roll up the persisted table."""
    run = RunFolder(spark, "approx_distinct_rollup", output_root)
    return roll_up_sketches(
        run.parquet("monthly_sketches", monthly_sketches(Warehouse(spark, source)))
    )


def _sketch(column: Column | str) -> Column:
    return hll_sketch_agg(column, SKETCH_BITS)
