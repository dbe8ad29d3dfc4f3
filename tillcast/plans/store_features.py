"""Build the store feature table: volume, baskets, margins, stock and category mix.

Category shares are stored in the ``shares`` array column. Only the category names are collected
to the driver. The two ``wide_`` jobs expand the array into one column per category.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    count_distinct,
    expr,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    try_divide,
)

from tillcast.functions.expressions import array_literal
from tillcast.functions.money import to_euros
from tillcast.operators.execution import materialize
from tillcast.operators.feature_table import (
    feature_array,
    get_feature_locations,
    to_long,
    to_wide,
)
from tillcast.operators.lookup import lookup
from tillcast.plans.store_ledger import LEDGER_KEYS, store_ledger
from tillcast.sources.warehouse import STORE_ATTRIBUTES, Warehouse

SHARE_PREFIX = "cat_share_"

# Clustering features in a fixed order; the category shares are appended after these.
MODEL_FEATURES = [
    "total_units",
    "total_receipts",
    "total_revenue",
    "total_cost",
    "total_profit",
    "avg_basket_size",
    "avg_basket_value",
    "profit_margin",
    "revenue_per_day",
    "units_per_day",
    "n_categories_sold",
    "n_products_sold",
    "active_days",
    "total_stock",
    "n_products_stocked",
]

# Ratios derived from store totals. Division by zero returns null, never infinity.
RATIOS = {
    "avg_basket_size": "try_divide(total_units, total_receipts)",
    "avg_basket_value": "try_divide(total_revenue, total_receipts)",
    "profit_margin": "try_divide(100 * total_profit, total_revenue)",
    "revenue_per_day": "try_divide(total_revenue, active_days)",
    "units_per_day": "try_divide(total_units, active_days)",
}

_STORE_COLUMNS = ["store_id", *STORE_ATTRIBUTES]


def sales_features(ledger: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the attributes and ten sales measures of each known store with a costed line."""
    measures = ledger.groupBy("store_id").agg(*_sales_measures())
    return warehouse.stores.join(measures.filter("total_rows > 0"), "store_id")


def _sales_measures() -> list[Column]:
    return [
        expr("sum(total_rows) AS total_rows"),
        expr("sum(total_units) AS total_units"),
        expr("coalesce(sum(total_receipts), 0) AS total_receipts"),
        *(
            to_euros(F.sum(name)).alias(f"total_{name}")
            for name in ("revenue", "cost", "profit")
        ),
        expr(
            "try_divide(sum(total_units), sum(rows_with_units)) AS avg_units_per_line"
        ),
        expr("count(category) FILTER (WHERE total_rows > 0) AS n_categories_sold"),
        expr("sum(n_products_sold) AS n_products_sold"),
        expr("coalesce(sum(active_days), 0) AS active_days"),
    ]


def with_ratios(totals: DataFrame, names: Sequence[str] = tuple(RATIOS)) -> DataFrame:
    """Add the named :data:`RATIOS` columns to store or product totals."""
    return totals.withColumns({name: expr(RATIOS[name]) for name in names})


def inventory_features(warehouse: Warehouse) -> DataFrame:
    """Sum stock and count distinct products per store id, including zero-stock products."""
    return warehouse.inventory.groupBy("store_id").agg(
        F.sum("stockonhand").alias("total_stock"),
        count_distinct("product_id").alias("n_products_stocked"),
    )


def category_units(warehouse: Warehouse) -> DataFrame:
    """Compute ``cat_units`` per store id and category, regardless of date, price or cost."""
    lines = warehouse.sales.filter("store_id IS NOT NULL").drop("receipt", "date_id")
    categories = warehouse.products.select("product_id", "category")
    sales = lookup(lines, categories, "product_id", additive=["unitssold"])
    return sales.groupBy(*LEDGER_KEYS).agg(F.sum("unitssold").alias("cat_units"))


def category_shares(units: DataFrame) -> DataFrame:
    """Add each category's share of its store's total units, including uncategorised units."""
    store_total = F.sum("cat_units").over(Window.partitionBy("store_id"))
    totals = units.withColumn("store_total", store_total)
    return totals.withColumn("cat_share", try_divide("cat_units", "store_total"))


def _share_map() -> Column:
    """Aggregate into ``mix``, a category-to-share map that skips null categories and shares."""
    entry = (
        "if(category IS NULL OR cat_share IS NULL, NULL, struct(category, cat_share))"
    )
    return expr(f"map_from_entries(collect_list({entry})) AS mix")


def collect_categories(stores: DataFrame) -> list[str]:
    """Collect the distinct categories in ``mix`` across all stores, sorted by code point."""
    categories = stores.selectExpr("explode(map_keys(mix)) AS name").distinct()
    return sorted(row.name for row in categories.collect())


def build_share_array(categories: Sequence[str]) -> Column:
    """Build the ``shares`` array from ``mix`` for the given categories, defaulting to 0."""
    names = array_literal(categories, "string")
    zeros = map_from_arrays(names, array_repeat(lit(0.0), len(categories)))
    filled = map_zip_with(zeros, "mix", lambda _, zero, share: coalesce(share, zero))
    shares = F.slice(map_values(filled), 1, len(categories))
    return feature_array(
        shares, "shares", [SHARE_PREFIX + category for category in categories]
    )


def share_features(df: DataFrame) -> list[str]:
    """Return the names of the category share features, in column order."""
    return [
        feature
        for feature in get_feature_locations(df)
        if feature.startswith(SHARE_PREFIX)
    ]


def categories_from_features(features: Sequence[str]) -> list[str]:
    """Extract the category names from the share features in ``features``."""
    return [
        name.removeprefix(SHARE_PREFIX)
        for name in features
        if name.startswith(SHARE_PREFIX)
    ]


def model_features(df: DataFrame) -> list[str]:
    """Return the names of a feature table's clustering features, in their fixed order."""
    return MODEL_FEATURES + share_features(df)


def share_table(warehouse: Warehouse) -> DataFrame:
    """Build a ``shares`` array over all categories for each store with at least one share."""
    shares = (
        category_shares(category_units(warehouse)).groupBy("store_id").agg(_share_map())
    )
    stores = materialize(shares.filter("size(mix) > 0"))
    return stores.select("store_id", build_share_array(collect_categories(stores)))


def feature_table(
    warehouse: Warehouse, categories: Sequence[str] | None = None
) -> DataFrame:
    """Build the feature table with one row per active store, excluding inventory-only stores.

    Pass ``categories`` to match a saved model. Defaults to all categories with a share in any store.
    """
    return features_from_ledger(store_ledger(warehouse), warehouse, categories)


def features_from_ledger(
    ledger: DataFrame,
    warehouse: Warehouse,
    categories: Sequence[str] | None = None,
    stock: DataFrame | None = None,
) -> DataFrame:
    """Derive and materialise the feature table. Numeric nulls become 0; string nulls are kept.

    Pass precomputed :func:`inventory_features` as ``stock`` to reuse them across calls.
    """
    # Filter last, because inactive and unknown stores still contribute to the category list.
    all_stores = materialize(_aggregate_store_features(ledger, warehouse, stock))
    shares = build_share_array(
        collect_categories(all_stores) if categories is None else categories
    )
    return _filter_active_stores(all_stores).select("*", shares).drop("mix")


def store_profiles(
    ledger: DataFrame, warehouse: Warehouse, stock: DataFrame | None = None
) -> DataFrame:
    """Build the feature table with the ``mix`` map instead of ``shares`` to allow new categories."""
    return _filter_active_stores(_aggregate_store_features(ledger, warehouse, stock))


def _aggregate_store_features(
    ledger: DataFrame, warehouse: Warehouse, stock: DataFrame | None
) -> DataFrame:
    return (
        category_shares(ledger)
        .groupBy("store_id")
        .agg(*_sales_measures(), _share_map())
        .transform(with_ratios)
        .join(
            inventory_features(warehouse) if stock is None else stock,
            "store_id",
            "left",
        )
        .join(warehouse.stores.withColumn("is_known", lit(True)), "store_id", "left")
    )


def _filter_active_stores(stores: DataFrame) -> DataFrame:
    numeric_columns = stores.drop(*_STORE_COLUMNS, "mix", "is_known").columns
    fill_exprs = [f"coalesce({column}, 0) AS {column}" for column in numeric_columns]
    return stores.filter("is_known AND total_rows > 0").selectExpr(
        *_STORE_COLUMNS, *fill_exprs, "mix"
    )


def store_sales_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-store volume, receipts, financials, assortment and active days from costed lines."""
    warehouse = Warehouse(spark, source)
    return sales_features(store_ledger(warehouse), warehouse)


def store_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Compute each store's basket size, basket value, margin and daily rates."""
    return with_ratios(store_sales_features(spark, source)).select("store_id", *RATIOS)


def store_inventory_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the total stock and product count of each known store with inventory records."""
    warehouse = Warehouse(spark, source)
    return inventory_features(warehouse).join(
        warehouse.stores.select("store_id"), "store_id"
    )


def store_category_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute units per store and category, and each category's share of the store total."""
    return category_shares(category_units(Warehouse(spark, source)))


def category_share_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Return all share features for each store, in long format as they are data-dependent."""
    df = share_table(Warehouse(spark, source))
    return to_long(df, ["store_id"], share_features(df)).drop("position")


def store_feature_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the full feature table in long format: one row per store and feature."""
    df = feature_table(Warehouse(spark, source))
    features = [
        feature
        for feature in get_feature_locations(df)
        if feature not in _STORE_COLUMNS
    ]
    return to_long(df, _STORE_COLUMNS, features).drop("position")


def wide_category_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return :func:`category_share_pivot` with one row per store and one column per category."""
    return to_wide(share_table(Warehouse(spark, source)))


def wide_store_features(spark: SparkSession, source: str) -> DataFrame:
    """Return :func:`store_feature_matrix` with one row per store and one column per feature."""
    return to_wide(feature_table(Warehouse(spark, source)))
