"""Sales lines enriched with dimension attributes and financial amounts."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.money import cost_of_goods, profit, revenue, to_euros
from tillcast.operators.lookup import lookup
from tillcast.plans.scopes import join_known_stores
from tillcast.sources.schemas import SCHEMAS
from tillcast.sources.warehouse import STORE_ATTRIBUTES, Warehouse, with_stored_names

_LINE_COLUMNS = SCHEMAS["factsales"].fieldNames()


def sales_star_join(spark: SparkSession, source: str) -> DataFrame:
    """Join sales lines to the date, product and store dimensions, dropping unmatched lines."""
    warehouse = Warehouse(spark, source)
    lines = lookup(warehouse.sales, warehouse.dates, "date_id")
    lines = lookup(
        lines, warehouse.products.select("product_id", "category"), "product_id"
    )
    return join_known_stores(lines, warehouse, *STORE_ATTRIBUTES).select(
        "store_id",
        "product_id",
        "ds",
        "receipt",
        "unitssold",
        "category",
        *STORE_ATTRIBUTES,
    )


def valid_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return sales lines with a known price, flagged ``costed`` if the cost is also known.

    Only the product's missing-value flags are checked, not the amounts themselves.
    """
    warehouse = Warehouse(spark, source)
    products = warehouse.products.filter("priced").select("product_id", "costed")
    lines = lookup(warehouse.sales, products, "product_id")
    return with_stored_names(lines).select(*_LINE_COLUMNS, "costed")


def line_financials(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue, cost and profit in euros for each sales line with a known price and cost."""
    warehouse = Warehouse(spark, source)
    products = warehouse.products.filter("costed").select("product_id", "price", "cost")
    return with_stored_names(lookup(warehouse.sales, products, "product_id")).select(
        *_LINE_COLUMNS,
        to_euros(revenue()).alias("revenue"),
        to_euros(cost_of_goods()).alias("cost"),
        to_euros(profit()).alias("profit"),
    )
