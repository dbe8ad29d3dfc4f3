"""Daily sales series used as input to all forecasts, and reports on their date coverage.

Lines are pre-aggregated per day before any shuffle. Days without lines are omitted, not
zero-filled, and a sum with no non-null values is null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, inline, lit

from tillcast.functions.money import revenue, to_euros
from tillcast.operators.aggregates import with_position
from tillcast.operators.series import (
    HOLDOUT,
    HORIZON,
    gaps,
    history_and_future,
    split_holdout,
    pack_series,
    unpack_split,
)
from tillcast.plans.scopes import (
    categorised_lines,
    dated_lines,
    join_known_stores,
    priced_lines,
)
from tillcast.sources.warehouse import Warehouse

METRICS = ("units", "revenue")


def units_per_day(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum the units of dated lines per key and day, as ``y``."""
    return lines.groupBy(*keys, "ds").agg(F.sum("unitssold").alias("y"))


def sales_per_day(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum ``n_lines``, ``units_sold`` and exact ``revenue`` of priced lines per key and day."""
    return lines.groupBy(*keys, "ds").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("unitssold").alias("units_sold"),
        F.sum(revenue()).alias("revenue"),
    )


def to_metric_series(daily: DataFrame) -> DataFrame:
    """Unpivot the chain's :func:`sales_per_day` into the 'units' and 'revenue' series."""
    measures = {
        "units": col("units_sold").cast("double"),
        "revenue": to_euros("revenue"),
    }
    unpivoted = daily.withColumns(measures).unpivot("ds", list(METRICS), "metric", "y")
    return unpivoted.select("metric", "ds", "y")


def chain_series(lines: DataFrame) -> DataFrame:
    """Build one packed series of total units from dated lines, keyed by ``metric`` 'units'."""
    return pack_series(
        units_per_day(lines).withColumn("metric", lit("units")), ["metric"]
    )


def category_series(lines: DataFrame) -> DataFrame:
    """Build a packed series of units for each non-null category in the categorised lines."""
    valid_lines = lines.filter("category IS NOT NULL AND unitssold IS NOT NULL")
    return pack_series(units_per_day(valid_lines, "category"), ["category"])


def store_series(warehouse: Warehouse, keep_null_days: bool = False) -> DataFrame:
    """Build a packed series of units for each known store, without filtering on product.

    With ``keep_null_days``, a day whose lines all have null units is kept with a null ``y``.
    """
    lines = dated_lines(warehouse)
    if not keep_null_days:
        lines = lines.filter("unitssold IS NOT NULL")
    series = pack_series(units_per_day(lines, "store_id"), ["store_id"])
    return series.join(warehouse.stores.select("store_id"), "store_id")


def span_of(df: DataFrame) -> DataFrame:
    """Return one row with the distinct count, minimum and maximum of ``ds``."""
    days = df.select("ds").distinct()
    return days.selectExpr(
        "count(*) AS n_days", "min(ds) AS first_ds", "max(ds) AS last_ds"
    )


def daily_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily units and revenue of priced products, sorted by date."""
    daily = sales_per_day(priced_lines(Warehouse(spark, source)))
    return daily.select(
        "ds", "units_sold", to_euros("revenue").alias("revenue")
    ).orderBy("ds")


def daily_category_units(spark: SparkSession, source: str) -> DataFrame:
    """Return units per day and category, including unpriced products and the null category."""
    daily = units_per_day(categorised_lines(Warehouse(spark, source)), "category")
    return daily.selectExpr("ds", "category", "y AS units_sold").orderBy(
        "ds", "category"
    )


def daily_units(spark: SparkSession, source: str) -> DataFrame:
    """Return total units per day, sorted by date, including unknown products and stores."""
    return units_per_day(dated_lines(Warehouse(spark, source))).orderBy("ds")


def metric_series(spark: SparkSession, source: str) -> DataFrame:
    """Return daily units and daily revenue as two named series in long format."""
    return to_metric_series(sales_per_day(priced_lines(Warehouse(spark, source))))


def history_span(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of days with priced sales and their first and last dates."""
    return span_of(priced_lines(Warehouse(spark, source)))


def category_list(spark: SparkSession, source: str) -> DataFrame:
    """List the non-null categories with dated sales, numbered from 1 in code point order."""
    categories = (
        categorised_lines(Warehouse(spark, source))
        .select("category")
        .dropna()
        .distinct()
    )
    return with_position(categories, "category").orderBy("position")


def holdout_split(
    spark: SparkSession, source: str, holdout: int = HOLDOUT
) -> DataFrame:
    """Label daily units as 'test' for the latest ``holdout`` sales days and 'train' otherwise."""
    series = chain_series(dated_lines(Warehouse(spark, source)))
    return unpack_split(split_holdout(series, holdout), keys=[])


def future_calendar(
    spark: SparkSession, source: str, horizon: int = HORIZON
) -> DataFrame:
    """List the dates to predict per category: its observed days and the next ``horizon`` days."""
    return (
        category_series(categorised_lines(Warehouse(spark, source)))
        .withColumn("last_ds", array_max("history.ds"))
        .select("category", "last_ds", inline(history_and_future(horizon)))
        .selectExpr("category", "ds", "ds > last_ds AS is_future")
    )


def store_series_gaps(spark: SparkSession, source: str, min_days: int = 7) -> DataFrame:
    """Find long gaps in each store's sales, which forecasts treat as missing rather than zero."""
    warehouse = Warehouse(spark, source)
    days = dated_lines(warehouse).select("store_id", "ds").distinct()
    return join_known_stores(gaps(days, ["store_id"], min_days), warehouse)
