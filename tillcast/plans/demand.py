"""Product demand forecasts and stock coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, expr, greatest, lit

from tillcast.functions.additive_model import forecast_horizon_total
from tillcast.functions.expressions import sql_double
from tillcast.operators.aggregates import sum_by
from tillcast.operators.execution import materialize
from tillcast.operators.forecasting import IS_FITTED, fit_models, predict
from tillcast.operators.lookup import lookup
from tillcast.operators.series import HORIZON, days_after, pack_series
from tillcast.operators.task_sizes import (
    SKEW_THRESHOLD_ROWS,
    split_hot_keys,
    choose_shuffle_partitions,
)
from tillcast.plans.daily_series import units_per_day
from tillcast.plans.scopes import dated_lines, filter_known_products, join_known_stores
from tillcast.sources.warehouse import Warehouse

STORE_PRODUCT_KEYS = ["store_id", "product_id"]


def store_product_forecast(
    spark: SparkSession,
    source: str,
    horizon: int = HORIZON,
    crowded_lines: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Forecast total units per store and product over the next ``horizon`` days.

    There are many short series, so they are fitted in batches. The total is computed in closed form
    to avoid generating a row per forecast day. Days without sales are treated as missing rather
    than zero, so the forecast for a slow-moving product reflects its rate on days with sales.

    Few sales lines share a series and date, so they are shuffled once, by series key. Only hot keys
    with about ``crowded_lines`` rows or more are first pre-aggregated by day across many tasks.
    """
    warehouse = Warehouse(spark, source)
    lines = (
        dated_lines(warehouse).select(*STORE_PRODUCT_KEYS, "ds", "unitssold").dropna()
    )
    lines, hot_key_lines = split_hot_keys(lines, STORE_PRODUCT_KEYS, crowded_lines)
    if hot_key_lines is not None:
        lines = lines.unionByName(sum_by(hot_key_lines, [*STORE_PRODUCT_KEYS, "ds"]))
    lines = lines.repartition(
        choose_shuffle_partitions(warehouse.sales), *STORE_PRODUCT_KEYS
    )
    series = _filter_known_stores_and_products(
        pack_series(units_per_day(lines, *STORE_PRODUCT_KEYS), STORE_PRODUCT_KEYS),
        warehouse,
    )
    history_units = expr("aggregate(history.y, 0L, (total, y) -> total + y)")
    return fit_models(series.withColumn("history_units", history_units)).select(
        *STORE_PRODUCT_KEYS,
        "status",
        "n_obs",
        "last_ds",
        "history_units",
        forecast_horizon_total(horizon).alias(f"units_next_{horizon}"),
    )


def intermittent_demand_forecast(
    spark: SparkSession,
    source: str,
    horizon: int = HORIZON,
    half_life: int = 90,
    min_days: int = 30,
) -> DataFrame:
    """Forecast a constant daily rate per store and product, treating days without sales as zero.

    This suits slow-moving products with too few sales days for a seasonal model. ``daily_rate`` is
    the exponentially weighted mean of daily units up to the chain's latest date, with a half-life
    of ``half_life`` days. The window starts at the later of the store's and the product's first
    sale, and spans at least ``min_days`` so that a single recent sale does not inflate the rate.
    Zero-sales days need no rows: they add nothing to the sum, and the weights form a geometric
    series.
    """
    warehouse = Warehouse(spark, source)
    lines = dated_lines(warehouse).filter("unitssold IS NOT NULL")
    decay = sql_double(0.5 ** (1 / half_life))
    weighted_sales = materialize(
        lines.withColumn("age", datediff(lines.agg(F.max("ds")).scalar(), "ds"))
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(
            F.max("ds").alias("last_ds"),
            F.max("age").alias("age"),
            expr(f"sum(unitssold * pow({decay}, age)) AS units"),
        )
    )
    store_products = _filter_known_stores_and_products(weighted_sales, warehouse)
    for key in STORE_PRODUCT_KEYS:
        store_products = lookup(
            store_products,
            weighted_sales.groupBy(key).agg(F.max("age").alias(f"{key}_age")),
            key,
        )
    n_days = f"greatest(least(store_id_age, product_id_age) + 1, {min_days})"
    rate = expr(f"units * (1 - {decay}) / (1 - pow({decay}, {n_days}))")
    total = horizon * greatest(rate, lit(0.0))
    return store_products.select(
        *STORE_PRODUCT_KEYS,
        "last_ds",
        rate.alias("daily_rate"),
        total.alias(f"units_next_{horizon}"),
    )


def stock_cover(spark: SparkSession, source: str, period: int = 30) -> DataFrame:
    """Compute days of stock cover per store and product from the last ``period`` days of sales.

    ``cover_days`` is null for stock with no recent sales, and 0 for products with sales but no stock.
    """
    warehouse = Warehouse(spark, source)
    lines = dated_lines(warehouse)
    latest_date = (
        _filter_known_stores_and_products(lines, warehouse).agg(F.max("ds")).scalar()
    )
    recent_lines = lines.filter(col("ds") > date_sub(latest_date, period))
    sales = recent_lines.selectExpr(
        *STORE_PRODUCT_KEYS, "0L AS stock", "unitssold AS recent_units"
    )
    stock = warehouse.inventory.selectExpr(
        *STORE_PRODUCT_KEYS, "stockonhand AS stock", "0L AS recent_units"
    )
    totals = _filter_known_stores_and_products(
        sum_by(sales.unionByName(stock), STORE_PRODUCT_KEYS), warehouse
    )
    return totals.fillna(0, ["stock", "recent_units"]).selectExpr(
        *STORE_PRODUCT_KEYS,
        "stock",
        "recent_units",
        f"if(recent_units > 0, {period}D * greatest(stock, 0) / recent_units, NULL) AS cover_days",
    )


def forecast_stock_shortfall(
    spark: SparkSession, source: str, horizon: int = HORIZON
) -> DataFrame:
    """Compute each product's forecast demand over ``horizon`` days in excess of chain-wide stock."""
    warehouse = Warehouse(spark, source)
    daily = units_per_day(dated_lines(warehouse), "product_id")
    series = pack_series(daily, ["product_id"]).join(
        warehouse.products.select("product_id"), "product_id"
    )
    demand = (
        predict(fit_models(series).filter(IS_FITTED), days_after("last_ds", horizon))
        .groupBy("product_id", "n_obs", "last_ds")
        .agg(expr("sum(greatest(yhat, 0D)) AS demand"))
    )
    stock = warehouse.inventory.groupBy("product_id").agg(
        F.sum("stockonhand").alias("stock")
    )
    return (
        demand.join(stock, "product_id", "left")
        .fillna(0, ["stock"])
        .select("product_id", "n_obs", "last_ds", "stock", "demand")
        .withColumn("shortfall", expr("greatest(demand - stock, 0D)"))
    )


def _filter_known_stores_and_products(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return join_known_stores(filter_known_products(df, warehouse), warehouse)
