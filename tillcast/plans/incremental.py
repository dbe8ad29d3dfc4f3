"""Tables updated incrementally from new loads of sales lines, without reprocessing earlier loads.

Loads are idempotent by ID. A load that is redelivered or retried after an interruption is applied
once, and the skip is logged. Each load reads and compacts only the partitions it affects (months or
store buckets).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, sort_array, struct

from tillcast.functions.money import to_euros
from tillcast.operators.aggregates import sum_by
from tillcast.operators.execution import materialize
from tillcast.operators.forecasting import (
    PREDICTION_COLUMNS,
    IS_FITTED,
    MODEL_COLUMNS,
    fit_models,
    predict,
)
from tillcast.operators.series import HORIZON, days_after, pack_series
from tillcast.operators.task_sizes import bounded_tasks
from tillcast.plans.daily_series import sales_per_day, units_per_day
from tillcast.plans.scopes import dated_lines, join_known_stores, priced_lines
from tillcast.sources.keyed_table import BY_MONTH, BY_STORE, KeyedTable, TotalsTable
from tillcast.sources.warehouse import Warehouse


class StoreDailySales:
    """Incremental table of line counts, units and revenue per store and day for priced products."""

    def __init__(self, warehouse: Warehouse, path: str):
        self._warehouse = warehouse
        self._table = TotalsTable(warehouse.spark, path, ["store_id", "ds"], BY_MONTH)

    def merge(self, lines: DataFrame, load_id: str) -> None:
        """Upsert a load: insert new store-day rows and add late-arriving lines to existing totals."""
        with bounded_tasks(lines):
            priced_sales = priced_lines(self._warehouse.with_sales(lines), "store_id")
            daily = sales_per_day(priced_sales, "store_id")
            self._table.upsert(join_known_stores(daily, self._warehouse), load_id)

    def read(self) -> DataFrame:
        """Read the current state of the table, with revenue in euros."""
        return self._table.read().withColumn("revenue", to_euros("revenue"))


class StoreForecasts:
    """Per-store models and daily units forecasts, refitted only for stores with new data.

    Each model is saved with its history, so a refit needs the new lines but not the fact table.
    """

    def __init__(self, warehouse: Warehouse, path: str, horizon: int = HORIZON):
        self._warehouse = warehouse
        self._horizon = horizon
        self.models = KeyedTable(
            warehouse.spark, f"{path}/models", ["store_id"], BY_STORE
        )
        self.forecasts = KeyedTable(
            warehouse.spark, f"{path}/forecasts", ["store_id"], BY_STORE
        )

    def refresh(self, lines: DataFrame, load_id: str) -> None:
        """Refit and forecast the stores in the load, leaving all other stores unchanged."""
        if not self.models.has(load_id):
            models = fit_models(self._extended_series(lines)).withColumn(
                "load", lit(load_id)
            )
            self.models.upsert(
                models.select("store_id", "load", *MODEL_COLUMNS, "history"), load_id
            )
        refitted_models = self.models.read(matching=self.models.touched_by(load_id))
        self.forecasts.upsert(self._forecast(refitted_models), load_id)

    def state(self, load_id: str) -> DataFrame:
        """Return one row per store, with ``refitted`` true if this load produced its current model."""
        totals = self.forecasts.read().select("store_id", "total_units")
        return (
            self.models.read()
            .join(totals, "store_id", "left")
            .select(
                "store_id",
                (col("load") == load_id).alias("refitted"),
                "n_obs",
                "last_ds",
                col("total_units").alias(f"units_next_{self._horizon}"),
            )
        )

    def daily_forecasts(self) -> DataFrame:
        """Return the saved forecasts with one row per store and forecast date."""
        return self.forecasts.read().select("store_id", inline("days"))

    def _extended_series(self, lines: DataFrame) -> DataFrame:
        valid_lines = dated_lines(self._warehouse.with_sales(lines)).filter(
            "unitssold IS NOT NULL"
        )
        daily = join_known_stores(
            units_per_day(valid_lines, "store_id"), self._warehouse
        )
        if self.models.exists():
            daily = materialize(daily)
            saved_models = self.models.read(
                matching=daily.select("store_id").distinct()
            )
            history = saved_models.select("store_id", inline("history"))
            daily = sum_by(daily.unionByName(history), ["store_id", "ds"])
        return pack_series(daily, ["store_id"])

    def _forecast(self, models: DataFrame) -> DataFrame:
        predictions = predict(
            models.filter(IS_FITTED), days_after("last_ds", self._horizon)
        )
        return predictions.groupBy("store_id").agg(
            F.sum("yhat").alias("total_units"),
            sort_array(collect_list(struct("ds", *PREDICTION_COLUMNS))).alias("days"),
        )
