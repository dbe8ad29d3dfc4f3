"""Tests for keyed tables and the incremental sales and forecast tables built on them."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.comparing import assert_same_table, run_sql
from tests.warehouses import to_arrow_table, day, make_out_of_order_batches
from tillcast.plans.forecasts import store_forecast
from tillcast.plans.incremental import StoreDailySales, StoreForecasts
from tillcast.plans.scopes_sql import PRICED_LINES, JOIN_STORE
from tillcast.sources.keyed_table import BY_MONTH, KeyedTable, TotalsTable
from tillcast.sources.warehouse import Warehouse


def rows(spark, *values):
    return spark.createDataFrame(list(values), "key string, n long")


def test_upsert_replaces_by_key_and_is_idempotent_per_load_name(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(rows(spark, ("a", 1), (None, 2)), "first")
    table.upsert(rows(spark, (None, 3), ("b", 4)), "any/name at all?")
    table.upsert(rows(spark, ("a", 9)), "first")
    assert dict(table.read().collect()) == {"a": 1, None: 3, "b": 4}
    assert table.read(matching=rows(spark, (None, 0)).select("key")).collect() == [
        (None, 3)
    ]
    table.replace(rows(spark, ("c", 5)), "afresh")
    assert dict(table.read().collect()) == {"c": 5}


@pytest.mark.parametrize(("kind", "shared"), [(KeyedTable, 5), (TotalsTable, 15)])
def test_upserts_merge_across_compactions(spark, tmp_path, kind, shared):
    table = kind(spark, str(tmp_path), ["key"], compact_after=2)
    for n in [1, 2, 3, 4, 5, 1]:
        table.upsert(rows(spark, (None, n), (str(n), n), ("blank", None)), f"load {n}")
    per_load_values = {str(n): n for n in range(1, 6)}
    assert dict(table.read().collect()) == {
        None: shared,
        "blank": None,
        **per_load_values,
    }
    assert {row.key for row in table.touched_by("load 3").collect()} == {
        None,
        "blank",
        "3",
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert len(table.superseded_folders()) == 4


def test_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    def open_table() -> TotalsTable:
        return TotalsTable(spark, str(tmp_path), ["ds"], BY_MONTH, compact_after=2)

    def make_daily_counts(*offsets: int):
        return spark.createDataFrame(
            [(day(offset), 1) for offset in offsets], "ds date, n long"
        )

    def get_partitions(files) -> set[str]:
        return {Path(file).parent.name for file in files}

    open_table().upsert(make_daily_counts(0, 40, 70), "history")
    initial_files = set(open_table().read().inputFiles())
    for night in range(5):
        open_table().upsert(make_daily_counts(70), f"night {night}")
    table = open_table()
    assert dict(table.read().collect()) == {day(0): 1, day(40): 1, day(70): 6}
    assert get_partitions(initial_files ^ set(table.read().inputFiles())) == {
        "part=202308"
    }
    assert get_partitions(
        table.read(matching=make_daily_counts(40).select("ds")).inputFiles()
    ) == {"part=202307"}
    assert {Path(folder).name for folder in table.superseded_folders()} == {
        "part=202308"
    }
    assert table.has("night 1") and not table.has("night 5")


def test_incremental_merges_match_full_recompute(
    spark, source, tmp_path, stop_before_commit
):
    first_df, second_df, third_df = map(
        spark.createDataFrame, make_out_of_order_batches(source, 3)
    )
    table = StoreDailySales(Warehouse(spark, source), str(tmp_path / "daily"))
    table.merge(first_df, "first")
    snapshot = table.read().toArrow()
    stop_before_commit("daily")
    with pytest.raises(InterruptedError):
        table.merge(second_df, "second")
    assert_same_table(table.read(), snapshot)

    for load_name, load_df in [
        ("second", second_df),
        ("first", first_df),
        ("third", third_df),
    ]:
        table.merge(load_df, load_name)
    full_recompute_sql = f"""
        SELECT idstore AS store_id, fulldate AS ds, count(*) AS n_lines,
               sum(unitssold)::BIGINT AS units_sold, sum(unitssold * priceeur)::DOUBLE AS revenue
        FROM {PRICED_LINES} {JOIN_STORE} GROUP BY ALL"""
    assert_same_table(table.read(), run_sql(source, full_recompute_sql))


def test_refresh_refits_only_stores_in_load(
    spark, awkward, tmp_path, stop_before_commit
):
    warehouse = Warehouse(spark, awkward)
    is_late = expr(
        "(store_id IN (1, 2) AND receipt % 2 = 0 OR store_id IN (3, 20)) IS TRUE"
    )
    forecasts = StoreForecasts(warehouse, str(tmp_path))
    forecasts.refresh(warehouse.sales.filter(~is_late), "history")
    unaffected_state = (
        forecasts.state("late").filter("store_id NOT IN (1, 2)").toArrow()
    )

    stop_before_commit("forecasts")
    with pytest.raises(InterruptedError):
        forecasts.refresh(warehouse.sales.filter(is_late), "late")
    for _ in range(2):
        forecasts.refresh(warehouse.sales.filter(is_late), "late")
    forecasts.refresh(
        spark.createDataFrame(to_arrow_table("factsales", [])), "nothing new"
    )

    state_df = forecasts.state("late")
    assert {row.store_id for row in state_df.filter("refitted").collect()} == {
        1,
        2,
        3,
        20,
    }
    assert_same_table(state_df.filter("NOT refitted"), unaffected_state)
    recomputed_df = store_forecast(spark, awkward).filter("y IS NULL").drop("y")
    assert_same_table(forecasts.daily_forecasts(), recomputed_df)
    totals_df = recomputed_df.groupBy("store_id").agg(
        F.sum("yhat").alias("units_next_90")
    )
    assert_same_table(state_df.filter("n_obs > 1").select(totals_df.columns), totals_df)
    assert {row.units_next_90 for row in state_df.filter("n_obs = 1").collect()} == {
        None
    }


def test_merge_on_read_of_many_files_uses_multiple_tasks(spark, tmp_path, configure):
    table = TotalsTable(spark, str(tmp_path), ["id"])
    for load_name in ("first", "second"):
        table.upsert(spark.range(0, 1200, 1, 12).withColumn("n", lit(1)), load_name)
    configure({"spark.sql.shuffle.partitions": "1"})
    partition_sums = table.read().groupBy(spark_partition_id()).sum("n").collect()
    totals = [total for _, total in partition_sums]
    assert sum(totals) == 2400 and max(totals) < 2400
