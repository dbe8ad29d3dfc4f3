"""Tests for warehouse reads, schema validation, CSV output and working directories."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.comparing import assert_same_table, read_csv_rows, run_sql
from tests.warehouses import calendar, make_product_row, store, write_warehouse
from tillcast.plans.daily_series import daily_sales
from tillcast.plans.daily_series_sql import DAILY_SALES
from tillcast.sources.csv_files import write_csv
from tillcast.sources.folders import new_run_folder, shared_folder
from tillcast.sources.schemas import WarehouseError
from tillcast.sources.warehouse import Warehouse, table_path
from tillcast.streaming.daily_totals import stream_daily_sales


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(WarehouseError, match="Table dimdate is missing"):
        Warehouse(spark, str(tmp_path)).table("dimdate")


def test_schema_error_lists_all_invalid_columns(spark, tmp_path):
    pq.write_table(pa.table({"id": ["one"]}), table_path(str(tmp_path), "dimdate"))
    expected_message = "column id is string, not bigint; column fulldate is missing"
    with pytest.raises(WarehouseError, match=expected_message):
        Warehouse(spark, str(tmp_path)).table("dimdate")


def test_schema_is_revalidated_after_table_changes(spark, tmp_path):
    warehouse = Warehouse(spark, write_warehouse(tmp_path, dimstore=[store(1)]))
    path = table_path(warehouse.folder, "dimstore")
    stores = pq.read_table(path)
    pq.write_table(stores.add_column(0, "extra", [[0]]), path)
    assert warehouse.table("dimstore").collect() == [store(1)]
    pq.write_table(stores.drop_columns("city"), path)
    with pytest.raises(WarehouseError, match="city is missing"):
        warehouse.table("dimstore")


def test_reads_sales_partitioned_by_date_id(spark, tmp_path):
    tables = {
        "factsales": [(1, 1, date_id, 1, 2) for date_id in (0, 1, 1, None)],
        "dimdate": calendar(2),
        "dimproduct": [make_product_row(1)],
    }
    flat_dir = write_warehouse(tmp_path / "flat", **tables)
    partitioned_dir = str(tmp_path / "partitioned")
    for name in tables:
        partition_columns = ["idcalendar"] if name == "factsales" else None
        df = Warehouse(spark, flat_dir).table(name)
        df.write.parquet(
            table_path(partitioned_dir, name), partitionBy=partition_columns
        )
    expected = run_sql(flat_dir, DAILY_SALES)
    assert_same_table(daily_sales(spark, partitioned_dir), expected)
    assert_same_table(
        stream_daily_sales(spark, partitioned_dir).drop("n_lines"), expected
    )


# Generate text with many of the characters that CSV writers and readers treat specially.
_TEXT = st.none() | st.text(
    st.sampled_from(",\"\\\n\r\t #\0\ufeff\u2028'aé😀"), max_size=6
)


@settings(deadline=None, max_examples=8, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(_TEXT, st.floats(allow_nan=False), _TEXT), min_size=40, max_size=60
    )
)
@example([("x" * 100_000, 0.1, '""'), (None, 1e-320, ""), ("null", -0.0, "\\N")])
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("csv") / "table"
    df = spark.createDataFrame(
        rows, "first string, number double, last string"
    ).coalesce(1)
    expected = [(first or None, number, last or None) for first, number, last in rows]
    assert write_csv(df, str(path)).collect() == expected
    assert [row["last"] or None for row in read_csv_rows(path)] == [
        row[2] for row in expected
    ]


def test_write_csv_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


def test_run_dirs_are_unique_and_sort_chronologically(spark):
    run_dirs = [new_run_folder(spark, "job") for _ in range(3)]
    assert run_dirs == sorted(set(run_dirs))
    assert all(run_dir.startswith(shared_folder(spark)) for run_dir in run_dirs)


def session_without_checkpoints(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(shared_folder(session_without_checkpoints("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(session_without_checkpoints(master, {}))
    yarn_session = session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "/shared"}
    )
    assert (
        shared_folder(yarn_session)
        == yarn_session.sparkContext.getCheckpointDir()
        == "/shared"
    )
