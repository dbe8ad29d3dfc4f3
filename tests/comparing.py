"""Helpers for querying a warehouse with DuckDB and comparing tables."""

import csv
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.sources.schemas import SCHEMAS
from tillcast.sources.warehouse import table_path


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(table_path(source, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def sql_rows(source: str, sql: str) -> list[dict]:
    return run_sql(source, sql).to_pylist()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding error in doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    sort_fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(expected_col.is_null()), field.name
        if field.type == pa.float64():
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def read_csv_rows(table_dir: Path) -> list[dict[str, str]]:
    """Read the rows of a CSV table in part-file order, independently of Spark's CSV reader."""
    rows = []
    for part_path in sorted(table_dir.glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_single_run_dir(output_root: Path) -> Path:
    (run_dir,) = output_root.iterdir()
    return run_dir
