import duckdb
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_table
from tests.llm.corpora import (
    make_corpus,
    sorted_rows,
    generate_text,
    uses_python_worker,
)
from tillcast.llm import jobs
from tillcast.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    merge_duplicate_entries,
)
from tillcast.llm.jobs_sql import EXACT_DUPLICATE_GROUPS_SQL


def reference_duplicate_groups(documents):
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        return conn.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()


def test_job_matches_reference_sql(spark, medium):
    expected = reference_duplicate_groups(pq.read_table(f"{medium}/documents.parquet"))
    assert_same_table(jobs.exact_duplicates(spark, medium), expected)


@pytest.mark.parametrize("fan_in", [2, 16])
def test_handles_edge_cases_and_skewed_duplicates(spark, fan_in):
    long_text = generate_text(200_000, 1)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "é",
        long_text,
        long_text,
        long_text + ".",
    ]
    rows = [
        *enumerate(texts),
        (-(2**63), "ends"),
        (2**63 - 1, "ends"),
        *[(50, "twice")] * 2,
    ]
    rows += [(100 + n, "copied" if n % 3 == 0 else str(n // 2)) for n in range(900)]
    documents = make_corpus(spark, rows)
    expected = reference_duplicate_groups(documents.select("doc_id", "text").toArrow())
    assert_same_table(exact_duplicate_groups(documents, "largest", fan_in), expected)


def test_digest_collisions_are_not_merged(spark):
    entries = [(doc_id, 7, bytes([doc_id % 2])) for doc_id in range(10)]
    merged = merge_duplicate_entries(
        spark.createDataFrame(entries, "doc_id long, digest long, proof binary")
    )
    assert sorted(merged.select("keep_id", "group_size").collect()) == [(0, 5), (1, 5)]


def test_dedup_preserves_columns_and_avoids_python_workers(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (None, "a"),
        (None, "b"),
        (2, "c"),
        (4, None),
        (5, ""),
    ]
    documents = make_corpus(spark, rows)
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns and not uses_python_worker(
        deduplicated
    )
    actual = sorted_rows(row[:2] for row in deduplicated.collect())
    assert actual == [(2, "a"), (2, "c"), (4, None), (None, "b")]


def test_empty_input(spark):
    assert exact_duplicate_groups(make_corpus(spark, [])).collect() == []
