"""Tests for scaling the task count with input size and splitting out hot keys."""

import pytest

from tillcast.operators.task_sizes import bounded_tasks, split_hot_keys


def test_split_hot_keys_isolates_all_rows_of_hot_key(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    regular_df, hot_df = split_hot_keys(df, ["key"], crowded_rows=1000)
    assert hot_df.groupBy("key").count().collect() == [(-1, 10_000)]
    assert regular_df.count() == 20_000
    assert split_hot_keys(df, ["key"])[1] is None


def test_bounded_tasks_restores_session_conf_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), bounded_tasks(spark.range(0, 100, 1, 50)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
        raise InterruptedError
    assert spark.conf.getAll == original_conf
