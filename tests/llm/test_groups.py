import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import sorted_rows
from tillcast.llm.components import find_connected_components
from tillcast.llm.groups import (
    salted_left_join,
    with_group_aggregates,
    with_shuffled_offset,
)


@pytest.fixture
def skewed(spark):
    return spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS key", "id % 7 AS size"
    )


def test_group_aggregates_and_salted_join_match_plain_joins(skewed):
    totals = skewed.groupBy("key").agg(F.sum("size").alias("total"))
    columns = ["id", "total"]
    actual = with_group_aggregates(skewed, "key", ["id"], total=(F.sum, "size"))
    expected = skewed.join(totals, "key")
    assert sorted(actual.select(columns).collect()) == sorted(
        expected.select(columns).collect()
    )

    actual = salted_left_join(skewed, totals.filter("key < 9"), "key", ["id"])
    expected = skewed.join(totals.filter("key < 9"), "key", "left")
    assert sorted(actual.select(columns).collect()) == sorted(
        expected.select(columns).collect()
    )


def test_shuffled_offsets_are_contiguous_and_independent_of_partitioning(
    skewed, configure
):
    rows = with_shuffled_offset(skewed, "key", ["id"], col("size"), "start").collect()
    end_offsets = {}
    for row in sorted(rows, key=lambda row: (row.start, row.size)):
        assert row.start == end_offsets.get(row.key, 0)
        end_offsets[row.key] = row.start + row.size
    configure({"spark.sql.shuffle.partitions": "7"})
    rerun = with_shuffled_offset(
        skewed.repartition(5), "key", ["id"], col("size"), "start"
    )
    assert sorted_rows(rerun.collect()) == sorted_rows(rows)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(500, leaf) for leaf in range(100, 200)]
    actual = find_connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
    assert sorted(actual.collect()) == expected
