"""Tests for product affinity across basket sizes."""

import random

import pytest

from tests.comparing import assert_same_table, run_sql
from tests.warehouses import make_product_row, store, write_warehouse
from tillcast.operators.execution import materialize
from tillcast.plans import affinity
from tillcast.plans.affinity_sql import PRODUCT_AFFINITY


def write_basket_warehouse(directory, basket_sizes: list[int], n_products: int) -> str:
    rng = random.Random(3)
    lines = [
        (receipt % 2, product_id, 0, receipt // 2, 1)
        for receipt, size in enumerate(basket_sizes)
        for product_id in rng.choices(range(n_products + 1), k=size)
    ]
    products = [make_product_row(key) for key in range(n_products)]
    stores = [store(0), store(1)]
    return write_warehouse(
        directory, factsales=lines, dimproduct=products, dimstore=stores
    )


@pytest.mark.parametrize("block_products", [40, 256])
def test_affinity_matches_sql_for_small_large_and_skewed_baskets(
    spark, tmp_path, block_products
):
    source = write_basket_warehouse(
        tmp_path, [1, 2, 5] * 50 + [45, 50, 80, 80, 90, 100, 500, 600], 90
    )
    result_df = affinity.product_affinity(
        spark, source, 5, block_products, crowded_lines=300
    )
    assert_same_table(result_df, run_sql(source, PRODUCT_AFFINITY))


def test_small_baskets_checkpoint_only_aggregated_counts(spark, tmp_path, monkeypatch):
    source = write_basket_warehouse(tmp_path, [3] * 1000, 10)
    checkpoints = []

    def materialize_spy(df):
        checkpoints.append(materialize(df))
        return checkpoints[-1]

    monkeypatch.setattr(affinity, "materialize", materialize_spy)
    assert_same_table(
        affinity.product_affinity(spark, source), run_sql(source, PRODUCT_AFFINITY)
    )
    assert max(df.count() for df in checkpoints) == 10 * 9 / 2
