"""Tests for aggregating sales lines into baskets, including skewed baskets."""

from tests.comparing import assert_same_table, run_sql
from tests.test_query_plans import get_physical_plan
from tillcast.plans.baskets import receipt_baskets
from tillcast.plans.baskets_sql import RECEIPT_BASKETS


def test_lines_are_shuffled_once_before_price_join(spark, small):
    _, pre_shuffle_plan = get_physical_plan(receipt_baskets(spark, small)).split(
        "Exchange hashpartitioning"
    )
    assert "Join" not in pre_shuffle_plan[: pre_shuffle_plan.index("FileScan")]


def test_skewed_baskets_are_aggregated_separately_and_match_sql(spark, awkward):
    result_df = receipt_baskets(spark, awkward, crowded_lines=4)
    assert "Union" in get_physical_plan(result_df)
    assert_same_table(result_df, run_sql(awkward, RECEIPT_BASKETS))
