"""Tests for forecasting a large number of short series."""

from tests.comparing import assert_same_table
from tests.test_query_plans import get_physical_plan
from tillcast.plans.demand import store_product_forecast


def test_store_product_forecast_uses_single_shuffle(spark, small):
    assert (
        get_physical_plan(store_product_forecast(spark, small)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_preaggregating_skewed_series_preserves_result(spark, awkward):
    actual_df = store_product_forecast(spark, awkward, crowded_lines=40)
    assert "Union" in get_physical_plan(actual_df)
    assert_same_table(actual_df, store_product_forecast(spark, awkward))
