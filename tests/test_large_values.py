"""Tests for jobs with very many site types or stores, and very large monetary amounts."""

import numpy as np
import pytest

from tests import brute_force
from tests.warehouses import calendar, make_product_row, store, write_warehouse
from tillcast.plans import baskets, daily_series, sale_lines, site_types, store_features
from tillcast.plans.store_segments import kmeans_clusters


def test_kmeans_handles_high_cardinality_site_types(spark, tmp_path):
    store_ids = range(10_001)
    source = write_warehouse(
        tmp_path,
        factsales=[(store_id, 1, 0, 1, 1 + store_id) for store_id in store_ids],
        dimproduct=[make_product_row(1)],
        dimstore=[
            store(store_id, location=f"site {store_id}") for store_id in store_ids
        ],
        dimdate=calendar(1),
    )
    rows = sorted(site_types.site_type_kmeans(spark, source).collect())
    assert rows == [
        (store_id, f"site {store_id}", f"site {store_id}", 0) for store_id in store_ids
    ]


def test_sampled_silhouette_approximates_exact_score(spark, tmp_path):
    units = np.random.default_rng(0).poisson([20, 30, 45] * 500)
    source = write_warehouse(
        tmp_path,
        factsales=[
            (store_id, 1, 0, 1, units_sold)
            for store_id, units_sold in enumerate(units.tolist())
        ],
        dimproduct=[make_product_row(1)],
        dimstore=[
            store(store_id, location=f"site {store_id % 3}") for store_id in range(1500)
        ],
        dimdate=calendar(1),
    )
    (row,) = site_types.approx_silhouette(
        spark, source, ["location"], error=0.15
    ).collect()
    exact_score = brute_force.silhouette(units[:, None], np.arange(1500) % 3).mean()
    assert row.n_stores == 1500 and 1e-6 < abs(row.silhouette - exact_score) < 0.05


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_line_amounts_do_not_overflow(spark, tmp_path, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    source = write_warehouse(
        tmp_path,
        factsales=[(1, 1, 0, 1, 10**7), (1, 1, 0, 1, 10**13)],
        dimproduct=[make_product_row(1, price="99999999.9999", cost="0.0001")],
        dimstore=[store(1)],
        dimdate=calendar(1),
    )
    jobs = [
        daily_series.daily_sales,
        sale_lines.line_financials,
        baskets.receipt_baskets,
    ]
    for job in jobs:
        revenue = sum(row.revenue for row in job(spark, source).collect())
        assert revenue == pytest.approx(1e21 + 1e15, rel=1e-9)
    totals = store_features.store_sales_features(spark, source).first()
    assert totals.total_profit == pytest.approx(1e21 + 1e15, rel=1e-9)
