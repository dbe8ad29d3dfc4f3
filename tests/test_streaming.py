"""Tests for the streaming jobs with late data, multiple micro-batches, failures and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_table, run_sql
from tests.slow_model import ReferenceModel, load_series_by_key
from tests.warehouses import (
    to_arrow_table,
    make_edge_case_tables,
    calendar,
    day,
    make_out_of_order_batches,
    make_product_row,
    store,
    write_warehouse,
)
from tillcast.plans.daily_series_sql import DAILY_CATEGORY_UNITS
from tillcast.plans.store_segments import kmeans_clusters
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.saved_models import SavedModels
from tillcast.sources.warehouse import table_path
from tillcast.streaming.daily_totals import stream_daily_sales, stream_forecast_monitor
from tillcast.streaming.daily_totals_sql import FINAL_DAILY_SALES
from tillcast.streaming.sales_stream import Feed
from tillcast.streaming.segments import stream_online_segments, stream_store_segments
from tillcast.streaming.store_totals import stream_store_features
from tillcast.streaming.store_totals_sql import FINAL_STORE_FEATURES


@pytest.fixture
def feed(tmp_path) -> Feed:
    (tmp_path / "arrivals").mkdir()
    return Feed(str(tmp_path / "arrivals"), files_per_batch=1)


@pytest.fixture
def state(tmp_path) -> str:
    return str(tmp_path / "state")


def write_feed_file(feed: Feed, sales: pa.Table, days_old: int = 0) -> None:
    """Atomically add a file to the feed. Spark ignores the dot-prefixed file until it is renamed."""
    feed_dir = Path(feed.path)
    filename = f"{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(sales, feed_dir / f".{filename}")
    os.utime(feed_dir / f".{filename}", (time.time() - 86_400 * days_old,) * 2)
    (feed_dir / f".{filename}").rename(feed_dir / filename)


@pytest.fixture
def run_with_a_stop(spark, awkward, feed, state, stop_before_commit):
    """Return a runner that streams the edge-case sales in three batches.

    The second batch fails before commit, and the third batch's file is backdated by 30 days.
    """

    def run(job, table: str, **options):
        first_batch, second_batch, third_batch = make_out_of_order_batches(awkward, 3)
        write_feed_file(feed, first_batch)
        job(spark, awkward, state, feed, **options)
        write_feed_file(feed, second_batch)
        stop_before_commit(table)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, awkward, state, feed, **options)
        write_feed_file(feed, third_batch, days_old=30)
        job(spark, awkward, state, feed, **options)
        return job(spark, awkward, state, feed, **options)

    return run


def test_daily_sales_recover_after_failure(awkward, run_with_a_stop):
    result_df = run_with_a_stop(stream_daily_sales, "daily_sales")
    assert_same_table(result_df, run_sql(awkward, FINAL_DAILY_SALES))


@pytest.mark.parametrize("table", ["ledger", "store_features"])
def test_store_features_recover_after_failure(awkward, run_with_a_stop, table):
    result_df = run_with_a_stop(stream_store_features, table)
    assert_same_table(result_df, run_sql(awkward, FINAL_STORE_FEATURES))


def test_streaming_segments_match_batch_segments(spark, awkward, run_with_a_stop):
    result_df = run_with_a_stop(stream_store_segments, "segments")
    assert_same_table(result_df.drop("total_rows"), kmeans_clusters(spark, awkward))
    expected_counts = run_sql(awkward, FINAL_STORE_FEATURES).select(
        ["store_id", "total_rows"]
    )
    assert_same_table(result_df.select("store_id", "total_rows"), expected_counts)


def test_monitor_flags_days_outside_prediction_interval(awkward, run_with_a_stop):
    rows = run_with_a_stop(stream_forecast_monitor, "monitor").collect()
    series = load_series_by_key(
        awkward, DAILY_CATEGORY_UNITS, "category", value="units_sold"
    )
    del series[None]
    cutoff = day(299)
    expected = [
        (c, ds, y)
        for c, days in series.items()
        for ds, y in days.items()
        if ds > cutoff
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(
        row.outside != (row.yhat_lower <= row.y <= row.yhat_upper) for row in rows
    )
    assert {row.outside for row in rows} == {False, True}
    train_series = {ds: y for ds, y in series["tea"].items() if ds <= cutoff}
    ReferenceModel(train_series).assert_predicts(
        [row for row in rows if row.category == "tea"]
    )


def test_monitor_returns_null_forecast_for_new_category(spark, tmp_path):
    tables = {"dimdate": calendar(60), "dimproduct": [make_product_row(1, "New")]}
    source = write_warehouse(
        tmp_path, factsales=[(1, 1, 58, 1, 2), (1, 1, 59, 1, 3)], **tables
    )
    rows = sorted(stream_forecast_monitor(spark, source).collect())
    assert rows == [
        ("New", day(58 + i), 2 + i, None, None, None, None) for i in range(2)
    ]


@pytest.mark.parametrize(
    ("job", "final"),
    [
        (stream_daily_sales, FINAL_DAILY_SALES),
        (stream_store_features, FINAL_STORE_FEATURES),
    ],
    ids=["daily sales", "store features"],
)
def test_job_can_start_on_empty_feed(spark, awkward, feed, state, job, final):
    assert job(spark, awkward, state, feed).collect() == []
    write_feed_file(feed, make_out_of_order_batches(awkward, 1)[0])
    assert_same_table(job(spark, awkward, state, feed), run_sql(awkward, final))


@pytest.mark.parametrize(
    "job", [stream_forecast_monitor, stream_store_segments, stream_online_segments]
)
def test_job_started_on_empty_warehouse_matches_fresh_run(spark, tmp_path, state, job):
    tables = make_edge_case_tables()
    sales = to_arrow_table("factsales", tables.pop("factsales"))
    source = str(tmp_path)
    sales_feed = Feed(table_path(str(tmp_path), "factsales"))
    Path(sales_feed.path).mkdir()
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), table_path(source, name))
    assert job(spark, source, state).collect() == []
    write_feed_file(sales_feed, sales.slice(0, 0))
    empty_result = job(spark, source, state).toArrow()
    write_feed_file(sales_feed, sales)
    fresh_result = job(spark, source).toArrow()
    assert len(fresh_result)
    assert_same_table(empty_result, fresh_result.slice(0, 0))
    assert_same_table(job(spark, source, state), fresh_result)


def test_monitor_evaluates_days_long_after_cutoff(spark, tmp_path, feed, state):
    source = write_warehouse(
        tmp_path / "warehouse",
        factsales=[(1, 1, date_id, 1, 20 + date_id % 3) for date_id in range(800)],
        dimdate=calendar(1000),
        dimproduct=[make_product_row(1)],
    )
    write_feed_file(
        feed, to_arrow_table("factsales", [(1, 1, 969, 1, 21), (1, 1, 970, 1, 90)])
    )
    rows = sorted(stream_forecast_monitor(spark, source, state, feed).collect())
    assert [(row.ds, row.outside) for row in rows] == [
        (day(969), False),
        (day(970), True),
    ]


def test_online_segments_separate_stores_by_new_category(spark, tmp_path, feed, state):
    source = write_warehouse(
        tmp_path / "warehouse",
        dimdate=calendar(20),
        dimstore=[store(store_id) for store_id in range(20)],
        dimproduct=[
            make_product_row(0, None),
            make_product_row(1, "Tea"),
            make_product_row(2, "Cake"),
        ],
    )

    def ingest_and_get_labels(sales: list[tuple[int, int, int]]) -> list[int]:
        write_feed_file(
            feed,
            to_arrow_table(
                "factsales",
                [(store_id, product_id, n, n, 10) for store_id, product_id, n in sales],
            ),
        )
        segments_df = stream_online_segments(spark, source, state, feed, k=2, memory=0)
        return [row.cluster for row in sorted(segments_df.collect())]

    initial_sales = [
        (store_id, store_id // 10, n) for store_id in range(20) for n in (0, 1)
    ]
    assert ingest_and_get_labels(initial_sales) == [0] * 10 + [1] * 10

    # The tea stores start selling cake. Store 0 switches to cake, which is the only thing that
    # distinguishes it from stores 1 to 9.
    new_sales = [(store_id, 2 * (store_id >= 10), 2) for store_id in range(1, 20)] + [
        (0, 2, n) for n in range(2, 20)
    ]
    assert ingest_and_get_labels(new_sales) == [1] + [0] * 9 + [1] * 10


def test_job_with_trigger_interval_runs_until_stopped(spark, awkward, feed, state):
    first_batch, second_batch = make_out_of_order_batches(awkward, 2)
    table = KeyedTable(spark, f"{state}/daily_sales", ["ds"])

    def wait_for_commit(batch_name: str) -> None:
        deadline = time.monotonic() + 120
        while (
            not table.has(batch_name)
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    write_feed_file(feed, first_batch)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_sales, spark, awkward, state, Feed(feed.path, 1, "1 second")
        )
        try:
            wait_for_commit("batch 0")
            write_feed_file(feed, second_batch, days_old=30)
            wait_for_commit("batch 1")
            spark.streams.active[0].processAllAvailable()
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.2)
        assert_same_table(future.result(), run_sql(awkward, FINAL_DAILY_SALES))


def test_online_centroids_track_drift_with_stable_labels(
    spark, tmp_path, feed, state, stop_before_commit
):
    source = write_warehouse(
        tmp_path / "warehouse",
        dimdate=calendar(3),
        dimstore=[store(store_id) for store_id in range(4)],
        dimproduct=[make_product_row(1, "Coffee"), make_product_row(2, "Tea")],
    )

    def make_sales(
        date_id: int, store_ids: range, coffee: int, tea: int
    ) -> list[tuple]:
        return [
            (store_id, *line)
            for store_id in store_ids
            for line in [(1, date_id, date_id, coffee), (2, date_id, date_id, tea)]
        ]

    def run() -> tuple[list[int], np.ndarray]:
        rows = sorted(stream_online_segments(spark, source, state, feed, k=2).collect())
        model = SavedModels(spark, f"{state}/model").load()
        unscaled_centroids = (
            model.centroids * model.scaler.deviations + model.scaler.means
        )
        return [row.cluster for row in rows], unscaled_centroids[:, -1]

    write_feed_file(
        feed, to_arrow_table("factsales", make_sales(0, range(2), coffee=10, tea=0))
    )
    assert run()[0] == [0, 0]

    write_feed_file(
        feed, to_arrow_table("factsales", make_sales(0, range(2, 4), coffee=0, tea=10))
    )
    labels, tea_shares = run()
    assert labels == [0, 0, 1, 1]
    np.testing.assert_allclose(tea_shares, [0, 1], atol=1e-12)

    # The coffee stores' tea share becomes 0.3. Their 2 rows outweigh the previous centroid, whose
    # weight has decayed to 1.
    write_feed_file(
        feed,
        to_arrow_table("factsales", make_sales(1, range(2), coffee=4, tea=6)),
        days_old=30,
    )
    stop_before_commit("profiles")
    with pytest.raises(StreamingQueryException):
        run()
    labels, tea_shares = run()
    assert labels == [0, 0, 1, 1]
    np.testing.assert_allclose(tea_shares, [0.2, 1])
