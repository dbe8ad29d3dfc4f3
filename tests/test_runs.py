"""Tests for the end-to-end jobs, their output directories and the CLI."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tests.comparing import (
    assert_same_table,
    read_csv_rows,
    get_single_run_dir,
    run_sql,
    sql_rows,
)
from tests.warehouses import (
    calendar,
    make_out_of_order_batches,
    make_product_row,
    store,
    write_warehouse,
)
from tillcast.cli import main
from tillcast.plans import backtests, daily_series, forecasts, runs, segment_reports
from tillcast.plans.daily_series_sql import CATEGORY_LIST, HISTORY_SPAN
from tillcast.plans.incremental import StoreDailySales, StoreForecasts
from tillcast.plans.runs_sql import EXPORTED_STORE_TOTALS
from tillcast.plans.scopes_sql import PRICED_LINES, JOIN_STORE
from tillcast.plans.store_segments import (
    kmeans_clusters,
    segment_stability,
    store_segments,
)
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.saved_models import SavedModels
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.daily_totals_sql import FINAL_DAILY_SALES


def test_forecast_run_matches_standalone_stages(spark, awkward, tmp_path):
    result_df = runs.sales_forecast_run(spark, awkward, str(tmp_path))

    def get_output(name: str):
        return result_df.filter(result_df.output == name).drop("output")

    category_df = forecasts.category_forecast(spark, awkward).withColumnRenamed(
        "category", "series"
    )
    assert_same_table(get_output("category"), category_df)
    backtest_df = get_output("backtest").filter("series = 'units'").drop("series")
    assert_same_table(
        backtest_df, backtests.forecast_backtest(spark, awkward)[backtest_df.columns]
    )
    overall_df = forecasts.overall_forecast(spark, awkward)
    for metric in ("units", "revenue"):
        actual_df = (
            get_output("overall")
            .filter(f"series = '{metric}' AND y IS NULL")
            .drop("series", "y")
        )
        expected_df = overall_df.select("date", *forecasts.metric_columns(metric))
        assert_same_table(actual_df, expected_df.toDF(*actual_df.columns))

    run_dir = get_single_run_dir(tmp_path)
    components = forecasts.forecast_components(spark, awkward).orderBy("ds").collect()
    written_trend = [
        float(row["trend"]) for row in read_csv_rows(run_dir / "forecast_components")
    ]
    assert written_trend == pytest.approx([row.trend for row in components])
    (summary,) = read_csv_rows(run_dir / "run_summary")
    (span,) = sql_rows(awkward, HISTORY_SPAN)
    assert {name: summary[name] for name in span} == {
        name: str(span[name]) for name in span
    }
    assert int(summary["n_categories"]) == len(run_sql(awkward, CATEGORY_LIST))
    accuracy = backtests.forecast_accuracy(spark, awkward).first()
    assert (float(summary["mae"]), float(summary["mape"])) == pytest.approx(
        accuracy[2:]
    )


def test_forecast_run_writes_summary_for_empty_sales(spark, empty, tmp_path):
    assert runs.sales_forecast_run(spark, empty, str(tmp_path)).collect() == []
    (summary,) = read_csv_rows(get_single_run_dir(tmp_path) / "run_summary")
    assert (summary["n_days"], summary["n_test"], summary["mae"]) == ("0", "0", "")


def test_three_stores_without_categories_can_be_segmented(spark, tmp_path):
    source = write_warehouse(
        tmp_path / "warehouse",
        factsales=[
            (store_id, 1, 0, 1, units) for store_id, units in enumerate([50, 1, 2])
        ],
        dimstore=[store(store_id, name=None) for store_id in range(3)],
        dimproduct=[make_product_row(1, category=None)],
        dimdate=calendar(1),
    )
    result_df = runs.store_segmentation_run(spark, source, str(tmp_path / "runs"))
    assert dict(result_df["store_id", "cluster"].collect()) == {0: 0, 1: 1, 2: 1}
    assert (
        read_csv_rows(get_single_run_dir(tmp_path / "runs") / "cluster_category_mix")
        == []
    )
    assert segment_stability(spark, source).count() == 3


def test_segmentation_run_writes_all_reports(spark, awkward, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = runs.store_segmentation_run(spark, awkward, str(tmp_path))
    totals_df = result_df.drop("cluster")
    assert_same_table(
        totals_df, run_sql(awkward, EXPORTED_STORE_TOTALS).select(totals_df.columns)
    )
    label_columns = ["store_id", "cluster"]
    assert_same_table(
        result_df[label_columns], store_segments(spark, awkward)[label_columns]
    )

    run_dir = get_single_run_dir(tmp_path)
    features_df = spark.read.parquet(str(run_dir / "store_features")).drop(
        "cluster", "distance"
    )
    rescored_df = SavedModels(spark, str(run_dir / "model")).load().score(features_df)
    assert_same_table(rescored_df[label_columns], result_df[label_columns])

    reports = {
        file.parent.name: read_csv_rows(file.parent) for file in run_dir.glob("*/*.csv")
    }
    assert len(reports) == 10 and all(reports.values())
    assignments = [
        (int(row["cluster"]), row["storename"]) for row in reports["store_assignments"]
    ]
    named_assignments = [(cluster, name) for cluster, name in assignments if name]
    assert named_assignments == sorted(named_assignments)
    cluster_sizes = Counter(row["cluster"] for row in reports["store_assignments"])
    summary_sizes = [
        (row["cluster"], int(row["n_stores"])) for row in reports["cluster_summary"]
    ]
    assert summary_sizes == list(cluster_sizes.items())
    assert [row["k"] for row in reports["k_sweep"] if row["is_best"] == "true"] == [
        str(len(cluster_sizes))
    ]


def test_rerun_does_not_overwrite_previous_output(spark, small, tmp_path):
    runs.csv_export(spark, small, str(tmp_path))
    first_run_files = {
        file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }
    runs.csv_export(spark, small, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 2
    assert first_run_files == {file: file.read_bytes() for file in first_run_files}


@pytest.mark.parametrize(
    "job",
    [
        daily_series.category_list,
        daily_series.daily_category_units,
        daily_series.daily_sales,
        daily_series.daily_units,
    ],
)
def test_output_is_sorted_by_first_column(spark, awkward, job, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sort_keys = [row[0] for row in job(spark, awkward).collect()]
    assert sort_keys == sorted(sort_keys)


def test_forecast_command(spark, small, tmp_path):
    main(["forecast", small, str(tmp_path), "--horizon", "7", "--holdout", "5"])
    run_dir = get_single_run_dir(tmp_path)
    assert len(read_csv_rows(run_dir / "forecast_evaluation")) == 5
    assert (
        len(read_csv_rows(run_dir / "forecast_results"))
        == sql_rows(small, HISTORY_SPAN)[0]["n_days"] + 7
    )


def test_segment_command_saves_model_for_streaming(spark, medium, tmp_path):
    main(
        [
            "segment",
            medium,
            str(tmp_path / "runs"),
            "--max-k",
            "2",
            "--scored-stores",
            "40",
        ]
    )
    run_dir = get_single_run_dir(tmp_path / "runs")
    state_dir = str(tmp_path / "state")
    assert [row["k"] for row in read_csv_rows(run_dir / "k_sweep")] == ["2"]
    main(
        [
            "stream",
            medium,
            state_dir,
            "store-segments",
            "--model",
            str(run_dir / "model"),
        ]
    )
    streamed_df = KeyedTable(spark, f"{state_dir}/segments", ["store_id"]).read()
    assert_same_table(
        streamed_df,
        spark.read.parquet(str(run_dir / "store_features"))[streamed_df.columns],
    )


def test_reports_use_saved_model_without_reclustering(
    spark, awkward, tmp_path, monkeypatch
):
    report_table = runs.saved_segmentation_report(
        spark, awkward, str(tmp_path / "first"), k=3
    ).toArrow()
    labels = (
        kmeans_clusters(spark, awkward, k=3).select("store_id", "cluster").toArrow()
    )
    model_path = str(get_single_run_dir(tmp_path / "first") / "model")
    for function_path in ("kmeans._place_starts", "cluster_quality._distance_sums"):
        monkeypatch.delattr(f"tillcast.operators.{function_path}")

    def build_report(name: str):
        return getattr(segment_reports, name)(spark, awkward, model_path=model_path)

    assert_same_table(
        build_report("store_assignments").select("store_id", "cluster"), labels
    )
    expected = {}
    item_columns = {
        "profile": "feature",
        "category_mix": "category",
        "box_stats": "metric",
    }
    for name, item_column in item_columns.items():
        for row in map(Row.asDict, build_report(f"cluster_{name}").collect()):
            cluster, item, n_stores = (
                row.pop(key) for key in ("cluster", item_column, "n_stores")
            )
            expected |= {
                (name, cluster, item, key, n_stores): value
                for key, value in row.items()
            }
    for row in map(Row.asDict, build_report("cluster_summary").collect()):
        cluster, n_stores = row.pop("cluster"), row.pop("n_stores")
        expected |= {
            ("summary", cluster, key, "mean_value", n_stores): row[key] for key in row
        }
    actual = {
        tuple(row.values())[:-1]: row["value"] for row in report_table.to_pylist()
    }
    assert actual == pytest.approx(expected) and len(actual) == len(report_table)

    main(["report", awkward, str(tmp_path / "second"), "--model", model_path])
    first_dir, second_dir = (
        get_single_run_dir(tmp_path / name) for name in ("first", "second")
    )
    assert read_csv_rows(first_dir / "store_assignments") == read_csv_rows(
        second_dir / "store_assignments"
    )


def test_export_command(spark, small, tmp_path, capsys):
    main(["export", small, str(tmp_path), "daily_series.history_span"])
    exported_df = spark.read.parquet(str(get_single_run_dir(tmp_path) / "history_span"))
    assert_same_table(exported_df, run_sql(small, HISTORY_SPAN))
    for invalid_name in (
        "history_span",
        "daily_series.span_of",
        "daily_series.METRICS",
    ):
        with pytest.raises(SystemExit):
            main(["export", small, str(tmp_path), invalid_name])
        assert f"{invalid_name} is not a job" in capsys.readouterr().err


def test_audit_command_quarantines_invalid_rows(spark, awkward, tmp_path, capsys):
    main(["audit", awkward, str(tmp_path)])
    assert "n_unmatched_ids" in capsys.readouterr().out
    quarantine_df = spark.read.parquet(
        str(get_single_run_dir(tmp_path) / "quarantine_factinventory")
    )
    actual_df = quarantine_df.selectExpr(
        *quarantine_df.columns[:-1], "array_join(failing_columns, ' ') bad"
    )
    expected_sql = """
        SELECT f.*, concat_ws(' ', if(s.id IS NULL, 'idstore', NULL),
                                   if(p.id IS NULL, 'idproduct', NULL)) AS bad
        FROM factinventory f
        LEFT JOIN dimstore s ON s.id = idstore LEFT JOIN dimproduct p ON p.id = idproduct
        WHERE bad != ''"""
    assert_same_table(actual_df, run_sql(awkward, expected_sql))


def test_load_commands_skip_and_log_duplicate_load_names(
    spark, small, tmp_path, caplog
):
    load_path = str(tmp_path / "load.parquet")
    pq.write_table(make_out_of_order_batches(small, 1)[0], load_path)
    for command in ["merge", "refresh"]:
        with pytest.raises(SystemExit):
            main([command, small, str(tmp_path / command), load_path])
        for path_variant in (load_path, f"{tmp_path}/./load.parquet"):
            caplog.clear()
            main(
                [
                    command,
                    small,
                    str(tmp_path / command),
                    path_variant,
                    "--name",
                    "monday",
                ]
            )
            assert ("has taken 'monday' already" in caplog.text) == (
                path_variant != load_path
            )
    warehouse = Warehouse(spark, small)
    line_count_df = (
        StoreDailySales(warehouse, str(tmp_path / "merge"))
        .read()
        .selectExpr("sum(n_lines) n")
    )
    assert_same_table(
        line_count_df,
        run_sql(small, f"SELECT count(*) n FROM {PRICED_LINES} {JOIN_STORE}"),
    )
    forecast_df = StoreForecasts(warehouse, str(tmp_path / "refresh")).daily_forecasts()
    assert_same_table(
        forecast_df,
        forecasts.store_forecast(spark, small).filter("y IS NULL").drop("y"),
    )


def test_stream_command(spark, small, tmp_path):
    main(["stream", small, str(tmp_path), "daily-sales"])
    table = KeyedTable(spark, str(tmp_path / "daily_sales"), ["ds"])
    assert_same_table(table.read(), run_sql(small, FINAL_DAILY_SALES))
