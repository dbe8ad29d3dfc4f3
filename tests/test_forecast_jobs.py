"""Tests for forecast and backtest jobs against SQL-derived series and an independent reference model."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.comparing import (
    assert_same_table,
    read_csv_rows,
    get_single_run_dir,
    sql_rows,
)
from tests.slow_model import (
    ReferenceModel,
    days_after,
    load_series_by_key,
    get_model_coefficients,
)
from tests.warehouses import calendar, day, make_product_row, store, write_warehouse
from tillcast.plans import backtests, demand, forecasts
from tillcast.plans.backtests_sql import WEEKDAY_BASELINE_BACKTEST
from tillcast.plans.daily_series_sql import (
    DAILY_CATEGORY_UNITS,
    DAILY_SALES,
    DAILY_STORE_UNITS,
    DAILY_UNITS,
    METRIC_SERIES,
)
from tillcast.plans.scopes_sql import CATEGORISED_LINES, DATED_LINES, JOIN_STORE
from tillcast.plans.store_segments import store_segments

# Shorter series barely constrain the model, so solvers may find very different fits with equal loss.
LONG_SERIES_MIN_DAYS = 100


def group_rows_by_key(rows, key: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["ds"]):
        groups[row[key]].append(row)
    return groups


def sample_long_series_keys(
    series: dict, target_count: int = 8, min_days: int = LONG_SERIES_MIN_DAYS
) -> list:
    """Sample the keys of series with at least ``min_days`` days, ordered by increasing length."""
    keys = sorted(
        (k for k in series if len(series[k]) >= min_days), key=lambda k: len(series[k])
    )
    assert keys
    return keys[:: max(len(keys) // target_count, 1)]


def category_series(source: str) -> dict:
    series = load_series_by_key(
        source, DAILY_CATEGORY_UNITS, "category", value="units_sold"
    )
    return {category: days for category, days in series.items() if category is not None}


def load_unit_sales_series(source: str, lines_sql: str, *keys: str) -> dict:
    columns = ", ".join([*keys, "fulldate AS ds", "sum(unitssold)::BIGINT AS y"])
    return load_series_by_key(
        source, f"SELECT {columns} FROM {lines_sql} GROUP BY ALL", *keys
    )


def assert_forecasts_match_reference(rows, key: str, series: dict) -> None:
    results = group_rows_by_key(rows, key)
    assert set(results) == {name for name, days in series.items() if len(days) >= 2}
    for name, group in results.items():
        future = dict.fromkeys(days_after(max(series[name])))
        assert [(row.ds, row.y) for row in group] == list(
            (series[name] | future).items()
        )
        assert all(
            -np.inf < row.yhat_lower < row.yhat < row.yhat_upper < np.inf
            for row in group
        )
    for name in sample_long_series_keys(series):
        ReferenceModel(series[name]).assert_predicts(results[name])


def assert_accuracy_metrics(row, model: ReferenceModel, actuals: dict) -> None:
    y = np.array(list(actuals.values()))
    errors = np.abs(y - model.predict(actuals))
    assert row.mae == pytest.approx(errors.mean(), abs=1e-3 * model.scale)
    assert row.mape == pytest.approx(
        np.mean(100 * errors[y != 0] / y[y != 0]), rel=0.01
    )


def test_stored_models_converge_to_reference_optimum(spark, source, tmp_path):
    series = category_series(source)
    models = forecasts.forecast_fit(spark, source, str(tmp_path)).collect()
    assert {row.category for row in models} == set(series)
    for row in models:
        days = series[row.category]
        assert (row.n_obs, row.first_ds, row.last_ds) == (
            len(days),
            min(days),
            max(days),
        )
        assert row.status == ("fitted" if len(days) > 1 else "skipped")
        if len(days) >= LONG_SERIES_MIN_DAYS:
            reference = ReferenceModel(days)
            assert (row.changepoints, row.y_scale) == (
                reference.changepoints,
                reference.scale,
            )
            optimum = reference.objective(reference.weights, reference.sigma)
            assert (
                optimum - 0.01
                <= reference.objective(get_model_coefficients(row), row.sigma)
                <= optimum + 1e-6
            )
    assert (get_single_run_dir(tmp_path) / "category_models").is_dir()


def test_category_forecast(spark, source, tmp_path, caplog):
    series = category_series(source)
    rows = forecasts.category_forecast(
        spark, source, output_root=str(tmp_path)
    ).collect()
    assert_forecasts_match_reference(rows, "category", series)
    skipped = spark.read.parquet(
        str(get_single_run_dir(tmp_path) / "skipped_series")
    ).collect()
    assert [row.category for row in skipped] == [
        c for c, days in series.items() if len(days) == 1
    ]
    assert "1 series too short" in caplog.text


def test_reloaded_models_predict_without_the_warehouse(spark, awkward, tmp_path):
    forecasts.forecast_fit(spark, awkward, str(tmp_path))
    model_path = str(get_single_run_dir(tmp_path) / "category_models")
    predicted = forecasts.forecast_predict(spark, "nowhere", model_path=model_path)
    expected = forecasts.category_forecast(spark, awkward).where("y IS NULL")
    assert_same_table(
        predicted.drop("days_ahead"), expected.select("category", "ds", "yhat")
    )
    for rows in group_rows_by_key(predicted.collect(), "category").values():
        assert [row.days_ahead for row in rows] == list(range(1, 91))


def test_forecast_intervals(spark, source):
    series = category_series(source)
    results = group_rows_by_key(
        forecasts.forecast_intervals(spark, source).collect(), "category"
    )
    for category in sample_long_series_keys(series):
        reference = ReferenceModel(series[category])
        for width, z in {80: 1.2816, 95: 1.96}.items():
            rows = [row for row in results[category] if row.width_pct == width]
            assert len(rows) == len(series[category]) + 90
            half_width = reference.half_width([row.ds for row in rows], z)
            np.testing.assert_allclose(
                [r.yhat_upper - r.yhat for r in rows], half_width, rtol=0.01
            )
            np.testing.assert_allclose(
                [r.yhat - r.yhat_lower for r in rows], half_width, rtol=0.01
            )


def test_overall_forecast(spark, source, tmp_path):
    rows = sorted(
        forecasts.overall_forecast(spark, source, output_root=str(tmp_path)).collect()
    )
    days = sorted(row["ds"] for row in sql_rows(source, DAILY_SALES))
    days += days_after(days[-1])
    assert [row.date for row in rows] == days
    for metric, series in load_series_by_key(source, METRIC_SERIES, "metric").items():
        reference = ReferenceModel(series)
        reference.assert_predicts(rows, f"{metric}_forecast", "date")
        widths = [row[f"{metric}_upper"] - row[f"{metric}_lower"] for row in rows]
        np.testing.assert_allclose(widths, 2 * reference.half_width(days), rtol=0.01)
    csv_rows = read_csv_rows(get_single_run_dir(tmp_path) / "forecast_results")
    assert [row["date"] for row in csv_rows] == [str(date) for date in days]


def test_metric_without_model_has_null_columns(spark, tmp_path):
    lines = [(1, 1, offset, 1, 2) for offset in range(5)]
    tables = {
        "factsales": lines,
        "dimdate": calendar(5),
        "dimproduct": [make_product_row(1, price=None)],
    }
    rows = forecasts.overall_forecast(
        spark, write_warehouse(tmp_path, **tables), 3
    ).collect()
    assert [row.date for row in rows] == [day(offset) for offset in range(8)]
    assert all(row.units_forecast and row[4:] == (None, None, None) for row in rows)


def test_components_sum_to_units_forecast(spark, source):
    rows = sorted(forecasts.forecast_components(spark, source).collect())
    series = load_series_by_key(source, METRIC_SERIES, "metric")["units"]
    assert [row.ds for row in rows] == [*series, *days_after(max(series))]
    reference = ReferenceModel(series)
    terms = (
        reference.scale * reference.design([row.ds for row in rows]) * reference.weights
    )
    components = np.split(
        terms, [reference.changes.stop, reference.changes.stop + 6], axis=1
    )
    for name, component in zip(["trend", "weekly", "yearly"], components, strict=True):
        np.testing.assert_allclose(
            [r[name] for r in rows], component.sum(axis=1), atol=reference.scale / 1e3
        )
    assert all(
        row.yhat == pytest.approx(row.trend + row.weekly + row.yearly) for row in rows
    )
    assert sum(row.weekly for row in rows[-7:]) == pytest.approx(0, abs=1e-9)


def test_store_forecast(spark, source):
    rows = forecasts.store_forecast(spark, source).collect()
    assert_forecasts_match_reference(
        rows, "store_id", load_series_by_key(source, DAILY_STORE_UNITS, "store_id")
    )


def test_segment_forecast(spark, awkward):
    clusters = {
        row.store_id: row.cluster for row in store_segments(spark, awkward).collect()
    }
    series = defaultdict(lambda: defaultdict(int))
    for row in sql_rows(
        awkward, f"FROM ({DAILY_STORE_UNITS}) WHERE y IS NOT NULL ORDER BY ds"
    ):
        if row["store_id"] in clusters:
            series[clusters[row["store_id"]]][row["ds"]] += row["y"]
    assert_forecasts_match_reference(
        forecasts.segment_forecast(spark, awkward).collect(), "cluster", series
    )


def test_reconciled_country_forecasts_sum_to_chain_total(spark, source):
    lines_sql = f"{DATED_LINES} {JOIN_STORE}"
    country_series = load_unit_sales_series(source, lines_sql, "country")
    chain_series = load_unit_sales_series(source, lines_sql)[()]
    rows = forecasts.forecast_reconciliation(spark, source).collect()
    results = group_rows_by_key(rows, "country")
    assert set(results) == {
        country for country, days in country_series.items() if len(days) > 1
    }
    assert all(
        [row.ds for row in group] == days_after(max(chain_series))
        for group in results.values()
    )
    ReferenceModel(chain_series).assert_predicts(rows, "total_yhat")
    for country in sample_long_series_keys(country_series):
        ReferenceModel(country_series[country]).assert_predicts(results[country])
    for group in group_rows_by_key(rows, "ds").values():
        weights = np.maximum([row.yhat for row in group], 0)
        weights += not weights.any()
        expected = group[0].total_yhat * weights / weights.sum()
        np.testing.assert_allclose([row.reconciled for row in group], expected)


def test_anomalies_are_days_with_residuals_beyond_three_sigma(spark, source):
    series = load_series_by_key(source, DAILY_STORE_UNITS, "store_id")
    results = group_rows_by_key(
        forecasts.store_sales_anomalies(spark, source).collect(), "store_id"
    )
    assert results and all(
        len(series[store_id]) >= LONG_SERIES_MIN_DAYS for store_id in results
    )
    for store_id in sample_long_series_keys(series):
        reference = ReferenceModel(series[store_id])
        z_scores = dict(
            zip(
                reference.days,
                (reference.y - reference.predict(reference.days) / reference.scale)
                / reference.sigma,
            )
        )
        anomalies = {row.ds: row.score for row in results[store_id]}
        assert {date for date, score in z_scores.items() if abs(score) > 3.01} <= set(
            anomalies
        )
        assert all(
            3 < abs(s) and abs(s - z_scores[date]) < 0.01
            for date, s in anomalies.items()
        )


def test_backtest_predictions_and_accuracy_metrics(spark, source, tmp_path):
    daily = sql_rows(source, f"{DAILY_UNITS} ORDER BY ds")
    train = {row["ds"]: row["y"] for row in daily[:-30] if row["y"] is not None}
    rows = backtests.forecast_backtest(
        spark, source, output_root=str(tmp_path)
    ).collect()
    assert [{"ds": row.ds, "y": row.y} for row in rows] == daily[-30:]
    csv_rows = read_csv_rows(get_single_run_dir(tmp_path) / "forecast_evaluation")
    assert [row["ds"] for row in csv_rows] == [str(row.ds) for row in rows]

    reference = ReferenceModel(train)
    horizon_end = max(train) + timedelta(30)
    reference.assert_predicts([row for row in rows if row.ds <= horizon_end])
    assert all(set(row[2:]) == {None} for row in rows if row.ds > horizon_end)
    actuals = {
        row.ds: row.y for row in rows if row.ds <= horizon_end and row.y is not None
    }
    (metrics,) = backtests.forecast_accuracy(spark, source).collect()
    assert (metrics.n_test, metrics.n_scored) == (30, len(actuals))
    assert_accuracy_metrics(metrics, reference, actuals)


def test_store_backtest_accuracy(spark, source):
    daily = group_rows_by_key(sql_rows(source, DAILY_STORE_UNITS), "store_id")
    results = {
        row[0]: row
        for row in backtests.store_backtest_accuracy(spark, source).collect()
    }
    assert set(results) == set(daily)
    sampled_keys = sample_long_series_keys(daily, min_days=LONG_SERIES_MIN_DAYS + 40)
    for store_id, days in daily.items():
        train = {row["ds"]: row["y"] for row in days[:-30] if row["y"] is not None}
        horizon_dates = days_after(max(train), 30) if len(train) > 1 else []
        actuals = {
            r["ds"]: r["y"]
            for r in days[-30:]
            if r["y"] is not None and r["ds"] in horizon_dates
        }
        row = results[store_id]
        assert row[1:4] == (len(train), len(days[-30:]), len(actuals))
        if not actuals:
            assert row.bias is row.mae is row.mape is None
        elif store_id in sampled_keys:
            assert_accuracy_metrics(row, ReferenceModel(train), actuals)


def test_skill_compares_model_and_baseline_on_the_same_days(spark, source):
    series = load_series_by_key(source, DAILY_STORE_UNITS, "store_id")
    holdout = group_rows_by_key(sql_rows(source, WEEKDAY_BASELINE_BACKTEST), "store_id")
    results = {
        row.store_id: row
        for row in backtests.store_forecast_skill(spark, source).collect()
    }
    assert set(results) == set(holdout)
    for store_id in sample_long_series_keys(series, min_days=LONG_SERIES_MIN_DAYS + 30):
        holdout_start = holdout[store_id][0]["ds"]
        reference = ReferenceModel(
            {ds: y for ds, y in series[store_id].items() if ds < holdout_start}
        )
        horizon_dates = days_after(reference.days[-1], 30)
        scored_rows = [
            row
            for row in holdout[store_id]
            if row["ds"] in horizon_dates and row["error"] is not None
        ]
        model_mae = np.mean(
            [abs(row["y"] - reference.predict([row["ds"]])) for row in scored_rows]
        )
        baseline_mae = np.mean([row["abs_error"] for row in scored_rows])
        expected = (
            len(scored_rows),
            model_mae,
            baseline_mae,
            1 - model_mae / baseline_mae,
        )
        assert results[store_id][1:] == pytest.approx(expected, abs=0.01)


def test_forecast_vs_actual(spark, source):
    series = category_series(source)
    results = group_rows_by_key(
        backtests.forecast_vs_actual(spark, source).collect(), "category"
    )
    for category, days in series.items():
        assert [(row.ds, row.y) for row in results[category]] == list(days.items())[
            -30:
        ]
    for category in sample_long_series_keys(series, 3, LONG_SERIES_MIN_DAYS + 30):
        reference = ReferenceModel(dict(list(series[category].items())[:-30]))
        reference.assert_predicts(
            [r for r in results[category] if r.ds in days_after(reference.days[-1], 30)]
        )


def test_rolling_origin_backtest(spark, source):
    series = category_series(source)
    latest_date = max(map(max, series.values()))
    sampled_keys = sample_long_series_keys(series, 2)
    rows = backtests.rolling_origin_backtest(spark, source).collect()
    assert sorted(row[:2] for row in rows) == [
        (c, f) for c in sorted(series) for f in range(1, 7)
    ]
    for row in rows:
        assert row.cutoff == latest_date - timedelta(30 * row.fold)
        days = series[row.category]
        train = {date: y for date, y in days.items() if date <= row.cutoff}
        test = {date: days[date] for date in days_after(row.cutoff, 30) if date in days}
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert (row.mae is None) == (len(train) < 2 or not test)
        if row.category in sampled_keys and len(train) >= LONG_SERIES_MIN_DAYS and test:
            assert_accuracy_metrics(row, ReferenceModel(train), test)


def test_seasonality_selection(spark, source):
    series = load_series_by_key(source, DAILY_STORE_UNITS, "store_id")
    results = backtests.seasonality_selection(spark, source).toPandas()
    assert set(results.store_id) == {
        store_id for store_id, days in series.items() if len(days) >= 32
    }
    sampled_keys = sample_long_series_keys(series, 2, LONG_SERIES_MIN_DAYS + 30)
    for store_id, rows in results.groupby("store_id"):
        assert (
            rows.sort_values(["mae", "yearly", "weekly"]).chosen.tolist()
            == [True] + [False] * 3
        )
        days = list(series[store_id].items())
        train, test = dict(days[:-30]), dict(days[-30:])
        assert set(rows.n_train) == {len(train)}
        for row in rows.itertuples() if store_id in sampled_keys else ():
            reference = ReferenceModel(train, row.weekly, row.yearly)
            errors = np.abs(list(test.values()) - reference.predict(test))
            assert row.mae == pytest.approx(errors.mean(), abs=1e-3 * reference.scale)


def test_store_product_forecast(spark, source):
    series = load_unit_sales_series(
        source, f"{CATEGORISED_LINES} {JOIN_STORE}", "idstore", "idproduct"
    )
    results = {
        row[:2]: row for row in demand.store_product_forecast(spark, source).collect()
    }
    assert set(results) == set(series)
    for key, days in series.items():
        status = "fitted" if len(days) > 1 else "skipped"
        assert results[key][2:6] == (status, len(days), max(days), sum(days.values()))
        total = results[key].units_next_90
        assert np.isfinite(total) if len(days) > 1 else total is None
    for key in sample_long_series_keys(series, 20):
        reference = ReferenceModel(series[key])
        expected = reference.predict(days_after(reference.days[-1])).sum()
        assert results[key].units_next_90 == pytest.approx(
            expected, abs=0.09 * reference.scale
        )


def test_stock_shortfall(spark, source):
    series = load_unit_sales_series(source, CATEGORISED_LINES, "idproduct")
    inventory_rows = sql_rows(
        source, "SELECT idproduct, sum(stockonhand) n FROM factinventory GROUP BY 1"
    )
    stock = {row["idproduct"]: row["n"] for row in inventory_rows}
    results = {
        row[0]: row for row in demand.forecast_stock_shortfall(spark, source).collect()
    }
    assert set(results) == {key for key, days in series.items() if len(days) > 1}
    for key, row in results.items():
        assert row[1:4] == (len(series[key]), max(series[key]), stock.get(key) or 0)
        assert row.shortfall == max(row.demand - row.stock, 0)
    for key in sample_long_series_keys(series):
        reference = ReferenceModel(series[key])
        expected = np.maximum(
            reference.predict(days_after(reference.days[-1])), 0
        ).sum()
        assert results[key].demand == pytest.approx(
            expected, abs=0.09 * reference.scale
        )


@pytest.mark.parametrize(
    "job",
    [
        backtests.forecast_backtest,
        backtests.rolling_origin_backtest,
        backtests.seasonality_selection,
        backtests.store_backtest_accuracy,
        demand.forecast_stock_shortfall,
        demand.store_product_forecast,
        forecasts.category_forecast,
        forecasts.forecast_components,
        forecasts.forecast_intervals,
        forecasts.forecast_predict,
        forecasts.forecast_reconciliation,
        forecasts.overall_forecast,
        forecasts.store_sales_anomalies,
    ],
)
def test_jobs_return_no_rows_for_empty_sales(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_accuracy_returns_one_row_with_null_metrics_for_empty_sales(spark, empty):
    assert backtests.forecast_accuracy(spark, empty).collect() == [(0, 0, None, None)]


def test_prediction_interval_calibration(spark, awkward, empty):
    series = load_series_by_key(awkward, DAILY_STORE_UNITS, "store_id")
    cutoff = max(map(max, series.values())) - timedelta(90)
    scores = defaultdict(list)
    for days in series.values():
        history = {ds: y for ds, y in days.items() if ds <= cutoff}
        if len(history) >= LONG_SERIES_MIN_DAYS:
            reference = ReferenceModel(history)
            for ds in days.keys() - history:
                error = abs(days[ds] - reference.predict([ds])[0])
                period = -((cutoff - ds).days // 30)
                for width, z in {80: 1.2816, 95: 1.96}.items():
                    scores[width, 30 * period].append(
                        error / reference.half_width([ds], z)[0]
                    )
    rows = backtests.forecast_band_calibration(spark, awkward).collect()
    assert len(rows) == len(scores) == 6
    for width, horizon, n_scored, coverage, factor in rows:
        expected = np.sort(scores[width, horizon])
        assert n_scored == len(expected)
        assert coverage == pytest.approx(np.mean(expected <= 1), abs=2 / n_scored)
        assert factor == pytest.approx(
            expected[-(-n_scored * width // 100) - 1], rel=0.01
        )
    unscored = backtests.forecast_band_calibration(spark, empty).collect()
    assert sorted(unscored) == [(*key, 0, None, None) for key in sorted(scores)]


def test_intermittent_demand_forecast_outperforms_baselines_for_slow_movers(
    spark, tmp_path
):
    rng = np.random.default_rng(11)
    units_sold = rng.poisson(rng.uniform(0.01, 0.1, (6, 10, 1)), (6, 10, 490))
    lines = [
        (*index, 1, int(units_sold[*index]))
        for index in np.argwhere(units_sold[..., :400]).tolist()
    ]
    source = write_warehouse(
        tmp_path,
        factsales=[*lines, (0, 10, 5, 1, 1), (1, 10, 399, 1, 3), (1, 11, 399, 1, 3)],
        dimstore=[store(key) for key in range(6)],
        dimproduct=[make_product_row(key) for key in range(12)],
        dimdate=calendar(400),
    )

    def collect_forecast_totals(job) -> dict:
        return {row[:2]: row.units_next_90 or 0 for row in job(spark, source).collect()}

    def compute_holdout_mae(forecast: dict) -> float:
        actual = np.ndenumerate(units_sold[..., 400:].sum(axis=2))
        return np.mean([abs(forecast.get(pair, 0) - units) for pair, units in actual])

    intermittent = collect_forecast_totals(demand.intermittent_demand_forecast)
    seasonal = collect_forecast_totals(demand.store_product_forecast)
    assert compute_holdout_mae(intermittent) < min(
        compute_holdout_mae(seasonal) / 10, 0.6 * compute_holdout_mae({})
    )
    assert intermittent[1, 10] < 3 and intermittent[1, 11] < 11
