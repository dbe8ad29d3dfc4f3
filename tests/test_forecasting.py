"""Tests for the forecasting operators using synthetic time series."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.slow_model import ReferenceModel, get_model_coefficients
from tests.warehouses import day
from tillcast.functions.additive_model import half_width, forecast_horizon_total
from tillcast.functions.posterior_mode import MIN_SIGMA, posterior_mode
from tillcast.operators.backtesting import (
    compute_accuracy_metrics,
    backtest,
    with_errors,
)
from tillcast.operators.forecasting import MODEL_COLUMNS, fit_models, forecast, predict
from tillcast.operators.series import days_after, split_holdout, pack_series
from tillcast.plans.forecasts import forecast_all_series
from tillcast.sources.run_folder import RunFolder

N_DAYS = 1095
STEPS = np.arange(N_DAYS + 90)
TREND = 200 + 0.1 * STEPS - 0.25 * np.maximum(STEPS - 525, 0)
WEEKLY = 20 * np.sin(2 * np.pi * STEPS / 7)
YEARLY = 30 * np.cos(2 * np.pi * STEPS / 365.25)
NOISE = np.random.default_rng(1).normal(0, 4, len(STEPS))
SYNTHETIC_SERIES = dict(enumerate((TREND + WEEKLY + YEARLY + NOISE)[:N_DAYS]))


def make_packed_series(spark, **series: dict[int, float | None]):
    rows = [
        {"key": key, "ds": day(offset), "y": None if y is None else float(y)}
        for key, values in series.items()
        for offset, y in values.items()
    ]
    return pack_series(spark.createDataFrame(pa.Table.from_pylist(rows[::-1])), ["key"])


def test_recovers_trend_and_seasonal_components(spark):
    forecast_pdf = (
        forecast(fit_models(make_packed_series(spark, planted=SYNTHETIC_SERIES)))
        .orderBy("ds")
        .toPandas()
    )
    assert np.abs(forecast_pdf.trend - TREND).max() < 3
    assert np.abs(forecast_pdf.weekly_wave - WEEKLY).max() < 1
    assert np.abs(forecast_pdf.yearly_wave - YEARLY).max() < 2
    coverage = (
        forecast_pdf.dropna(subset="y").eval("yhat_lower <= y <= yhat_upper").mean()
    )
    assert coverage == pytest.approx(0.8, abs=0.04)


def test_fit_reaches_optimum_on_edge_case_series(spark):
    rng = np.random.default_rng(2)
    series_by_key = {
        "step": {i: 1 + (i > 70) for i in range(140)},
        "spike": {i: 1 + 500 * (i == 30) for i in range(100)},
        "exact_kink": {i: abs(i - 200) for i in range(800)},
        "zigzag": {i: abs(i % 190 - 95) + rng.normal() for i in range(0, 1500, 10)},
        "returns": {i: -rng.poisson(3) for i in range(150)},
        "far_apart": {i + 1200 * (i > 95): rng.poisson(5) for i in range(100)},
        "constant": dict.fromkeys(range(120), 7),
    }
    for row in fit_models(make_packed_series(spark, **series_by_key)).collect():
        reference = ReferenceModel(
            {day(offset): y for offset, y in series_by_key[row.key].items()}
        )
        assert row.changepoints == reference.changepoints
        optimum = reference.objective(reference.weights, reference.sigma)
        assert (
            reference.objective(get_model_coefficients(row), row.sigma)
            <= optimum + 1e-4
        ), row.key


def test_fit_reaches_optimum_on_short_series(spark):
    rng = np.random.default_rng(4)
    days = {
        n: sorted(rng.choice(900, n, replace=False).tolist()) for n in range(5, 54, 2)
    }
    series_by_key = {
        f"{n} days": dict(zip(days[n], rng.poisson(2, n) + 1)) for n in days
    }
    for row in fit_models(make_packed_series(spark, **series_by_key)).collect():
        series = {day(offset): y for offset, y in series_by_key[row.key].items()}
        for reference in (
            ReferenceModel(series),
            ReferenceModel(series, start_variance=1e-6),
        ):
            optimum = reference.objective(reference.weights, reference.sigma)
            assert (
                row.converged
                and reference.objective(get_model_coefficients(row), row.sigma)
                <= optimum + 1e-3
            )


def test_reports_unconverged_series(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillcast.functions.posterior_mode._MAX_STEPS", 1)
    run = RunFolder(spark, "test", str(tmp_path))
    forecast_all_series(
        make_packed_series(spark, planted=SYNTHETIC_SERIES, single={0: 5}), "key", run
    )
    unconverged_rows = spark.read.parquet(f"{run.path}/unconverged_series").collect()
    assert [row.key for row in unconverged_rows] == ["planted"]


def test_handles_short_and_degenerate_series(spark):
    series_df = make_packed_series(
        spark,
        single={0: 5},
        blank={0: None, 1: None},
        mostly_blank={0: None, 1: -3},
        pair={0: 1, 900: 60},
        zeros=dict.fromkeys(range(40), 0),
        flat=dict.fromkeys(range(800), 7),
    )
    models = {row.key: row for row in fit_models(series_df).collect()}
    for key, n_obs in {"single": 1, "blank": 0, "mostly_blank": 1}.items():
        assert (models[key].status, models[key].n_obs) == ("skipped", n_obs)
        assert {models[key][column] for column in MODEL_COLUMNS[5:]} == {None}
    assert (models["mostly_blank"].y_scale, models["zeros"].y_scale) == (3, 1)
    assert models["pair"].changepoints == models["pair"].delta == []

    forecast_pdf = forecast(fit_models(series_df)).toPandas()
    assert forecast_pdf.groupby("key").size().to_dict() == {
        "pair": 92,
        "zeros": 130,
        "flat": 890,
    }
    assert forecast_pdf.eval("yhat_lower < yhat < yhat_upper").all()
    np.testing.assert_allclose(forecast_pdf.query("key == 'flat'").yhat, 7, atol=1e-6)
    np.testing.assert_allclose(forecast_pdf.query("key == 'zeros'").yhat, 0, atol=1e-6)


def test_handles_batch_with_only_skipped_series(spark):
    assert (
        fit_models(make_packed_series(spark, single={0: 5})).first().status == "skipped"
    )


def test_fit_is_independent_of_other_series_in_batch(spark):
    other_series = {
        f"other{n}": {i: (i * n) % 11 for i in range(n)} for n in range(1, 300)
    }
    isolated_df = fit_models(make_packed_series(spark, planted=SYNTHETIC_SERIES))
    batched_df = fit_models(
        make_packed_series(spark, planted=SYNTHETIC_SERIES, **other_series).coalesce(1)
    )
    assert batched_df.where("key = 'planted'").collect() == isolated_df.collect()


def test_yearly_seasonality_can_be_disabled(spark):
    models_df = fit_models(
        make_packed_series(spark, planted=SYNTHETIC_SERIES), yearly=False
    )
    assert not any(models_df.first().beta_yearly)
    reference = ReferenceModel(
        {day(offset): y for offset, y in SYNTHETIC_SERIES.items()}, yearly=False
    )
    reference.assert_predicts(forecast(models_df).collect())


@pytest.mark.parametrize("horizon", [0, 1, 7, 90])
def test_closed_form_total_matches_sum_of_daily_forecasts(spark, horizon):
    models_df = fit_models(make_packed_series(spark, planted=SYNTHETIC_SERIES))
    daily_sum = (
        predict(models_df, days_after("last_ds", horizon)).agg(F.sum("yhat")).first()[0]
    )
    assert models_df.select(forecast_horizon_total(horizon)).first()[
        0
    ] == pytest.approx(daily_sum or 0)


def test_prediction_interval_matches_simulated_trend_changes(spark):
    last_row = (
        forecast(fit_models(make_packed_series(spark, planted=SYNTHETIC_SERIES)), 365)
        .orderBy(desc("ds"))
        .first()
    )
    rng = np.random.default_rng(3)
    scaled_horizon = 365 / (N_DAYS - 1)
    samples = [
        rng.laplace(0, np.abs(last_row.delta).mean(), n)
        @ rng.uniform(0, scaled_horizon, n)
        + rng.normal(0, last_row.sigma)
        for n in rng.poisson(len(last_row.delta) * scaled_horizon, 20_000)
    ]
    lower, upper = last_row.y_scale * np.quantile(samples, [0.1, 0.9])
    assert last_row.yhat_upper - last_row.yhat_lower == pytest.approx(
        upper - lower, rel=0.1
    )


def test_holdout_values_do_not_leak_into_training(spark):
    altered_series = SYNTHETIC_SERIES | dict.fromkeys(range(N_DAYS - 30, N_DAYS), 1e6)
    backtest_pdf = backtest(
        make_packed_series(spark, planted=SYNTHETIC_SERIES, altered=altered_series)
    ).toPandas()
    predictions = backtest_pdf.pivot(index="ds", columns="key", values="yhat")
    assert len(predictions) == 30
    assert predictions.planted.equals(predictions.altered)


def test_sparse_holdout_days_beyond_horizon_are_not_scored(spark):
    every_other_day = {
        offset: y for offset, y in SYNTHETIC_SERIES.items() if offset % 2
    }
    metrics = compute_accuracy_metrics(
        backtest(make_packed_series(spark, sparse=every_other_day))
    ).first()
    assert (metrics.n_test, metrics.n_scored) == (30, 15)


def test_zero_actuals_are_excluded_from_mape_only(spark):
    rows = [
        (day(0), 100, 110.0),
        (day(1), 200, 180.0),
        (day(2), 0, 5.0),
        (day(3), None, 1.0),
    ]
    errors_df = with_errors(spark.createDataFrame(rows, "ds date, y long, yhat double"))
    assert tuple(compute_accuracy_metrics(errors_df).first()) == pytest.approx(
        (4, 3, 5 / 3, 35 / 3, 10)
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="coverage"):
        half_width(80)
    with pytest.raises(ValueError, match="horizon"):
        days_after("last_ds", -1)
    with pytest.raises(ValueError, match="holdout"):
        split_holdout(make_packed_series(spark, single={0: 5}), 0)


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(st.integers(0, 2**32), st.integers(20, 200), st.sampled_from([0.003, 0.05, 1.0]))
def test_posterior_mode_satisfies_optimality_conditions(seed, n_obs, noise):
    rng = np.random.default_rng(seed)
    t = np.sort(rng.random(n_obs))
    hinges = np.maximum(t[:, None] - t[np.linspace(1, n_obs - 3, 8).astype(int)], 0)
    design = np.column_stack([t, np.ones(n_obs), np.sin(9 * t), hinges])
    true_coefficients = rng.normal(size=11) * (rng.random(11) < 0.4)
    y = design @ true_coefficients + rng.normal(0, noise, n_obs)
    augmented = np.column_stack([design, y])
    mode = posterior_mode(
        (augmented.T @ augmented)[None], np.array([n_obs]), n_smooth=3, rate=20
    )
    smooth, sparse, sigma, _, converged = (field[0] for field in mode)
    assert converged

    residual = y - design @ np.concatenate([smooth, sparse])
    gradient = design.T @ residual / sigma**2
    np.testing.assert_allclose(gradient[:3], smooth, atol=1e-3)
    np.testing.assert_allclose(
        gradient[3:][sparse != 0], 20 * np.sign(sparse[sparse != 0]), rtol=1e-3
    )
    assert np.abs(gradient[3:]).max() <= 20 * (1 + 1e-3)
    expected_rss = (n_obs + 4 * sigma**2) * sigma**2
    assert sigma == MIN_SIGMA or residual @ residual == pytest.approx(
        expected_rss, rel=1e-4
    )
