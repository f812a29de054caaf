from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from docfolio.operators.forecasting import OUTPUT_COLUMNS, forecast
from docfolio.plans import forecasts
from docfolio.plans.trades_sql import DAILY_TRANSACTION_COUNTS_SQL, trades_sql
from tests.support import assert_rows_equal, run_sql

START_DATE = date(2012, 1, 1)


def make_time_series(spark, days, values):
    rows = [
        (START_DATE + timedelta(int(day)), float(value))
        for day, value in zip(days, values)
    ]
    return spark.createDataFrame(rows, "ds date, y double")


def to_pandas_by_day(df):
    return df.toPandas().sort_values("ds", ignore_index=True)


def to_day_ordinals(pdf):
    return np.array([day.toordinal() for day in pdf.ds])


def query_daily_counts(database):
    return run_sql(database, DAILY_TRANSACTION_COUNTS_SQL).to_pandas().dropna()


def assert_forecast_within_interval(pdf):
    assert np.isfinite(pdf[list(forecasts.INTERVAL_COLUMNS)].to_numpy()).all()
    assert pdf.yhat.between(pdf.yhat_lower, pdf.yhat_upper).all()


def interval_coverage(pdf):
    return pdf.y.between(pdf.yhat_lower, pdf.yhat_upper).mean()


def linear_baseline_mse(pdf, seasonalities=()):
    """Return the MSE of a least-squares linear trend with Fourier terms for the given seasonalities."""
    days = to_day_ordinals(pdf)
    angles = [
        2 * np.pi * n * days / period
        for period, order in seasonalities
        for n in range(1, order + 1)
    ]
    design_matrix = np.column_stack(
        [np.ones(len(days)), days - days[0], *np.sin(angles), *np.cos(angles)]
    )
    return np.square(
        pdf.y - design_matrix @ np.linalg.lstsq(design_matrix, pdf.y.to_numpy(float))[0]
    ).mean()


def test_extrapolates_piecewise_trend_and_seasonality(spark):
    rng = np.random.default_rng(0)
    days = np.arange(1130)
    trend = 100 + 0.1 * days - 0.15 * np.maximum(days - 500, 0)
    signal = trend + 8 * (days % 7 == 2) + 10 * np.sin(days * 2 * np.pi / 365.25)
    train_days = days[(days < 1100) & (days % 10 != 3)]
    forecast_pdf = to_pandas_by_day(
        forecast(
            make_time_series(
                spark,
                train_days,
                signal[train_days] + rng.normal(0, 2, len(train_days)),
            )
        )
    )
    assert forecast_pdf.ds.tolist() == [
        START_DATE + timedelta(int(day)) for day in [*train_days, *days[1100:]]
    ]
    assert np.abs(forecast_pdf.yhat[-30:] - signal[-30:]).max() < 2
    assert interval_coverage(forecast_pdf.dropna()) == pytest.approx(0.8, abs=0.01)
    assert (forecast_pdf.yhat_upper - forecast_pdf.yhat_lower)[
        -30:
    ].is_monotonic_increasing


def test_prediction_interval_widens_with_higher_counts(spark):
    days = np.arange(1000)
    forecast_pdf = to_pandas_by_day(
        forecast(
            make_time_series(spark, days, np.random.default_rng(3).poisson(5 + days)),
            horizon=0,
        )
    )
    assert interval_coverage(forecast_pdf[:250]) == pytest.approx(0.8, abs=0.06)
    assert interval_coverage(forecast_pdf[-250:]) == pytest.approx(0.8, abs=0.06)


@pytest.mark.parametrize(
    ("days", "weekly", "yearly"),
    [(14, False, False), (15, True, False), (730, True, False), (731, True, True)],
)
def test_seasonality_requires_two_periods_of_history(spark, days, weekly, yearly):
    forecast_pdf = to_pandas_by_day(
        forecast(
            make_time_series(
                spark, range(days), np.random.default_rng(1).poisson(20, days)
            )
        )
    )
    assert (forecast_pdf.weekly.any(), forecast_pdf.yearly.any()) == (weekly, yearly)


def test_handles_short_and_noiseless_series(spark):
    assert forecast(make_time_series(spark, [0], [5])).count() == 0
    linear_pdf = to_pandas_by_day(
        forecast(make_time_series(spark, [0, 2], [1, 3]), horizon=1)
    )
    assert linear_pdf.yhat.tolist() == pytest.approx([1, 3, 4], abs=1e-3)
    for level in (7, 0):
        constant_pdf = to_pandas_by_day(
            forecast(make_time_series(spark, range(800), [level] * 800))
        )
        assert constant_pdf.yhat.tolist() == pytest.approx([level] * 830, abs=1e-6)
    assert np.isfinite(
        to_pandas_by_day(forecast(make_time_series(spark, [0, 7, 7000], [1, 9, 2])))[
            list(OUTPUT_COLUMNS)
        ].to_numpy()
    ).all()


def test_held_out_days_do_not_affect_the_fit(spark):
    values = np.random.default_rng(2).poisson(50, 200)
    is_held_out = col("ds") >= START_DATE + timedelta(170)
    baseline_df, perturbed_df = (
        forecast(
            make_time_series(spark, range(200), counts), horizon=0, held_out=is_held_out
        ).drop("y")
        for counts in (values, [*values[:170], *[9999] * 30])
    )
    assert_rows_equal(baseline_df, perturbed_df)
    assert_rows_equal(
        baseline_df, forecast(make_time_series(spark, range(170), values)).drop("y")
    )


def test_daily_forecast_fits_history_and_equals_sum_of_components(
    spark, sample_database
):
    forecast_pdf = to_pandas_by_day(forecasts.forecast_daily(spark, sample_database))
    counts_pdf = query_daily_counts(sample_database)
    observed_pdf = forecast_pdf.merge(counts_pdf, on="ds")
    assert forecast_pdf.ds.tolist() == [
        *counts_pdf.ds,
        *(counts_pdf.ds.max() + timedelta(n) for n in range(1, 31)),
    ]
    assert_forecast_within_interval(forecast_pdf)
    assert 0.78 <= interval_coverage(observed_pdf) <= 0.82
    assert np.square(observed_pdf.y - observed_pdf.yhat).mean() <= linear_baseline_mse(
        observed_pdf, [(7, 3), (365.25, 10)]
    )

    components_pdf = to_pandas_by_day(
        forecasts.forecast_components(spark, sample_database)
    )
    np.testing.assert_allclose(
        components_pdf.trend + components_pdf.weekly + components_pdf.yearly,
        forecast_pdf.yhat,
    )
    by_weekday = components_pdf.weekly.groupby(to_day_ordinals(components_pdf) % 7)
    assert by_weekday.std().max() < 1e-9 and abs(by_weekday.mean().sum()) < 1e-9
    changepoints = (
        np.flatnonzero(
            np.abs(
                np.diff(
                    np.diff(components_pdf.trend)
                    / np.diff(to_day_ordinals(components_pdf))
                )
            )
            > 1e-9
        )
        + 1
    )
    assert 0 < len(changepoints) <= 25 and changepoints.max() < 0.8 * len(counts_pdf)


def test_forecasts_each_stock_with_sufficient_history(spark, sample_database):
    forecast_pdf = to_pandas_by_day(
        forecasts.forecast_per_stock(spark, sample_database, horizon=5)
    )
    expected_sql = f"""
        SELECT stock, transaction_date, CAST(count(*) AS DOUBLE) FROM {trades_sql()}
        WHERE stock IS NOT NULL AND date IS NOT NULL
        GROUP BY stock, transaction_date QUALIFY count(*) OVER (PARTITION BY stock) >= 100
    """
    assert_rows_equal(
        forecast_pdf.dropna()[["stock", "ds", "y"]].itertuples(index=False),
        run_sql(sample_database, expected_sql),
    )
    assert_forecast_within_interval(forecast_pdf)
    assert 0.75 <= interval_coverage(forecast_pdf.dropna()) <= 0.85
    for _, stock_pdf in forecast_pdf.groupby("stock"):
        observed_pdf = stock_pdf.dropna()
        assert stock_pdf.ds[stock_pdf.y.isna()].tolist() == [
            observed_pdf.ds.max() + timedelta(n) for n in range(1, 6)
        ]
        assert (
            np.square(observed_pdf.y - observed_pdf.yhat).mean()
            <= linear_baseline_mse(observed_pdf) + 1e-6
        )


def test_backtest_outperforms_four_week_average_baseline(spark, sample_database):
    backtest_pdf = to_pandas_by_day(forecasts.forecast_backtest(spark, sample_database))
    counts_pdf = query_daily_counts(sample_database)
    expected_pdf = pd.concat(
        counts_pdf[
            counts_pdf.ds.between(cutoff, cutoff + timedelta(30), "right")
        ].assign(
            cutoff=cutoff, naive=counts_pdf.y[counts_pdf.ds <= cutoff].tail(28).mean()
        )
        for cutoff in (
            counts_pdf.ds.max() - timedelta(30 * fold) for fold in range(1, 7)
        )
    )
    joined_pdf = backtest_pdf.merge(
        expected_pdf, on=["cutoff", "ds", "y"], validate="1:1"
    )
    assert len(joined_pdf) == len(backtest_pdf) == len(expected_pdf)
    assert_forecast_within_interval(backtest_pdf)
    assert 0.7 <= interval_coverage(backtest_pdf) <= 0.9
    assert (
        np.square(joined_pdf.y - joined_pdf.yhat).sum()
        < np.square(joined_pdf.y - joined_pdf.naive).sum()
    )


def test_insufficient_history_returns_no_rows(spark, awkward_database, empty_database):
    assert forecasts.forecast_backtest(spark, awkward_database).count() == 0
    assert forecasts.forecast_per_stock(spark, awkward_database).count() == 0
    assert forecasts.forecast_daily(spark, empty_database).count() == 0
    assert_forecast_within_interval(
        to_pandas_by_day(forecasts.forecast_daily(spark, awkward_database))
    )
