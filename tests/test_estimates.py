import numpy as np
import pytest

from docfolio import Warehouse
from docfolio.plans import estimates, products_sql, regression_sql
from docfolio.plans.trades_sql import trades_sql
from tests.support import assert_rows_equal, collect_rows, run_sql


def collect_by_key(result):
    return {row[:-1]: row[-1] for row in collect_rows(result)}


def test_approx_product_accounts_are_within_tolerance(spark, database):
    exact_counts = collect_by_key(
        run_sql(database, products_sql.PRODUCT_DISTRIBUTION_SQL)
    )
    assert collect_by_key(
        estimates.approx_product_accounts(spark, database)
    ) == pytest.approx(exact_counts, rel=0.02)


def test_approx_active_accounts_are_within_tolerance_and_match_stored_sketches(
    spark, database, target
):
    exact_counts_sql = f"""
        SELECT stock, period, count(DISTINCT account_id)
        FROM (
            SELECT *, unnest([strftime(transaction_date, '%Y-%m'), strftime(transaction_date, '%Y'), 'all']) AS period
            FROM {trades_sql()} WHERE volume > 0 AND date IS NOT NULL AND stock IS NOT NULL AND account_id IS NOT NULL
        )
        GROUP BY ALL
    """
    estimates_df = estimates.approx_active_accounts(spark, database, target)
    assert collect_by_key(estimates_df) == pytest.approx(
        collect_by_key(run_sql(database, exact_counts_sql)), rel=0.05
    )
    assert_rows_equal(
        estimates.estimate_accounts_by_period(
            Warehouse(spark, target).table("active_account_sketches")
        ),
        estimates_df,
    )


def test_approx_heavy_traders_finds_all_heavy_hitters(spark, database):
    volumes_sql = f"""
        SELECT type, account_id, stock, [sum(volume), sum(sum(volume)) OVER (PARTITION BY type)]::DOUBLE[]
        FROM {trades_sql()}
        WHERE volume > 0 AND type IN ('buy', 'sell') AND account_id IS NOT NULL AND stock IS NOT NULL
        GROUP BY type, account_id, stock
    """
    exact_volumes = collect_by_key(run_sql(database, volumes_sql))
    approx_volumes = collect_by_key(estimates.approx_heavy_traders(spark, database))
    assert {
        key for key, (volume, total) in exact_volumes.items() if volume >= 0.001 * total
    } <= approx_volumes.keys()
    for key, estimate in approx_volumes.items():
        volume, total = exact_volumes[key]
        assert volume >= 0.00075 * total and 0 <= volume - estimate <= 0.00025 * total


def test_residual_quantiles_are_within_rank_error_bound(spark, database):
    predictions_pdf = (
        run_sql(database, regression_sql.REGRESSION_PREDICTIONS_SQL)
        .to_pandas()
        .dropna()
    )
    quantiles = collect_by_key(estimates.approx_residual_quantiles(spark, database))
    assert quantiles.keys() == {
        (side, percentile)
        for side in predictions_pdf.type
        for percentile in estimates.PERCENTS
    }
    for (side, percentile), value in quantiles.items():
        residuals = (predictions_pdf.actual - predictions_pdf.predicted)[
            predictions_pdf.type == side
        ]
        rank = len(residuals) * percentile / 100
        tolerance = 0.001 * len(residuals) + 1
        assert (residuals < value - 1e-6).sum() <= rank + tolerance and (
            residuals <= value + 1e-6
        ).sum() >= rank - tolerance


def test_sample_is_representative_subset_of_predictions(spark, database):
    predictions = run_sql(database, regression_sql.REGRESSION_PREDICTIONS_SQL)
    sample = collect_rows(estimates.sample_predictions(spark, database))
    sampled_keys = {row[:2] for row in sample}
    assert_rows_equal(
        sample, [row for row in collect_rows(predictions) if row[:2] in sampled_keys]
    )
    for side, side_pdf in predictions.to_pandas().groupby("type"):
        population, sampled_values = np.sort(side_pdf.actual), np.sort(
            [row[3] for row in sample if row[2] == side]
        )
        assert len(sampled_values) == min(1000, len(population))
        ecdfs = [
            values.searchsorted(population, "right") / len(values)
            for values in (sampled_values, population)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.06
