from math import sqrt

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from docfolio import Warehouse
from docfolio.operators.least_squares import LinearModel
from docfolio.plans import regression
from docfolio.plans.regression_sql import usable_trades_sql
from tests.support import assert_rows_equal, run_sql

MODEL = LinearModel("a", "b", "y")


def fit_least_squares(train, test):
    """Return the OLS coefficients, intercept, test MSE and R squared for arrays of two features and a target."""
    means = train.mean(axis=0)
    coefficients = np.linalg.lstsq((train - means)[:, :2], (train - means)[:, 2])[0]
    mse = np.square((test - means)[:, 2] - (test - means)[:, :2] @ coefficients).mean()
    return (
        *coefficients,
        means[2] - means[:2] @ coefficients,
        mse,
        1 - mse / test[:, 2].var(),
    )


def test_undefined_coefficients_and_metrics_are_null(spark):
    train_rows = [
        (a, b, 2 * a + 3 * b + 5, False) for a, b in [(0, 0), (1, 0), (0, 1), (4, 7)]
    ]
    groups = {
        "exact": [*train_rows, (1, 1, 10, True), (2, 2, 15, True)],
        "untested": train_rows,
        "flat test": [*train_rows, (0, 0, 6, True), (1, 0, 6, True)],
        "untrained": [(1, 2, 3, True)],
        "constant": [(1, b, b, False) for b in range(5)] + [(1, 1, 1, True)],
        "collinear": [(a, 3 * a + 1, a * a, False) for a in range(5)]
        + [(1, 1, 1, True)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = spark.createDataFrame(rows, "name string, a int, b int, y int, held boolean")
    assert_rows_equal(
        MODEL.train_and_test(df, ["name"], col("held")),
        [
            ("exact", 4, 2, 2.0, 3.0, 5.0, 0.0, 1.0),
            ("untested", 4, 0, 2.0, 3.0, 5.0, None, None),
            ("flat test", 4, 2, 2.0, 3.0, 5.0, 1.0, None),
            ("untrained", 0, 1, *[None] * 5),
            ("constant", 5, 1, *[None] * 5),
            ("collinear", 5, 1, *[None] * 5),
        ],
    )


def test_walk_forward_is_numerically_stable_with_large_feature_offsets(spark):
    rng = np.random.default_rng(0)
    periods = np.repeat([1, 2, 5], 200)
    features = 1e6 + rng.normal(size=(600, 2)) + periods[:, None]
    samples = np.column_stack([features, features @ [2, -3] + rng.normal(size=600)])
    rows = [
        ("all", int(period), *row) for period, row in zip(periods, samples.tolist())
    ]
    df = spark.createDataFrame(
        rows, "name string, period int, a double, b double, y double"
    )
    for row in (
        MODEL.walk_forward(df, ["name"], "period").where("train_rows > 0").collect()
    ):
        expected = fit_least_squares(
            samples[periods < row.period], samples[periods == row.period]
        )
        assert row[4:] == pytest.approx(expected, rel=1e-6)


def test_random_split_is_proportional_and_used_by_model(spark, sample_database, target):
    trades_pdf = run_sql(
        sample_database,
        f"SELECT *, year(transaction_date) AS year FROM {usable_trades_sql()}",
    ).to_pandas()
    split_pdf = regression.split_random(spark, sample_database).toPandas()
    merged_pdf = trades_pdf.merge(
        split_pdf, on=["_id", "list_idx", "type"], validate="1:1"
    )
    assert len(merged_pdf) == len(trades_pdf) == len(split_pdf)
    for keys in (["type"], ["type", "year"]):
        for _, group in merged_pdf.groupby(keys):
            assert (
                abs((group.split == "test").sum() - len(group) / 5)
                <= 2 * sqrt(len(group)) + 1
            )

    def get_split(group, split_name):
        return group[group.split == split_name][
            ["volume", "unit_price", "total_value"]
        ].to_numpy()

    expected = [
        (side, *fit_least_squares(get_split(group, "train"), get_split(group, "test")))
        for side, group in merged_pdf.groupby("type")
    ]
    assert_rows_equal(
        regression.regression_per_type(spark, sample_database, target), expected
    )
    snapshot = Warehouse(spark, target).snapshot()
    assert snapshot.table("regression_features").count() == len(merged_pdf)
    predictions_df = snapshot.table("regression_per_type_predictions")
    mse_df = predictions_df.groupBy("type").agg(expr("avg(pow(actual - predicted, 2))"))
    assert_rows_equal(mse_df, [(side, mse) for side, *_, mse, _ in expected])


def test_empty_input_returns_buy_and_sell_rows(spark, empty_database):
    assert_rows_equal(
        regression.regression_per_type(spark, empty_database),
        [("buy", *[None] * 5), ("sell", *[None] * 5)],
    )


def test_temporal_split_holds_out_trades_after_cutoff(spark, awkward_database, target):
    regression.regression_per_type_temporal(
        spark, awkward_database, target, cutoff="2014-12-31"
    )
    expected = run_sql(
        awkward_database,
        f"SELECT _id, list_idx FROM {usable_trades_sql()} WHERE year(transaction_date) > 2014",
    )
    predictions_df = Warehouse(spark, target).table(
        "regression_per_type_temporal_predictions"
    )
    assert_rows_equal(predictions_df.select("_id", "list_idx"), expected)
