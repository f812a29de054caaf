"""Daily time series forecasting with an additive model: a piecewise-linear trend plus weekly and yearly seasonality.

The model and priors follow Taylor and Letham, "Forecasting at Scale" (2018). Spark aggregates events to one row per
series and day, and distributes the series across tasks. The size of a series is therefore bounded by its date range,
and each fit is a regression on about fifty features.
"""

import sys
from collections.abc import Sequence
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, lit, unix_date
from pyspark.sql.types import DoubleType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of trend changepoints, and the leading fraction of observations over which they are evenly spaced.
BENDS, BEND_RANGE = 25, 0.8

# For each seasonality: (period in days, Fourier order, minimum days of history).
SEASONALITIES = {"weekly": (7.0, 3, 14), "yearly": (365.25, 10, 730)}

# Prior scales for a series scaled to a maximum of 1: normal for linear trend and seasonality, Laplace for changepoints.
LINE_SCALE = 5.0
CYCLE_SCALE = 10.0
BEND_SCALE = 0.05

INTERVAL_COVERAGE = 0.8
IRLS_ITERATIONS = 25
OUTPUT_COLUMNS = ("trend", *SEASONALITIES, "yhat", "yhat_lower", "yhat_upper")


def forecast(
    series: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = 30,
    min_days: int = 2,
    held_out: Column | None = None,
) -> DataFrame:
    """Fit each (``ds``, ``y``) series and predict its observed days plus the next ``horizon`` days.

    Missing days are not treated as zeros. ``held_out`` days are predicted but excluded from training. Series with
    fewer than ``min_days`` training days are dropped. The result has the keys, ``ds``, ``y`` and ``OUTPUT_COLUMNS``.
    """
    if horizon < 0:
        raise ValueError("The horizon cannot be negative.")
    is_train = lit(True) if held_out is None else ~held_out
    daily = series.filter("ds IS NOT NULL").select(
        *keys, unix_date("ds").alias("day"), "y", is_train.alias("fitted")
    )
    schema = StructType(
        [
            *daily.drop("fitted").schema.toNullable(),
            *(StructField(n, DoubleType()) for n in OUTPUT_COLUMNS),
        ]
    )
    predict = partial(
        _forecast_series, keys=list(keys), horizon=horizon, min_days=max(min_days, 2)
    )
    predictions = daily.groupBy(*keys).applyInArrow(
        lambda table: predict(table), schema
    )
    return predictions.select(
        *keys, date_from_unix_date("day").alias("ds"), "y", *OUTPUT_COLUMNS
    )


def _forecast_series(
    series: pa.Table, keys: list[str], horizon: int, min_days: int
) -> pa.Table:
    series = series.sort_by("day")
    train_idx = np.flatnonzero(series["fitted"].to_numpy())
    if len(train_idx) < min_days:
        return pa.table({})
    observed_days = series["day"].to_numpy()
    days = np.concatenate(
        [
            observed_days,
            observed_days[-1] + np.arange(1, horizon + 1, dtype=observed_days.dtype),
        ]
    )
    return pa.table(
        {
            **{key: pa.repeat(series[key][0], len(days)) for key in keys},
            "day": days,
            "y": pa.concat_arrays(
                [series["y"].combine_chunks(), pa.nulls(horizon, series["y"].type)]
            ),
            **_fit_and_predict(
                days, train_idx, series["y"].to_numpy()[train_idx].astype(float)
            ),
        }
    )


def _fit_and_predict(
    days: np.ndarray, train_idx: np.ndarray, y_train: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit ``y_train``, observed on ``days[train_idx]``, and return ``OUTPUT_COLUMNS`` for all ``days``."""
    span = days[train_idx[-1]] - days[train_idx[0]]
    time = (days - days[train_idx[0]]) / span
    last_changepoint = max(int(len(train_idx) * BEND_RANGE) - 1, 0)
    changepoints = time[
        train_idx[
            np.linspace(0, last_changepoint, min(BENDS, last_changepoint) + 1)
            .round()
            .astype(int)[1:]
        ]
    ]
    features = {
        "trend": np.column_stack(
            [np.ones_like(time), time, np.maximum(time[:, None] - changepoints, 0)]
        )
    }
    for name, (period, harmonics, min_span) in SEASONALITIES.items():
        angles = np.outer(
            2 * np.pi * (days % period) / period,
            np.arange(1, harmonics + 1) if span >= min_span else [],
        )
        features[name] = np.hstack([np.sin(angles), np.cos(angles)])

    y_scale = np.abs(y_train).max() or 1.0
    coefs = y_scale * _fit_posterior_mode(
        np.hstack(list(features.values()))[train_idx],
        y_train / y_scale,
        len(changepoints),
    )
    component_coefs = np.split(
        coefs, np.cumsum([block.shape[1] for block in features.values()])
    )
    components = {
        name: block @ block_coefs
        for (name, block), block_coefs in zip(features.items(), component_coefs)
    }
    yhat = sum(components.values())

    # Widen the interval after the training period, assuming changepoints keep their past frequency and magnitude.
    mean_slope_change = (
        np.abs(component_coefs[0][2:]).mean() if len(changepoints) else 0.0
    )
    trend_uncertainty = mean_slope_change * np.sqrt(
        2 * len(changepoints) * np.maximum(time - 1, 0) ** 3 / 3
    )
    trend_uncertainty *= NormalDist().inv_cdf((1 + INTERVAL_COVERAGE) / 2)
    lower_offset, upper_offset = (
        np.hypot(noise, trend_uncertainty)
        for noise in _prediction_interval_offsets(
            y_train - yhat[train_idx], components["trend"], train_idx
        )
    )
    return {
        **components,
        "yhat": yhat,
        "yhat_lower": yhat - lower_offset,
        "yhat_upper": yhat + upper_offset,
    }


def _prediction_interval_offsets(
    residuals: np.ndarray, trend: np.ndarray, train_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's lower and upper offsets for the central ``INTERVAL_COVERAGE`` prediction interval.

    Count data is skewed and its variance grows with its level. The interval is therefore scaled by regressing the
    absolute residuals on the trend, and its bounds are residual quantiles. It never narrows after the training period.
    """
    mae = np.abs(residuals).mean() or 1.0
    design = np.column_stack(
        [
            np.ones_like(trend),
            trend.clip(trend[train_idx].min(), trend[train_idx].max()),
        ]
    )
    scale = np.maximum(
        design @ np.linalg.lstsq(design[train_idx], np.abs(residuals), rcond=None)[0],
        mae / 4,
    )
    scale[train_idx[-1] :] = np.maximum.accumulate(scale[train_idx[-1] :])
    low, high = np.quantile(
        residuals / scale[train_idx],
        [(1 - INTERVAL_COVERAGE) / 2, (1 + INTERVAL_COVERAGE) / 2],
    )
    return scale * max(-low, 0), scale * max(high, 0)


def _fit_posterior_mode(
    design: np.ndarray, y: np.ndarray, num_changepoints: int
) -> np.ndarray:
    """Compute the MAP coefficients under the Laplace prior using iteratively reweighted ridge regression."""
    gram, moments = design.T @ design, design.T @ y
    scales = np.repeat(
        [LINE_SCALE, 1.0, CYCLE_SCALE],
        [2, num_changepoints, design.shape[1] - 2 - num_changepoints],
    )
    noise_variance = y.var()
    for _ in range(IRLS_ITERATIONS):
        ridge = max(noise_variance, 1e-9) * np.eye(len(scales))
        coefs = scales * np.linalg.solve(
            gram * np.outer(scales, scales) + ridge, scales * moments
        )
        noise_variance = np.square(y - design @ coefs).mean()
        scales[2 : 2 + num_changepoints] = np.sqrt(
            BEND_SCALE * np.abs(coefs[2 : 2 + num_changepoints])
        )
    return coefs
