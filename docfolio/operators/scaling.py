"""Z-score standardization of features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

# A standard deviation this small relative to the mean is floating-point error from summing equal values.
ROUNDING_TOLERANCE = 1e-13


class FeatureScale(NamedTuple):
    """A feature's mean and population standard deviation. The deviation of a constant feature is 0."""

    feature: str
    mean: float
    deviation: float

    def z_score(self) -> Column:
        return (
            (col(self.feature) - self.mean) / self.deviation
            if self.deviation
            else lit(0.0)
        )


def fit_scales(df: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Compute the mean and standard deviation of every feature in one scan."""
    [stats] = df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in features)
    ).collect()
    return [
        FeatureScale(
            name,
            mean or 0.0,
            stddev if stddev and stddev > ROUNDING_TOLERANCE * abs(mean) else 0.0,
        )
        for name, (mean, stddev) in zip(features, stats)
    ]


def standardize(df: DataFrame, scales: Sequence[FeatureScale]) -> DataFrame:
    """Replace each feature with its z-score, or with 0 if it is constant. Other columns are unchanged."""
    return df.withColumns({scale.feature: scale.z_score() for scale in scales})
