"""Least squares regression of a target on two features, for any number of groups at once.

The fit and its test error are both derived from counts, means and covariances. Spark partially aggregates those in
each task, so one scan trains and tests every group, and skewed groups do not cause stragglers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# Inside this module the features are called a and b, and the target y.
VARIABLES = ("a", "b", "y")
PAIRS = tuple(combinations_with_replacement(VARIABLES, 2))

# Two features whose squared correlation exceeds this threshold are collinear within double precision.
COLLINEARITY_THRESHOLD = 1 - 1e-12


@dataclass(frozen=True)
class LinearModel:
    """``target = coef_<first> * first + coef_<second> * second + intercept``, without regularization."""

    first: str
    second: str
    target: str

    @property
    def coefficients(self) -> list[str]:
        return [f"coef_{self.first}", f"coef_{self.second}", "intercept"]

    def prediction(self) -> Column:
        """Return the predicted value for rows that contain both the feature and the coefficient columns."""
        first_coef, second_coef, intercept = map(col, self.coefficients)
        return first_coef * col(self.first) + second_coef * col(self.second) + intercept

    def train_and_test(
        self,
        df: DataFrame,
        keys: Sequence[str],
        is_test: Column,
        max_correlation_squared: float = COLLINEARITY_THRESHOLD,
    ) -> DataFrame:
        """For each group, train on the rows where ``is_test`` is false and evaluate on those where it is true."""
        grouped = self._variables(
            df.withColumn("is_test", is_test), [*keys, "is_test"]
        ).groupBy(*keys)
        moments_df = grouped.agg(
            _moments("NOT is_test").alias("train"), _moments("is_test").alias("test")
        )
        return self._solve(moments_df, keys, max_correlation_squared)

    def walk_forward(
        self,
        df: DataFrame,
        keys: Sequence[str],
        period_col: str,
        max_correlation_squared: float = COLLINEARITY_THRESHOLD,
    ) -> DataFrame:
        """For each group and period, train on all earlier periods and evaluate on that period."""
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {period_col}"
        over_preceding = (
            f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )

        def pooled_mean_sql(expression: str) -> str:
            return f"(sum(moments.n * ({expression})) {over_preceding} / sum(moments.n) {over_preceding})"

        periods_df = (
            self._variables(df, [*keys, period_col])
            .groupBy(*keys, period_col)
            .agg(_moments().alias("moments"))
        )
        # Center on the first period's means to avoid catastrophic cancellation when the mean dwarfs the variance.
        periods_df = periods_df.selectExpr(
            "*",
            *(
                f"moments.mean_{v} - first(moments.mean_{v}) OVER ({window_spec}) AS offset_{v}"
                for v in VARIABLES
            ),
        )
        train_exprs = [
            f"sum(moments.n) {over_preceding} AS n",
            *(f"{pooled_mean_sql(f'moments.mean_{v}')} AS mean_{v}" for v in VARIABLES),
            *(f"min(moments.min_{v}) {over_preceding} AS min_{v}" for v in VARIABLES),
            *(f"max(moments.max_{v}) {over_preceding} AS max_{v}" for v in VARIABLES),
            *(
                f"{pooled_mean_sql(f'moments.{v}{w} + offset_{v} * offset_{w}')}"
                f" - {pooled_mean_sql(f'offset_{v}')} * {pooled_mean_sql(f'offset_{w}')} AS {v}{w}"
                for v, w in PAIRS
            ),
        ]
        moments_df = periods_df.selectExpr(
            *keys,
            period_col,
            f"struct({', '.join(train_exprs)}) AS train",
            "moments AS test",
        )
        return self._solve(moments_df, [*keys, period_col], max_correlation_squared)

    def _variables(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        aliases = zip((self.first, self.second, self.target), VARIABLES)
        return df.selectExpr(
            *passthrough_cols,
            *(f"double({column}) AS {variable}" for column, variable in aliases),
        )

    def _solve(
        self, moments_df: DataFrame, keys: Sequence[str], max_correlation_squared: float
    ) -> DataFrame:
        """Compute row counts, coefficients, ``mse`` and ``r2`` from train and test moments; null where undefined."""
        has_unique_solution = (
            "train.min_a < train.max_a AND train.min_b < train.max_b"
            f" AND train.ab * train.ab <= {max_correlation_squared!r}D * train.aa * train.bb"
        )
        error_variance = (
            "test.yy + slope_a * slope_a * test.aa + slope_b * slope_b * test.bb"
            " + 2 * (slope_a * slope_b * test.ab - slope_a * test.ay - slope_b * test.by)"
        )
        mean_error = (
            "test.mean_y - slope_a * test.mean_a - slope_b * test.mean_b - intercept"
        )
        fitted_df = (
            moments_df.selectExpr(
                "*",
                f"IF({has_unique_solution}, train.aa * train.bb - train.ab * train.ab, NULL) AS determinant",
            )
            .selectExpr(
                "*",
                "try_divide(train.bb * train.ay - train.ab * train.by, determinant) AS slope_a",
                "try_divide(train.aa * train.by - train.ab * train.ay, determinant) AS slope_b",
            )
            .selectExpr(
                "*",
                "train.mean_y - slope_a * train.mean_a - slope_b * train.mean_b AS intercept",
            )
            .selectExpr(
                "*", f"greatest({error_variance}, 0D) + pow({mean_error}, 2) AS mse"
            )
        )
        return fitted_df.selectExpr(
            *keys,
            "coalesce(train.n, 0L) AS train_rows",
            "coalesce(test.n, 0L) AS test_rows",
            *(
                f"{column} AS {alias}"
                for column, alias in zip(
                    ("slope_a", "slope_b", "intercept"), self.coefficients
                )
            ),
            "mse",
            "IF(test.min_y < test.max_y, 1 - try_divide(mse, test.yy), NULL) AS r2",
        )


def _moments(condition: str = "true") -> Column:
    """Aggregate the rows matching ``condition`` into a struct of count, means, minima, maxima and covariances."""
    aggregates = {"n": "count(*)"}
    for v in VARIABLES:
        aggregates |= {
            f"mean_{v}": f"avg({v})",
            f"min_{v}": f"min({v})",
            f"max_{v}": f"max({v})",
        }
    aggregates |= {v + w: f"covar_pop({v}, {w})" for v, w in PAIRS}
    fields = ", ".join(
        f"{aggregate} FILTER (WHERE {condition}) AS {name}"
        for name, aggregate in aggregates.items()
    )
    return expr(f"struct({fields})")
