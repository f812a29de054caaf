"""DuckDB reference queries for the jobs in ``regression``. Test metrics are computed from per-row residuals here."""

from docfolio.plans.trades_sql import trades_sql

_AFTER_CUTOFF_SQL = "transaction_date > DATE '2015-12-31'"
PREDICTION_SQL = "coef_volume * volume + coef_unit_price * unit_price + intercept"
_METRICS_SQL = f"""
    avg(pow(total_value - ({PREDICTION_SQL}), 2)) AS mse,
    CASE WHEN min(total_value) < max(total_value) THEN 1 - mse / var_pop(total_value) END AS r2
"""


def usable_trades_sql(documents: str = "trade_buckets") -> str:
    return f"""(
        SELECT * REPLACE (CAST(volume AS DOUBLE) AS volume) FROM {trades_sql(documents)}
        WHERE type IN ('buy', 'sell') AND account_id IS NOT NULL AND date IS NOT NULL AND volume IS NOT NULL
          AND unit_price IS NOT NULL AND total_value IS NOT NULL
    )"""


def _models_sql(train_set: str, keys: str, max_correlation_squared: str) -> str:
    return f"""(
        SELECT {keys}, train_rows,
               CASE WHEN is_unique THEN (pp * vt - vp * pt) / (vv * pp - vp * vp) END AS coef_volume,
               CASE WHEN is_unique THEN (vv * pt - vp * vt) / (vv * pp - vp * vp) END AS coef_unit_price,
               t - coef_volume * v - coef_unit_price * p AS intercept
        FROM (
            SELECT {keys}, count(*) AS train_rows, avg(volume) AS v, avg(unit_price) AS p, avg(total_value) AS t,
                   var_pop(volume) AS vv, var_pop(unit_price) AS pp, covar_pop(volume, unit_price) AS vp,
                   covar_pop(volume, total_value) AS vt, covar_pop(unit_price, total_value) AS pt,
                   min(volume) < max(volume) AND min(unit_price) < max(unit_price)
                       AND pow(corr(volume, unit_price), 2) <= {max_correlation_squared} AS is_unique
            FROM {train_set} GROUP BY {keys}
        )
    )"""


_TRAIN_SET_SQL = f"(SELECT * FROM {usable_trades_sql()} WHERE NOT {_AFTER_CUTOFF_SQL})"
_TEST_SET_SQL = f"(SELECT * FROM {usable_trades_sql()} WHERE {_AFTER_CUTOFF_SQL})"
SIDE_MODELS_SQL = _models_sql(_TRAIN_SET_SQL, "type", "1 - 1e-12")

REGRESSION_FEATURES_SQL = f"""
    SELECT account_id, transaction_date, type, volume, unit_price, total_value FROM {usable_trades_sql()}
"""

REGRESSION_PER_TYPE_TEMPORAL_SQL = f"""
    SELECT type, coef_volume, coef_unit_price, intercept, {_METRICS_SQL}
    FROM (VALUES ('buy'), ('sell')) AS sides (type)
    LEFT JOIN {SIDE_MODELS_SQL} USING (type)
    LEFT JOIN {_TEST_SET_SQL} USING (type)
    GROUP BY type, coef_volume, coef_unit_price, intercept
"""

REGRESSION_PREDICTIONS_SQL = f"""
    SELECT _id, list_idx, type, total_value AS actual, {PREDICTION_SQL} AS predicted
    FROM {_TEST_SET_SQL} LEFT JOIN {SIDE_MODELS_SQL} USING (type)
"""

REGRESSION_PER_STOCK_SQL = f"""
    SELECT stock, type, train_rows, count(total_value) AS test_rows, coef_volume, coef_unit_price, intercept, {_METRICS_SQL}
    FROM {_models_sql(_TRAIN_SET_SQL, "stock, type", "0.999999")} LEFT JOIN {_TEST_SET_SQL} USING (stock, type)
    WHERE stock IS NOT NULL AND train_rows >= 30
    GROUP BY stock, type, train_rows, coef_volume, coef_unit_price, intercept
"""

REGRESSION_WALK_FORWARD_SQL = f"""
    WITH dated AS (
        SELECT type, CAST(year(transaction_date) AS INTEGER) AS test_year, volume, unit_price, total_value
        FROM {usable_trades_sql()}
    ), training AS (
        SELECT years.type, years.test_year, volume, unit_price, total_value
        FROM (SELECT DISTINCT type, test_year FROM dated) AS years
        JOIN dated ON dated.type = years.type AND dated.test_year < years.test_year
    )
    SELECT type, test_year, train_rows, count(*) AS test_rows, coef_volume, coef_unit_price, intercept, {_METRICS_SQL}
    FROM {_models_sql("training", "type, test_year", "0.999999")} JOIN dated USING (type, test_year)
    WHERE train_rows >= 30
    GROUP BY type, test_year, train_rows, coef_volume, coef_unit_price, intercept
"""
