"""DuckDB SQL equivalents of the jobs in ``trades``."""


def decimal_value_sql(column: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast(trim({column}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def trades_sql(table: str = "trade_buckets") -> str:
    """Build a subquery that unnests trade documents into one row per trade, with raw and typed columns."""
    return f"""(
        SELECT *, CAST(timezone('UTC', date) AS DATE) AS transaction_date, lower(transaction_code) AS type,
               symbol AS stock, amount AS volume,
               {decimal_value_sql("price")} AS unit_price, {decimal_value_sql("total")} AS total_value
        FROM (
            SELECT * EXCLUDE (transactions), CAST(generate_subscripts(transactions, 1) - 1 AS INTEGER) AS list_idx,
                   unnest(transactions, max_depth := 2)
            FROM {table}
        )
    )"""


def daily_summary_sql(table: str = "trade_buckets") -> str:
    return f"""
        SELECT transaction_date, stock, type, CAST(sum(volume) AS BIGINT) AS total_volume,
               coalesce(sum(total_value), 0) AS total_value, avg(unit_price) AS avg_price, count(*) AS transactions
        FROM {trades_sql(table)}
        WHERE volume > 0 AND transaction_date IS NOT NULL AND stock IS NOT NULL AND type IS NOT NULL
        GROUP BY ALL
    """


def volume_by_side_sql(table: str = "trade_buckets") -> str:
    return f"""
        SELECT stock, type, CAST(sum(total_volume) AS BIGINT) AS total_volume
        FROM ({daily_summary_sql(table)}) WHERE type IN ('buy', 'sell') GROUP BY ALL
    """


def _top_stocks_sql(side: str) -> str:
    return f"""
        SELECT stock, total_volume,
               CASE WHEN total_volume >= 1e9 THEN printf('%.1fB', total_volume / 1e9)
                    WHEN total_volume >= 1e6 THEN printf('%.1fM', total_volume / 1e6)
                    WHEN total_volume >= 1e3 THEN printf('%.1fK', total_volume / 1e3)
                    ELSE CAST(total_volume AS VARCHAR) END AS label
        FROM ({volume_by_side_sql()}) WHERE type = '{side}' ORDER BY total_volume DESC, stock LIMIT 10
    """


CLEANED_TRANSACTIONS_SQL = f"""
    SELECT account_id, transaction_date, type, stock, volume, unit_price, total_value
    FROM {trades_sql()} WHERE volume > 0
"""

CAST_NUMERIC_SQL = f"""
    SELECT _id, list_idx, unit_price,
           CASE WHEN total_value IS NOT NULL THEN try_cast(trim(total) AS BIGINT) END AS total_whole,
           (price IS NOT NULL AND unit_price IS NULL) OR (total IS NOT NULL AND total_value IS NULL) AS malformed
    FROM {trades_sql()}
"""

STOCK_SUMMARY_BY_DATE_SQL = daily_summary_sql()
STOCK_VOLUME_BY_SIDE_SQL = volume_by_side_sql()
TOP_SELLING_STOCKS_SQL = _top_stocks_sql("sell")
TOP_BUYING_STOCKS_SQL = _top_stocks_sql("buy")

ACCOUNT_ACTIVITY_SQL = f"""
    SELECT account_id, count(*) AS num_transactions, CAST(sum(volume) AS BIGINT) AS total_volume,
           sum(total_value) AS total_value, avg(unit_price) AS avg_price
    FROM {trades_sql()} GROUP BY ALL
"""

DAILY_TRANSACTION_COUNTS_SQL = f"""
    SELECT transaction_date AS ds, count(*) AS y FROM {trades_sql()} GROUP BY ALL ORDER BY ds NULLS LAST
"""
