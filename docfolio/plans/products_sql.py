"""DuckDB SQL reference queries for the jobs in ``products``."""

from docfolio.plans.trades_sql import trades_sql

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
PRODUCT_SQL = f"regexp_replace(unnest(products), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS product"


def holdings_sql(accounts_table: str = "accounts") -> str:
    return f"SELECT account_id, credit_limit, {PRODUCT_SQL} FROM {accounts_table}"


def limits_by_product_sql(accounts_table: str = "accounts") -> str:
    return f"""
        SELECT product, avg(credit_limit) AS avg_credit_limit, min(credit_limit) AS min_limit,
               max(credit_limit) AS max_limit, count(DISTINCT account_id) AS accounts
        FROM ({holdings_sql(accounts_table)}) WHERE product IS NOT NULL GROUP BY ALL
    """


ACCOUNTS_FLATTENED_PRODUCTS_SQL = holdings_sql()
AVERAGE_LIMIT_BY_PRODUCT_SQL = limits_by_product_sql()

PRODUCT_DISTRIBUTION_SQL = f"""
    SELECT product, accounts AS num_accounts FROM ({limits_by_product_sql()}) ORDER BY num_accounts DESC, product
"""

TOP_PRODUCTS_SQL = f"{PRODUCT_DISTRIBUTION_SQL} LIMIT 10"

TRADING_BY_PRODUCT_SQL = f"""
    SELECT product, type, count(DISTINCT account_id) AS accounts, count(*) AS trades,
           CAST(sum(volume) AS BIGINT) AS total_volume, coalesce(sum(total_value), 0) AS total_value
    FROM (SELECT DISTINCT account_id, product FROM ({holdings_sql()})) JOIN {trades_sql()} USING (account_id)
    WHERE product IS NOT NULL AND volume > 0 AND type IN ('buy', 'sell')
    GROUP BY ALL
"""
