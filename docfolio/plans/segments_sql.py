"""DuckDB SQL equivalents of the feature tables in ``segments``."""

from docfolio.plans.products_sql import holdings_sql
from docfolio.plans.trades_sql import ACCOUNT_ACTIVITY_SQL

ACCOUNT_TRANSACTION_FEATURES_SQL = f"""
    SELECT account_id, coalesce(credit_limit, 0) AS credit_limit, coalesce(num_transactions, 0) AS num_transactions,
           coalesce(total_volume, 0) AS total_volume, coalesce(total_value, 0) AS total_value,
           coalesce(avg_price, 0) AS avg_price
    FROM ({holdings_sql()}) LEFT JOIN ({ACCOUNT_ACTIVITY_SQL}) USING (account_id)
"""


def _z_score_sql(column: str) -> str:
    return f"coalesce(({column} - avg({column}) OVER ()) / nullif(stddev_pop({column}) OVER (), 0), 0) AS {column}"


STANDARDIZED_FEATURES_SQL = f"""
    SELECT {_z_score_sql("credit_limit")}, {_z_score_sql("num_transactions")}, {_z_score_sql("total_volume")},
           {_z_score_sql("total_value")}, {_z_score_sql("avg_price")}, account_id
    FROM ({ACCOUNT_TRANSACTION_FEATURES_SQL})
"""
