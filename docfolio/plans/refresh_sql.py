"""DuckDB reference queries for the jobs in ``refresh``."""

from docfolio.plans.ingestion_sql import MERGED_TRADE_BUCKETS_SQL
from docfolio.plans.trades_sql import daily_summary_sql, trades_sql


def _month_totals_sql(documents: str) -> str:
    summary_filter = "volume > 0 AND stock IS NOT NULL AND type IS NOT NULL"
    return f"""(
        SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS trades,
               count(*) FILTER (volume > 0) AS cleaned_rows,
               count(*) FILTER (type IN ('buy', 'sell') AND account_id IS NOT NULL AND volume IS NOT NULL
                                AND unit_price IS NOT NULL AND total_value IS NOT NULL) AS regression_rows,
               count(DISTINCT (transaction_date, stock, type)) FILTER ({summary_filter}) AS summary_rows,
               CAST(coalesce(sum(volume) FILTER ({summary_filter}), 0) AS BIGINT) AS total_volume
        FROM {trades_sql(documents)} WHERE date IS NOT NULL GROUP BY ALL
    )"""


MONTHLY_REFRESH_SQL = f"""
    SELECT * FROM {_month_totals_sql("trade_buckets")} WHERE year(month) NOT BETWEEN 2010 AND 2015
    UNION ALL
    SELECT * FROM {_month_totals_sql(MERGED_TRADE_BUCKETS_SQL)} WHERE year(month) BETWEEN 2010 AND 2015
"""

REFRESH_CHANGED_MONTHS_SQL = daily_summary_sql(MERGED_TRADE_BUCKETS_SQL)
