"""DuckDB reference queries for the output of the ``reports`` jobs after all input is processed."""

from docfolio.plans.ingestion_sql import MERGED_ACCOUNTS_SQL, MERGED_TRADE_BUCKETS_SQL
from docfolio.plans.products_sql import limits_by_product_sql
from docfolio.plans.trades_sql import daily_summary_sql, volume_by_side_sql

STREAM_STOCK_SUMMARY_SQL = daily_summary_sql()
STREAM_PRODUCT_REPORT_SQL = limits_by_product_sql(MERGED_ACCOUNTS_SQL)

STREAM_TOP_STOCKS_SQL = f"""
    SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY total_volume DESC, stock) AS INTEGER) AS rank_no,
           stock, total_volume
    FROM ({volume_by_side_sql(MERGED_TRADE_BUCKETS_SQL)})
    QUALIFY rank_no <= 10
"""
