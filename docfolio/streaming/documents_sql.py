"""DuckDB reference queries for the output of the ``documents`` jobs after all input is processed."""

from docfolio.plans.customers_sql import CUSTOMER_TIERS_SQL
from docfolio.plans.ingestion_sql import MERGED_TRADE_BUCKETS_SQL, transaction_items_sql

STREAM_MERGE_TRADES_SQL = transaction_items_sql(MERGED_TRADE_BUCKETS_SQL)
STREAM_APPEND_COMMENTS_SQL = "SELECT DISTINCT _id, batch_no, movie_id, name, email, text, date FROM movie_comments"
STREAM_CUSTOMER_TIERS_SQL = CUSTOMER_TIERS_SQL
