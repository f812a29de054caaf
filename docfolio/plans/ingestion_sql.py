"""DuckDB SQL reference queries for the jobs in ``ingestion``."""

from docfolio.plans.trades_sql import trades_sql


def latest_versions_sql(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY _id ORDER BY batch_no DESC) = 1)"


def _merged_sql(base_table: str, updates_table: str) -> str:
    return f"""(
        SELECT * FROM (SELECT * FROM {base_table} UNION ALL BY NAME SELECT * FROM {updates_table})
        QUALIFY row_number() OVER (PARTITION BY _id ORDER BY batch_no DESC NULLS LAST, change_id DESC) = 1
    )"""


def transaction_items_sql(table: str = "trade_buckets") -> str:
    return f"""
        SELECT _id, list_idx, account_id, date, amount, transaction_code, symbol, price, total
        FROM {trades_sql(table)}
    """


def _changes_sql(
    base_table: str, updates_table: str, columns: str, list_field: str
) -> str:
    return f"""
        WITH winners AS (
            SELECT _id, batch_no, ({columns}) AS content, coalesce(len({list_field}), 0) AS items,
                   count(*) OVER (PARTITION BY batch_no) AS rows_received
            FROM {updates_table} QUALIFY row_number() OVER (PARTITION BY _id, batch_no ORDER BY change_id DESC) = 1
        ), versions AS (
            SELECT * FROM winners
            UNION ALL BY NAME SELECT _id, ({columns}) AS content, coalesce(len({list_field}), 0) AS items FROM {base_table}
        ), steps AS (
            SELECT *, lag(content) OVER history AS earlier, lag(items) OVER history AS earlier_items
            FROM versions WINDOW history AS (PARTITION BY _id ORDER BY batch_no NULLS FIRST)
        )
        SELECT '{base_table}' AS collection, batch_no, rows_received,
               count(*) FILTER (earlier_items IS NULL) AS inserted,
               count(*) FILTER (earlier_items IS NOT NULL AND earlier IS DISTINCT FROM content) AS changed,
               count(*) FILTER (earlier_items IS NOT NULL AND earlier IS NOT DISTINCT FROM content) AS unchanged,
               CAST(sum(coalesce(earlier_items, 0)) AS BIGINT) AS child_rows_before,
               CAST(sum(items) AS BIGINT) AS child_rows_after
        FROM steps WHERE batch_no IS NOT NULL GROUP BY ALL
    """


MERGED_ACCOUNTS_SQL = _merged_sql("accounts", "account_updates")
MERGED_TRADE_BUCKETS_SQL = _merged_sql("trade_buckets", "trade_updates")
REVIEW_TAG_COUNT_SQL = "len(flatten([review.tags FOR review IN reviews]))"

INGEST_ACCOUNTS_AND_TRADES_SQL = f"""
    SELECT 'accounts' AS collection, _id, account_id, batch_no, coalesce(len(products), 0) AS child_rows
    FROM {MERGED_ACCOUNTS_SQL}
    UNION ALL
    SELECT 'trade_buckets', _id, account_id, batch_no, coalesce(len(transactions), 0) FROM {MERGED_TRADE_BUCKETS_SQL}
"""

LOAD_CHANGE_REPORT_SQL = f"""
    ({_changes_sql("accounts", "account_updates", "account_id, credit_limit, products", "products")})
    UNION ALL
    ({_changes_sql("trade_buckets", "trade_updates", "account_id, transactions", "transactions")})
"""

JOIN_ACCOUNT_PRODUCTS_SQL = """
    SELECT _id, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS list_idx, account_id, credit_limit,
           unnest(products) AS value
    FROM accounts
"""

JOIN_TRANSACTION_ITEMS_SQL = transaction_items_sql()

COMPACT_LISTING_HISTORY_SQL = """
    SELECT _id, batch_no, last_scraped, price, count(DISTINCT batch_no) OVER (PARTITION BY _id) AS versions,
           coalesce(len(reviews), 0) AS review_rows
    FROM listings
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY last_scraped DESC NULLS LAST, batch_no DESC) = 1
"""

INGEST_AND_COMPACT_SQL = f"""
    SELECT 'accounts' AS table_name, _id, -1 AS list_idx, account_id, credit_limit FROM {MERGED_ACCOUNTS_SQL}
    UNION ALL BY NAME
    SELECT 'accounts__products' AS table_name, _id, CAST(generate_subscripts(products, 1) - 1 AS INTEGER) AS list_idx,
           unnest(products) AS value
    FROM {MERGED_ACCOUNTS_SQL}
    UNION ALL BY NAME
    SELECT 'trade_buckets' AS table_name, _id, -1 AS list_idx, account_id FROM {MERGED_TRADE_BUCKETS_SQL}
    UNION ALL BY NAME
    SELECT 'trade_buckets__transactions' AS table_name, * EXCLUDE (account_id)
    FROM ({transaction_items_sql(MERGED_TRADE_BUCKETS_SQL)})
"""
