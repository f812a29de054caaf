"""DuckDB reference query for the job in ``quality``."""

from docfolio.plans.trades_sql import trades_sql

TRADE_QUALITY_REPORT_SQL = f"""
    WITH rules AS (
        SELECT unnest(['all_trades', 'null_account', 'unknown_account', 'null_date', 'null_symbol',
                       'amount_not_positive', 'other_side', 'bad_price', 'bad_total']) AS rule
    ), met AS (
        SELECT _id, unnest([
            'all_trades',
            CASE WHEN account_id IS NULL THEN 'null_account' END,
            CASE WHEN account_id IS NOT NULL AND known_id IS NULL THEN 'unknown_account' END,
            CASE WHEN date IS NULL THEN 'null_date' END,
            CASE WHEN symbol IS NULL THEN 'null_symbol' END,
            CASE WHEN coalesce(amount, 0) <= 0 THEN 'amount_not_positive' END,
            CASE WHEN coalesce(type, '') NOT IN ('buy', 'sell') THEN 'other_side' END,
            CASE WHEN unit_price IS NULL THEN 'bad_price' END,
            CASE WHEN total_value IS NULL THEN 'bad_total' END
        ]) AS rule
        FROM {trades_sql()} LEFT JOIN (SELECT DISTINCT account_id AS known_id FROM accounts) ON account_id = known_id
    )
    SELECT rule, count(_id) AS trades, count(DISTINCT _id) AS documents
    FROM rules LEFT JOIN met USING (rule) GROUP BY ALL
"""
