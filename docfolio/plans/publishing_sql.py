"""DuckDB reference query for the job in ``publishing``."""

from docfolio.plans.products_sql import PRODUCT_SQL
from docfolio.plans.trades_sql import trades_sql


def _snapshots_by_run_sql(base_table: str, updates_table: str) -> str:
    return f"""(
        SELECT run_no, versions.* FROM runs
        JOIN (SELECT * FROM {base_table} UNION ALL BY NAME SELECT * FROM {updates_table}) AS versions
          ON batch_no IS NULL OR batch_no <= last_batch
        QUALIFY row_number() OVER (PARTITION BY run_no, _id ORDER BY batch_no DESC NULLS LAST, change_id DESC) = 1
    )"""


REPORT_RUNS_SQL = f"""
    WITH runs AS (
        SELECT CAST(row_number() OVER (ORDER BY batch_no NULLS FIRST) - 1 AS INTEGER) AS run_no, batch_no AS last_batch
        FROM (SELECT batch_no FROM account_updates UNION SELECT batch_no FROM trade_updates UNION SELECT NULL)
    ), summary AS (
        SELECT run_no, transaction_date, stock, type, sum(volume) AS total
        FROM {trades_sql(_snapshots_by_run_sql("trade_buckets", "trade_updates"))}
        WHERE volume > 0 AND transaction_date IS NOT NULL AND stock IS NOT NULL AND type IS NOT NULL GROUP BY ALL
    ), rankings AS (
        SELECT * FROM (SELECT run_no, stock, type, sum(total) AS total FROM summary GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY run_no, type ORDER BY total DESC) <= 10
    ), products AS (
        SELECT run_no, product, count(DISTINCT account_id) AS total
        FROM (SELECT run_no, account_id, {PRODUCT_SQL} FROM {_snapshots_by_run_sql("accounts", "account_updates")})
        WHERE product IS NOT NULL GROUP BY ALL
    ), published AS (
        SELECT run_no, 'stock_summary_by_date' AS report, total FROM runs LEFT JOIN summary USING (run_no)
        UNION ALL SELECT run_no, 'top_selling_stocks', total
        FROM runs LEFT JOIN (FROM rankings WHERE type = 'sell') USING (run_no)
        UNION ALL SELECT run_no, 'top_buying_stocks', total
        FROM runs LEFT JOIN (FROM rankings WHERE type = 'buy') USING (run_no)
        UNION ALL SELECT run_no, unnest(['product_distribution', 'average_limit_by_product']), total
        FROM runs LEFT JOIN products USING (run_no)
        UNION ALL SELECT run_no, 'top_products', total FROM runs LEFT JOIN products USING (run_no)
        QUALIFY row_number() OVER (PARTITION BY run_no ORDER BY total DESC) <= 10
    )
    SELECT run_no, report, count(total) AS row_count, CAST(coalesce(sum(total), 0) AS BIGINT) AS total
    FROM published GROUP BY run_no, report
"""
