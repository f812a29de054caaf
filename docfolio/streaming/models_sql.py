"""DuckDB reference query for the scores stored by ``models`` after all input is processed."""

from docfolio.plans.regression_sql import (
    PREDICTION_SQL,
    SIDE_MODELS_SQL,
    usable_trades_sql,
)

STREAM_SCORE_TRADES_SQL = f"""
    SELECT change_id, list_idx, type, total_value AS actual, {PREDICTION_SQL} AS predicted
    FROM {usable_trades_sql("(SELECT DISTINCT * FROM trade_updates)")} LEFT JOIN {SIDE_MODELS_SQL} USING (type)
"""
