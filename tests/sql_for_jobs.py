"""Map each job whose result can be expressed in SQL to its reference query."""

from docfolio.plans import (
    cursor_loads,
    cursor_loads_sql,
    extraction,
    extraction_sql,
    ingestion,
    ingestion_sql,
    products,
    products_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    regression,
    regression_sql,
    requests,
    requests_sql,
    segments,
    segments_sql,
    trades,
    trades_sql,
)
from docfolio.streaming import (
    documents,
    documents_sql,
    models,
    models_sql,
    reports,
    reports_sql,
)

SQL_BY_JOB = {
    ingestion.ingest_accounts_and_trades: ingestion_sql.INGEST_ACCOUNTS_AND_TRADES_SQL,
    ingestion.join_account_products: ingestion_sql.JOIN_ACCOUNT_PRODUCTS_SQL,
    ingestion.join_transaction_items: ingestion_sql.JOIN_TRANSACTION_ITEMS_SQL,
    ingestion.load_change_report: ingestion_sql.LOAD_CHANGE_REPORT_SQL,
    ingestion.compact_listing_history: ingestion_sql.COMPACT_LISTING_HISTORY_SQL,
    ingestion.ingest_and_compact: ingestion_sql.INGEST_AND_COMPACT_SQL,
    publishing.load_and_publish_reports: publishing_sql.REPORT_RUNS_SQL,
    cursor_loads.load_movies_and_listings: cursor_loads_sql.LOAD_MOVIES_AND_LISTINGS_SQL,
    cursor_loads.load_comments_incremental: cursor_loads_sql.LOAD_COMMENTS_INCREMENTAL_SQL,
    cursor_loads.load_movies_since_2016: cursor_loads_sql.LOAD_MOVIES_SINCE_2016_SQL,
    cursor_loads.reconcile_movies: cursor_loads_sql.RECONCILE_MOVIES_SQL,
    cursor_loads.load_listings_append: cursor_loads_sql.LOAD_LISTINGS_APPEND_SQL,
    cursor_loads.incremental_backward: cursor_loads_sql.INCREMENTAL_BACKWARD_SQL,
    cursor_loads.recover_late_comments: cursor_loads_sql.RECOVER_LATE_COMMENTS_SQL,
    cursor_loads.load_in_limited_runs: cursor_loads_sql.LOAD_IN_LIMITED_RUNS_SQL,
    extraction.backfill_comments_window: extraction_sql.BACKFILL_COMMENTS_WINDOW_SQL,
    extraction.extract_comments_chunked: extraction_sql.EXTRACT_COMMENTS_CHUNKED_SQL,
    extraction.extract_trades_by_cursor: extraction_sql.EXTRACT_TRADES_BY_CURSOR_SQL,
    extraction.filter_source: extraction_sql.FILTER_SOURCE_SQL,
    extraction.project_include: extraction_sql.PROJECT_INCLUDE_SQL,
    extraction.project_exclude: extraction_sql.PROJECT_EXCLUDE_SQL,
    extraction.extract_ordered_backward: extraction_sql.EXTRACT_ORDERED_BACKWARD_SQL,
    extraction.limit_per_collection: extraction_sql.LIMIT_PER_COLLECTION_SQL,
    trades.cleaned_transactions: trades_sql.CLEANED_TRANSACTIONS_SQL,
    trades.stock_summary_by_date: trades_sql.STOCK_SUMMARY_BY_DATE_SQL,
    trades.top_selling_stocks: trades_sql.TOP_SELLING_STOCKS_SQL,
    trades.top_buying_stocks: trades_sql.TOP_BUYING_STOCKS_SQL,
    trades.cast_numeric: trades_sql.CAST_NUMERIC_SQL,
    trades.stock_volume_by_side: trades_sql.STOCK_VOLUME_BY_SIDE_SQL,
    trades.account_activity: trades_sql.ACCOUNT_ACTIVITY_SQL,
    trades.daily_transaction_counts: trades_sql.DAILY_TRANSACTION_COUNTS_SQL,
    quality.trade_quality_report: quality_sql.TRADE_QUALITY_REPORT_SQL,
    products.accounts_flattened_products: products_sql.ACCOUNTS_FLATTENED_PRODUCTS_SQL,
    products.product_distribution: products_sql.PRODUCT_DISTRIBUTION_SQL,
    products.average_limit_by_product: products_sql.AVERAGE_LIMIT_BY_PRODUCT_SQL,
    products.top_products: products_sql.TOP_PRODUCTS_SQL,
    products.trading_by_product: products_sql.TRADING_BY_PRODUCT_SQL,
    segments.account_transaction_features: segments_sql.ACCOUNT_TRANSACTION_FEATURES_SQL,
    segments.standardized_features: segments_sql.STANDARDIZED_FEATURES_SQL,
    regression.regression_features: regression_sql.REGRESSION_FEATURES_SQL,
    regression.regression_per_type_temporal: regression_sql.REGRESSION_PER_TYPE_TEMPORAL_SQL,
    regression.regression_predictions: regression_sql.REGRESSION_PREDICTIONS_SQL,
    regression.regression_per_stock: regression_sql.REGRESSION_PER_STOCK_SQL,
    regression.regression_walk_forward: regression_sql.REGRESSION_WALK_FORWARD_SQL,
    refresh.monthly_refresh: refresh_sql.MONTHLY_REFRESH_SQL,
    refresh.refresh_changed_months: refresh_sql.REFRESH_CHANGED_MONTHS_SQL,
    requests.parse_requests: requests_sql.PARSE_REQUESTS_SQL,
    requests.changed_files: requests_sql.CHANGED_FILES_SQL,
    documents.stream_merge_trades: documents_sql.STREAM_MERGE_TRADES_SQL,
    documents.stream_append_comments: documents_sql.STREAM_APPEND_COMMENTS_SQL,
    documents.stream_customer_tiers: documents_sql.STREAM_CUSTOMER_TIERS_SQL,
    reports.stream_stock_summary: reports_sql.STREAM_STOCK_SUMMARY_SQL,
    reports.stream_top_stocks: reports_sql.STREAM_TOP_STOCKS_SQL,
    reports.stream_product_report: reports_sql.STREAM_PRODUCT_REPORT_SQL,
    models.stream_score_trades: models_sql.STREAM_SCORE_TRADES_SQL,
}
