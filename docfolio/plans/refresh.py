"""Incremental refresh of result tables partitioned by month."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, zeroifnull

from docfolio.functions.dates import month_start, month_range, utc_day
from docfolio.jobs import job
from docfolio.operators.frames import step_numbers, union_all
from docfolio.operators.normalize import LOAD_ID, ROOT_ID, ROW_ID, with_root_ids
from docfolio.operators.versions import KEY, current
from docfolio.plans.regression import feature_table
from docfolio.plans.trades import (
    CLEANED_COLUMNS,
    clean,
    daily_counts,
    daily_summary,
    explode_trades,
)
from docfolio.session import cached, run_concurrently
from docfolio.sources.database import Source, read_collection
from docfolio.warehouse.loading import Mode, for_each_batch, load_tables
from docfolio.warehouse.store import Load, Snapshot, Warehouse

COUNTS_TABLE = "daily_transaction_counts_by_month"
CLEANED_TABLE = "cleaned_transactions_by_month"
FEATURES_TABLE = "regression_features_by_month"
SUMMARY_TABLE = "stock_summary_by_month"
CURRENT_SUMMARY_TABLE = "current_stock_summary"

# Trade document tables: ``REFRESHED`` feeds the first four results, and ``DOCUMENTS`` feeds ``CURRENT_SUMMARY_TABLE``.
REFRESHED = "refreshed_documents"
DOCUMENTS = "summary_documents"

# Maps each result table to the transform that builds it from trades and to its date column.
MONTHLY_TABLE_SPECS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    COUNTS_TABLE: (daily_counts, "ds"),
    CLEANED_TABLE: (clean, "transaction_date"),
    FEATURES_TABLE: (feature_table, "transaction_date"),
    SUMMARY_TABLE: (daily_summary, "transaction_date"),
    CURRENT_SUMMARY_TABLE: (daily_summary, "transaction_date"),
}


def trades_table_name(documents_table: str) -> str:
    return f"{documents_table}__transactions"


def with_month(df: DataFrame, date_column: str = "transaction_date") -> DataFrame:
    return df.withColumn("month", month_start(col(date_column)))


def filter_by_months(trades: DataFrame, months: Sequence[date] | None) -> DataFrame:
    """Filter trades to the given months, or to all months if None. Trades with a null ``month`` are always dropped."""
    return trades.filter(
        col("month").isNotNull() if months is None else col("month").isin(list(months))
    )


def rebuild_months(
    load: Load, result: str, trades: DataFrame, months: Sequence[date] | None = None
) -> None:
    """Overwrite the given month partitions of ``result`` (all by default). ``trades`` must have a ``month`` column."""
    transform, date_column = MONTHLY_TABLE_SPECS[result]
    load.replace_partitions(
        result,
        with_month(transform(filter_by_months(trades, months)), date_column),
        "month",
        months,
    )


@job
def monthly_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: str = "2010-01",
    last: str = "2015-12",
) -> DataFrame:
    """Rebuild only the month partitions ``first`` through ``last`` of the date-keyed tables from the updated trades.

    An empty target is first backfilled with all months of the initial extract. Typed trades are stored by month, so
    later refreshes read only new update batches and the trades in the requested months. Returns the totals per month.
    """
    warehouse = Warehouse(spark, target)
    months = month_range(first, last)

    def rebuild_tables(load: Load, target_months: Sequence[date] | None) -> None:
        trades = load.table(trades_table_name(REFRESHED))
        tables = (COUNTS_TABLE, CLEANED_TABLE, FEATURES_TABLE, SUMMARY_TABLE)
        run_concurrently(
            spark,
            *(
                partial(rebuild_months, load, table, trades, target_months)
                for table in tables
            ),
        )

    if COUNTS_TABLE not in warehouse.snapshot().tables:
        with warehouse.load() as load:
            _merge_documents(
                load, REFRESHED, read_collection(spark, source, "trade_buckets")
            )
            rebuild_tables(load, None)
    with warehouse.load() as load:
        updates = read_collection(spark, source, "trade_updates")
        if new_batches := step_numbers(
            updates, "batch_no", after=load.progress.get(REFRESHED)
        ):
            with cached(
                current(
                    updates.filter(
                        col("batch_no").between(new_batches[0], new_batches[-1])
                    )
                )
            ) as documents:
                _merge_documents(load, REFRESHED, documents)
            load.progress[REFRESHED] = new_batches[-1]
        rebuild_tables(load, months)
    return _aggregate_monthly_totals(warehouse.snapshot())


def _aggregate_monthly_totals(snapshot: Snapshot) -> DataFrame:
    metrics = union_all(
        [
            snapshot.table(COUNTS_TABLE).selectExpr("month", "y AS trades"),
            snapshot.table(CLEANED_TABLE).selectExpr("month", "1 AS cleaned_rows"),
            snapshot.table(FEATURES_TABLE).selectExpr("month", "1 AS regression_rows"),
            snapshot.table(SUMMARY_TABLE).selectExpr(
                "month", "1 AS summary_rows", "total_volume"
            ),
        ]
    )
    return metrics.groupBy("month").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:])
    )


@job
def refresh_changed_months(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the daily stock summary: merge each batch of trades and rebuild only the affected months.

    Each batch's merge and rebuild commit atomically, so an interrupted run resumes at the first uncommitted batch.
    """
    warehouse = Warehouse(spark, target)
    if CURRENT_SUMMARY_TABLE not in warehouse.snapshot().tables:
        with warehouse.load() as load:
            _merge_documents(
                load, DOCUMENTS, read_collection(spark, source, "trade_buckets")
            )
            rebuild_months(
                load, CURRENT_SUMMARY_TABLE, load.table(trades_table_name(DOCUMENTS))
            )
    for_each_batch(
        warehouse,
        CURRENT_SUMMARY_TABLE,
        read_collection(spark, source, "trade_updates"),
        _merge_and_rebuild,
    )
    return warehouse.table(CURRENT_SUMMARY_TABLE).drop("month")


def _merge_and_rebuild(load: Load, batch: DataFrame) -> None:
    with cached(current(batch)) as documents:
        old_versions = load.likely_rows(DOCUMENTS, documents).join(
            documents, KEY, "left_semi"
        )
        affected_months = (
            union_all([old_versions, _with_months(documents)])
            .select(explode("months"))
            .dropna()
            .distinct()
        )
        months, _ = run_concurrently(
            load.spark,
            affected_months.collect,
            lambda: _merge_documents(load, DOCUMENTS, documents),
        )
    if months:
        rebuild_months(
            load,
            CURRENT_SUMMARY_TABLE,
            load.table(trades_table_name(DOCUMENTS)),
            [month for (month,) in months],
        )


def _merge_documents(load: Load, table: str, documents: DataFrame) -> None:
    """Upsert documents in a layout optimized for partition rebuilds.

    Each document stores its months, so the months of a replaced version can be found without scanning trades. Trades
    are typed and clustered by month, so reads can use Parquet statistics to skip unrelated months.
    """
    root_rows = with_root_ids(documents, load.id)
    trades = with_month(
        explode_trades(root_rows).select(
            col(ROW_ID).alias(ROOT_ID), LOAD_ID, *CLEANED_COLUMNS
        )
    )
    load.create(trades_table_name(table), root=table, cluster_by="month")
    load_tables(
        load,
        table,
        {table: _with_months(root_rows), trades_table_name(table): trades},
        Mode.MERGE,
    )


def _with_months(documents: DataFrame) -> DataFrame:
    months = F.transform(
        "transactions.date", lambda timestamp: month_start(utc_day(timestamp))
    )
    return documents.withColumn("months", array_distinct(months)).drop("transactions")
