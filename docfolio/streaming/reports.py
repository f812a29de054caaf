"""Streaming jobs that maintain reports by incrementally updating stored aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide, when

from docfolio.jobs import job
from docfolio.operators.frames import union_all
from docfolio.operators.normalize import with_root_ids
from docfolio.operators.ordering import top_per_group
from docfolio.operators.versions import KEY, build_changelog
from docfolio.plans.products import explode_holdings
from docfolio.plans.refresh import filter_by_months, with_month
from docfolio.plans.trades import (
    SIDES,
    SUMMARY_KEY,
    TOP_N,
    VOLUME_FIELDS,
    filter_summary_trades,
    explode_trades,
)
from docfolio.session import cached, checkpoint, run_concurrently
from docfolio.sources.database import Database
from docfolio.sources.schemas import (
    ACCOUNT_SCHEMA,
    CHANGE_METADATA_SCHEMA,
    UPDATE_COLLECTIONS,
    trade_document_schema,
)
from docfolio.streaming.feeds import Stream
from docfolio.warehouse.loading import ApplyBatch, Mode, load_tables
from docfolio.warehouse.store import Load


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    return df.groupBy(*keys).agg(
        *(F.sum(col_name).alias(col_name) for col_name in df.drop(*keys).columns)
    )


def add_to_stored_totals(
    load: Load, table: str, keys: Sequence[str], deltas_df: DataFrame
) -> DataFrame:
    """Return the totals stored in ``table`` plus ``deltas_df``, summed by ``keys``."""
    return sum_by_keys(
        union_all([deltas_df, load.table_or_empty(table, deltas_df)]), keys
    )


def documents_table_name(stream: Stream) -> str:
    return f"_documents__{stream.name}"


def consume_change_stream(
    stream: Stream, collection: str, schema: str, update_report: ApplyBatch
) -> None:
    """Load an initial snapshot of a collection, then consume its change stream.

    ``update_report`` receives a changelog with ``sign`` 1 for inserted versions and -1 for retracted ones. Current
    versions are stored with ``schema`` because a report must retract exactly what a replaced version contributed.
    """
    table = documents_table_name(stream)

    def apply_changelog(load: Load, changes_df: DataFrame) -> None:
        upserts = {
            table: with_root_ids(changes_df.filter("sign > 0").drop("sign"), load.id)
        }
        run_concurrently(
            load.spark,
            lambda: update_report(load, changes_df),
            lambda: load_tables(load, table, upserts, Mode.MERGE),
        )

    def apply_batch(load: Load, batch_df: DataFrame) -> None:
        apply_changelog(
            load,
            checkpoint(build_changelog(batch_df, load.likely_rows(table, batch_df))),
        )

    if table not in stream.warehouse.snapshot().tables:
        with stream.warehouse.load() as load:
            apply_changelog(
                load,
                stream.database.collection(collection, schema).withColumn(
                    "sign", lit(1)
                ),
            )
    stream.follow(
        UPDATE_COLLECTIONS[collection],
        apply_batch,
        f"{CHANGE_METADATA_SCHEMA}, {schema}",
    )


@job
def stream_stock_summary(
    spark: SparkSession,
    source: Database | str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the daily stock summary from a stream of trade documents, including late-arriving trades.

    The stored summary also holds each group's price sum and count to keep the mean exact. It is partitioned by month,
    and each batch reads and rewrites only the partitions it has trades for.
    """
    stream = Stream(spark, "stream_stock_summary", source, target, interval)

    def update_summary(load: Load, documents_df: DataFrame) -> None:
        metrics_df = filter_summary_trades(explode_trades(documents_df)).selectExpr(
            *SUMMARY_KEY,
            "volume AS total_volume",
            "coalesce(total_value, 0D) AS total_value",
            "1 AS transactions",
            "unit_price AS price_sum",
            "int(unit_price IS NOT NULL) AS prices",
        )
        group_keys = (*SUMMARY_KEY, "month")
        with cached(sum_by_keys(with_month(metrics_df), group_keys)) as deltas_df:
            months = [
                month for (month,) in deltas_df.select("month").distinct().collect()
            ]
            existing_df = filter_by_months(
                load.table_or_empty("running_stock_summary", deltas_df), months
            )
            totals_df = sum_by_keys(
                deltas_df.unionByName(existing_df.select(*deltas_df.columns)),
                group_keys,
            )
            totals_df = totals_df.withColumn(
                "avg_price", try_divide("price_sum", "prices")
            )
            load.replace_partitions("running_stock_summary", totals_df, "month", months)

    stream.follow("trade_buckets", update_summary, trade_document_schema())
    summary_df = stream.warehouse.table("running_stock_summary")
    return summary_df.select(
        *SUMMARY_KEY, "total_volume", "total_value", "avg_price", "transactions"
    )


@job
def stream_top_stocks(
    spark: SparkSession,
    source: Database | str,
    target: str | None = None,
    interval: str | None = None,
    count: int = TOP_N,
) -> DataFrame:
    """Publish the most bought and most sold stocks after each batch of trade changes, retracting replaced trades."""
    stream = Stream(spark, "stream_top_stocks", source, target, interval)

    def update_report(load: Load, changes_df: DataFrame) -> None:
        trades_df = filter_summary_trades(explode_trades(changes_df)).filter(
            col("type").isin(*SIDES)
        )
        deltas_df = trades_df.selectExpr(
            "stock", "type", "sign * volume AS total_volume"
        )
        totals_df = add_to_stored_totals(
            load, "running_stock_volumes", ["stock", "type"], deltas_df
        )
        totals_df = load.replace(
            "running_stock_volumes", totals_df.filter("total_volume > 0")
        )
        ranked_df = top_per_group(
            totals_df, ["type"], [desc("total_volume"), "stock"], count, "rank_no"
        )
        load.publish(
            "stock_rankings",
            ranked_df.select("type", "rank_no", "stock", "total_volume"),
        )

    consume_change_stream(
        stream, "trade_buckets", trade_document_schema(VOLUME_FIELDS), update_report
    )
    return stream.warehouse.table("stock_rankings")


@job
def stream_product_report(
    spark: SparkSession,
    source: Database | str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Publish account counts and credit limit statistics per product after each batch of account changes.

    A minimum does not support retraction, so the job stores holding counts per product and credit limit. Distinct
    accounts are recounted only among the documents that share an account ID with the batch.
    """
    stream = Stream(spark, "stream_product_report", source, target, interval)

    def update_report(load: Load, changes_df: DataFrame) -> None:
        keyed_changes_df = changes_df.filter("account_id IS NOT NULL")
        candidates_df = stream.warehouse.snapshot().likely_rows(
            documents_table_name(stream), keyed_changes_df, "account_id"
        )
        unchanged_df = candidates_df.join(
            changes_df.select(KEY), KEY, "left_anti"
        ).withColumn("sign", lit(0))
        deltas_df = _compute_product_deltas(union_all([changes_df, unchanged_df]))
        counts_df = add_to_stored_totals(
            load, "running_product_tally", ["product", "credit_limit"], deltas_df
        )
        counts_df = load.replace(
            "running_product_tally", counts_df.filter("holdings > 0 OR accounts > 0")
        )
        load.publish("product_report", _build_product_report(counts_df))

    consume_change_stream(stream, "accounts", ACCOUNT_SCHEMA, update_report)
    return stream.warehouse.table("product_report")


def _compute_product_deltas(documents_df: DataFrame) -> DataFrame:
    """Compute deltas from ``sign``: ``holdings`` per product and limit, and ``accounts`` per product (null limit)."""
    holdings_df = explode_holdings(documents_df).filter("product IS NOT NULL")
    grouped_holdings = holdings_df.groupingSets(
        [["product", "credit_limit"], ["product", "account_id"]],
        "product",
        "credit_limit",
        "account_id",
    )
    return grouped_holdings.agg(
        expr("IF(grouping(credit_limit) = 0, sum(sign), 0) AS holdings"),
        expr(
            "IF(account_id IS NULL, 0, int(any(sign >= 0)) - int(any(sign <= 0))) AS accounts"
        ),
    ).drop("account_id")


def _build_product_report(counts_df: DataFrame) -> DataFrame:
    holdings_with_limit = F.sum(when(col("credit_limit").isNotNull(), col("holdings")))
    limit_sum = F.sum(col("credit_limit").cast("double") * col("holdings"))
    return counts_df.groupBy("product").agg(
        try_divide(limit_sum, holdings_with_limit).alias("avg_credit_limit"),
        F.min("credit_limit").alias("min_limit"),
        F.max("credit_limit").alias("max_limit"),
        F.sum("accounts").alias("accounts"),
    )
