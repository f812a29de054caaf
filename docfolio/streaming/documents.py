"""Streaming jobs that load documents into normalized parent and child tables."""

from pyspark.sql import DataFrame, SparkSession

from docfolio.jobs import job
from docfolio.operators.links import count_children, join_children
from docfolio.operators.versions import KEY, get_newer_versions
from docfolio.plans.customers import CUSTOMER_SCHEMA, EXPORT, TEXT
from docfolio.plans.ingestion import load_missing_collections
from docfolio.plans.trades import read_stored_trades
from docfolio.session import cached
from docfolio.sources.database import Database
from docfolio.sources.schemas import TRADE_FIELDS
from docfolio.streaming.feeds import Stream
from docfolio.warehouse.json_loading import load_declared
from docfolio.warehouse.loading import Mode, load_documents
from docfolio.warehouse.store import Load


@job
def stream_merge_trades(
    spark: SparkSession,
    source: Database | str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert a stream of changed trade documents into the trade tables and return the stored trades.

    Each document is stored with its version, so late or duplicate updates never overwrite a newer version.
    """
    stream = Stream(spark, "stream_merge_trades", source, target, interval)
    load_missing_collections(stream.warehouse, stream.database, ["trade_buckets"])

    def merge_batch(load: Load, batch_df: DataFrame) -> None:
        with cached(
            get_newer_versions(batch_df, load.likely_rows("trade_buckets", batch_df))
        ) as documents_df:
            load_documents(load, "trade_buckets", documents_df, Mode.MERGE)

    stream.follow("trade_updates", merge_batch)
    return read_stored_trades(stream.warehouse.snapshot()).select(
        KEY, "list_idx", "account_id", *TRADE_FIELDS
    )


@job
def stream_append_comments(
    spark: SparkSession,
    source: Database | str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each streamed comment version to ``comment_history`` exactly once, even if late or duplicated."""
    stream = Stream(spark, "stream_append_comments", source, target, interval)

    def append_batch(load: Load, batch_df: DataFrame) -> None:
        load.append("comment_history", batch_df)

    stream.follow("movie_comments", append_batch, unique_by=[KEY, "batch_no"])
    return stream.warehouse.table("comment_history")


@job
def stream_customer_tiers(
    spark: SparkSession,
    source: Database | str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate and convert streamed customer lines, append them to normalized tables, and return the stored tiers."""
    stream = Stream(spark, "stream_customer_tiers", source, target, interval)
    stream.follow(
        EXPORT,
        lambda load, df: load_declared(
            load, "customer_lines", df, TEXT, Mode.APPEND, CUSTOMER_SCHEMA
        ),
    )
    snapshot = stream.warehouse.snapshot()
    benefits_df = snapshot.table("customer_lines__tiers__benefits")
    tiers_df = count_children(
        snapshot.table("customer_lines__tiers"), benefit_rows=benefits_df
    )
    return join_children(snapshot.table("customer_lines"), tiers_df).select(
        "line_id", "list_idx", KEY, "tier_name", "since", "benefit_rows"
    )
