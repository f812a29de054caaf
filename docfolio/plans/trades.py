"""Trade reports: typed trades, daily stock summaries, rankings and account totals."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    lower,
    posexplode,
)

from docfolio.functions.dates import utc_day
from docfolio.functions.numbers import abbreviate_number, decimal_value, round_to_long
from docfolio.jobs import job
from docfolio.operators.joins import hint_hash_join
from docfolio.operators.links import join_children
from docfolio.operators.normalize import ROW_ID
from docfolio.sources.database import Source, read_collection
from docfolio.sources.schemas import TRADE_FIELDS, trade_document_schema
from docfolio.warehouse.store import Snapshot, Warehouse

log = logging.getLogger(__name__)

SIDES = ("buy", "sell")
TOP_N = 10
SUMMARY_KEY = ("transaction_date", "stock", "type")
CLEANED_COLUMNS = (
    "account_id",
    "transaction_date",
    "type",
    "stock",
    "volume",
    "unit_price",
    "total_value",
)

# Trade fields required by each type of report.
VOLUME_FIELDS = ("date", "amount", "transaction_code", "symbol")
ACTIVITY_FIELDS = ("amount", "price", "total")

# Maps each raw trade field to its report column name and conversion function.
TYPED_COLUMNS = {
    "date": ("transaction_date", utc_day),
    "amount": ("volume", lambda amount: amount),
    "transaction_code": ("type", lower),
    "symbol": ("stock", lambda symbol: symbol),
    "price": ("unit_price", decimal_value),
    "total": ("total_value", decimal_value),
}

# Predicates matching non-null strings that cannot be parsed as a finite decimal number.
MALFORMED_CONDITIONS = {
    "price": "price IS NOT NULL AND unit_price IS NULL",
    "total": "total IS NOT NULL AND total_value IS NULL",
}


def with_typed_columns(trades: DataFrame) -> DataFrame:
    """Add the typed column for each trade field that is present."""
    conversions = {
        field: spec for field, spec in TYPED_COLUMNS.items() if field in trades.columns
    }
    return trades.withColumns(
        {name: convert(col(field)) for field, (name, convert) in conversions.items()}
    )


def explode_trades(documents_df: DataFrame) -> DataFrame:
    """Explode documents into one row per trade, with raw and typed columns, the array index and the parent fields.

    This returns the same rows as joining the stored parent and child tables, but without a shuffle.
    """
    parent_columns = documents_df.drop("transactions").columns
    exploded_df = documents_df.select(
        *parent_columns, posexplode("transactions").alias("list_idx", "trade")
    )
    return with_typed_columns(
        exploded_df.select(*parent_columns, "list_idx", "trade.*")
    )


def read_trades(
    spark: SparkSession, source: Source, fields: Iterable[str] = TRADE_FIELDS
) -> DataFrame:
    """Read trades from the source database, pruning the trade struct to the given fields."""
    return explode_trades(
        read_collection(spark, source, "trade_buckets", trade_document_schema(fields))
    )


def read_stored_trades(snapshot: Snapshot) -> DataFrame:
    """Read the same rows as ``read_trades`` from a warehouse snapshot.

    Types are converted before the join to the parent documents, so reports shuffle numbers instead of strings.
    """
    trades = with_typed_columns(snapshot.table("trade_buckets__transactions"))
    documents_df = snapshot.table("trade_buckets").drop(
        *(name for name, _ in TYPED_COLUMNS.values())
    )
    return join_children(
        hint_hash_join(documents_df, ROW_ID, snapshot.stored_bytes("trade_buckets")),
        trades,
    )


def clean(trades: DataFrame) -> DataFrame:
    """Filter to trades with a positive volume and select ``CLEANED_COLUMNS``."""
    return trades.filter("volume > 0").select(*CLEANED_COLUMNS)


def filter_summary_trades(trades: DataFrame) -> DataFrame:
    """Filter to trades eligible for the daily summary: positive volume and non-null date, stock and type."""
    return trades.filter(
        "volume > 0 AND transaction_date IS NOT NULL AND stock IS NOT NULL AND type IS NOT NULL"
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Aggregate volume, value, unweighted mean price and trade count by date, stock and type."""
    return (
        filter_summary_trades(trades)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.sum("volume").alias("total_volume"),
            coalesce(F.sum("total_value"), lit(0.0)).alias("total_value"),
            avg("unit_price").alias("avg_price"),
            F.count("*").alias("transactions"),
        )
    )


def aggregate_volume_by_side(
    df: DataFrame, volume_col: str = "total_volume"
) -> DataFrame:
    """Sum buy and sell volume per stock, from summary rows or, with ``volume_col="volume"``, from trades."""
    return (
        df.filter(col("type").isin(*SIDES))
        .groupBy("stock", "type")
        .agg(F.sum(volume_col).alias("total_volume"))
    )


def get_top_stocks(summary_df: DataFrame, side: str, count: int = TOP_N) -> DataFrame:
    """Return the top stocks by volume for the given side, with a chart label. Ties are broken by stock symbol."""
    volumes_df = aggregate_volume_by_side(summary_df.filter(col("type") == side))
    top_stocks_df = volumes_df.orderBy(desc("total_volume"), "stock").limit(count)
    return top_stocks_df.select(
        "stock", "total_volume", abbreviate_number(col("total_volume")).alias("label")
    )


def aggregate_account_activity(trades: DataFrame) -> DataFrame:
    """Aggregate all trades by account. Partial aggregation before the shuffle handles skewed accounts."""
    return trades.groupBy("account_id").agg(
        F.count("*").alias("num_transactions"),
        F.sum("volume").alias("total_volume"),
        F.sum("total_value").alias("total_value"),
        avg("unit_price").alias("avg_price"),
    )


def daily_counts(trades: DataFrame, *keys: str) -> DataFrame:
    """Count trades (``y``) per day (``ds``), omitting days with no trades. Null dates form their own group."""
    return trades.groupBy(*keys, col("transaction_date").alias("ds")).agg(
        F.count("*").alias("y")
    )


@job
def cleaned_transactions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the typed trades that have a positive volume.

    Malformed numeric strings become null. They are counted in the same pass, and the counts are logged and saved in
    the load state as ``malformed_values``.
    """
    observation = Observation()
    metrics = [
        count_if(expr(condition)).alias(field)
        for field, condition in MALFORMED_CONDITIONS.items()
    ]
    trades = read_trades(spark, source).observe(observation, *metrics)
    with Warehouse(spark, target).load() as load:
        cleaned_df = load.replace("cleaned_transactions", clean(trades))
        counts = load.state["malformed_values"] = observation.get
    level = logging.WARNING if any(counts.values()) else logging.INFO
    log.log(
        level,
        "%d prices and %d totals are malformed and count as null",
        counts["price"],
        counts["total"],
    )
    return cleaned_df


@job
def cast_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each trade's price to a double and round its total to a long, flagging malformed values."""
    return read_trades(spark, source, ["price", "total"]).select(
        "_id",
        "list_idx",
        "unit_price",
        round_to_long(col("total")).alias("total_whole"),
        greatest(*map(expr, MALFORMED_CONDITIONS.values())).alias("malformed"),
    )


@job
def stock_summary_by_date(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish volume, value, mean price and trade count by date, stock and trade type."""
    return Warehouse(spark, target).publish(
        "stock_summary_by_date", daily_summary(read_trades(spark, source))
    )


@job
def top_selling_stocks(
    spark: SparkSession, source: Source, target: str | None = None, count: int = TOP_N
) -> DataFrame:
    """Publish the daily summary and rank the stocks in it by shares sold."""
    return get_top_stocks(stock_summary_by_date(spark, source, target), "sell", count)


@job
def top_buying_stocks(
    spark: SparkSession, source: Source, target: str | None = None, count: int = TOP_N
) -> DataFrame:
    """Publish the daily summary and rank the stocks in it by shares bought."""
    return get_top_stocks(stock_summary_by_date(spark, source, target), "buy", count)


@job
def stock_volume_by_side(spark: SparkSession, source: Source) -> DataFrame:
    """Sum buy and sell volume per stock over the trades eligible for the daily summary."""
    return aggregate_volume_by_side(
        filter_summary_trades(read_trades(spark, source, VOLUME_FIELDS)), "volume"
    )


@job
def account_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate trade count, volume, value and mean price per account across all its documents, without filtering."""
    return aggregate_account_activity(read_trades(spark, source, ACTIVITY_FIELDS))


@job
def daily_transaction_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count trades per UTC day, sorted by date. This is the input time series for the forecast."""
    return daily_counts(read_trades(spark, source, ["date"])).orderBy(
        asc_nulls_last("ds")
    )
