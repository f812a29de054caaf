"""Product reports: account counts, credit limits and trading activity per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_distinct, desc, explode, lit

from docfolio.functions.text import strip
from docfolio.jobs import job
from docfolio.operators.frames import with_columns_evaluated_once
from docfolio.operators.links import join_children
from docfolio.plans.trades import SIDES, TOP_N, read_trades
from docfolio.sources.database import Source, read_collection
from docfolio.warehouse.store import Snapshot, Warehouse

HOLDING_COLUMNS = ("account_id", "credit_limit", "product")


def explode_holdings(accounts: DataFrame) -> DataFrame:
    """Explode accounts to one row per ``product``, trimming its whitespace and keeping the other account fields."""
    return _normalize_holdings(
        accounts.withColumn("value", explode("products")).drop("products")
    )


def read_stored_holdings(snapshot: Snapshot) -> DataFrame:
    """Return the same rows as ``explode_holdings``, read from a warehouse snapshot."""
    return _normalize_holdings(
        join_children(snapshot.table("accounts"), snapshot.table("accounts__products"))
    )


def _normalize_holdings(raw_holdings: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(raw_holdings, product=strip(col("value"))).drop(
        "value"
    )


def count_accounts_by_product(holdings: DataFrame) -> DataFrame:
    """Return the exact distinct account count per product, in descending order.

    Spark partitions the distinct count by both product and account, so a widely held product does not cause skew.
    """
    by_product = holdings.filter("product IS NOT NULL").groupBy("product")
    return sort_by_popularity(
        by_product.agg(count_distinct("account_id").alias("num_accounts"))
    )


def sort_by_popularity(counts: DataFrame) -> DataFrame:
    return counts.orderBy(desc("num_accounts"), "product")


def aggregate_limits_by_product(holdings: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum credit limit and distinct account count over each product's holdings."""
    return (
        holdings.filter("product IS NOT NULL")
        .groupBy("product")
        .agg(
            avg("credit_limit").alias("avg_credit_limit"),
            F.min("credit_limit").alias("min_limit"),
            F.max("credit_limit").alias("max_limit"),
            count_distinct("account_id").alias("accounts"),
        )
    )


@job
def accounts_flattened_products(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten accounts to one row per product held, with the credit limit."""
    return explode_holdings(read_collection(spark, source, "accounts")).select(
        *HOLDING_COLUMNS
    )


@job
def product_distribution(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the distinct account count per product, in descending order."""
    counts = count_accounts_by_product(accounts_flattened_products(spark, source))
    return sort_by_popularity(
        Warehouse(spark, target).publish("product_distribution", counts)
    )


@job
def average_limit_by_product(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the mean, minimum and maximum credit limit and the account count per product."""
    limit_stats = aggregate_limits_by_product(
        accounts_flattened_products(spark, source)
    )
    return Warehouse(spark, target).publish("average_limit_by_product", limit_stats)


@job
def top_products(
    spark: SparkSession, source: Source, target: str | None = None, count: int = TOP_N
) -> DataFrame:
    """Publish the product distribution and return the top ``count`` products by number of accounts."""
    return product_distribution(spark, source, target).limit(count)


@job
def trading_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate buy and sell activity by product. A trade counts once for each product its account holds.

    Trades are pre-aggregated by account and side to avoid join skew: each account contributes at most two rows.
    """
    holdings = (
        accounts_flattened_products(spark, source)
        .select("account_id", "product")
        .dropna()
        .distinct()
    )
    trades = read_trades(spark, source, ["amount", "transaction_code", "total"])
    account_totals = (
        trades.filter((col("volume") > 0) & col("type").isin(*SIDES))
        .groupBy("account_id", "type")
        .agg(
            F.count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            F.sum("total_value").alias("value"),
        )
    )
    return (
        holdings.join(account_totals, "account_id")
        .groupBy("product", "type")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("total_volume"),
            coalesce(F.sum("value"), lit(0.0)).alias("total_value"),
        )
    )
