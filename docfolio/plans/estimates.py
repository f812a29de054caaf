"""Approximate reports and samples, for cases where an exact result would shuffle every account or trade."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    date_format,
    explode,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
)

from docfolio.jobs import job
from docfolio.operators.sampling import sample_per_group
from docfolio.operators.sketches import distinct_estimate, heavy_hitters
from docfolio.plans.products import accounts_flattened_products
from docfolio.plans.regression import CUTOFF, SEED, predict_after_cutoff
from docfolio.plans.trades import SIDES, read_trades
from docfolio.sources.database import Source
from docfolio.warehouse.store import Warehouse

# HyperLogLog sketches with 2^16 and 2^13 registers have standard errors of 0.4% and 1.2%.
PRODUCT_SKETCH_BITS = 16
MONTHLY_SKETCH_BITS = 13

PERCENTS = (1, 10, 25, 50, 75, 90, 99)

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1_000


@job
def approx_product_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct account count per product in bounded memory."""
    holdings = accounts_flattened_products(spark, source).filter("product IS NOT NULL")
    sketch = hll_sketch_agg("account_id", PRODUCT_SKETCH_BITS)
    return holdings.groupBy("product").agg(
        distinct_estimate(sketch).alias("num_accounts")
    )


def build_monthly_sketches(trades: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active accounts per stock and month."""
    valid_trades = trades.filter("volume > 0").dropna(
        subset=["account_id", "stock", "transaction_date"]
    )
    by_month = valid_trades.groupBy(
        "stock", trunc("transaction_date", "month").alias("month")
    )
    return by_month.agg(
        hll_sketch_agg("account_id", MONTHLY_SKETCH_BITS).alias("sketch")
    )


def estimate_accounts_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct accounts per stock by month, by year and overall (``all``)."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    by_period = sketches.withColumn("period", explode(periods)).groupBy(
        "stock", "period"
    )
    return by_period.agg(distinct_estimate(hll_union_agg("sketch")).alias("accounts"))


@job
def approx_active_accounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store monthly sketches of active accounts per stock and return monthly, yearly and overall estimates."""
    sketches = build_monthly_sketches(
        read_trades(spark, source, ["date", "amount", "symbol"])
    )
    with Warehouse(spark, target).load() as load:
        return estimate_accounts_by_period(
            load.replace("active_account_sketches", sketches)
        )


@job
def approx_heavy_traders(
    spark: SparkSession, source: Source, share: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Find (account, stock) pairs with at least ``share`` of a trade side's volume, within tolerance ``error``."""
    trades = read_trades(spark, source, ["amount", "transaction_code", "symbol"])
    valid_trades = trades.filter(
        "volume > 0 AND account_id IS NOT NULL AND stock IS NOT NULL"
    )
    heavy_traders = heavy_hitters(
        valid_trades, "type", SIDES, ["account_id", "stock"], "volume", share, error
    )
    return heavy_traders.withColumnRenamed("volume", "total_volume")


@job
def approx_residual_quantiles(
    spark: SparkSession, source: Source, cutoff: str | date = CUTOFF
) -> DataFrame:
    """Compute approximate percentiles of the trade value model's residuals after the cutoff, per trade side."""
    predictions = predict_after_cutoff(spark, source, cutoff).filter(
        "predicted IS NOT NULL"
    )
    probabilities = [percent / 100 for percent in PERCENTS]
    quantiles = percentile_approx(
        col("actual") - col("predicted"), probabilities, QUANTILE_ACCURACY
    )
    by_side = (
        predictions.groupBy("type")
        .agg(quantiles.alias("residual"))
        .withColumn("percent", lit(list(PERCENTS)))
    )
    return by_side.select("type", inline(arrays_zip("percent", "residual")))


@job
def sample_predictions(
    spark: SparkSession,
    source: Source,
    size: int = 1_000,
    seed: int = SEED,
    cutoff: str | date = CUTOFF,
) -> DataFrame:
    """Draw a uniform, reproducible sample of actual and predicted values per trade side, for plotting."""
    predictions = predict_after_cutoff(spark, source, cutoff).select(
        "_id", "list_idx", "type", "actual", "predicted"
    )
    return sample_per_group(predictions, "type", ["_id", "list_idx"], size, seed)
