"""Forecasts of daily trade counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, explode, lit, sequence

from docfolio.jobs import job
from docfolio.operators.forecasting import forecast
from docfolio.plans.trades import daily_counts, read_trades
from docfolio.sources.database import Source
from docfolio.warehouse.store import Warehouse

HORIZON_DAYS = 30
INTERVAL_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

# Minimum number of days with trades required to fit a model for a stock or a backtest fold.
MIN_DAYS = 100


def read_daily_counts(spark: SparkSession, source: Source) -> DataFrame:
    return daily_counts(read_trades(spark, source, ["date"]))


def forecast_with_interval(counts: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return predictions with an 80% interval for each observed day and the ``horizon`` days after the last one."""
    return forecast(counts, horizon=horizon).select("ds", *INTERVAL_COLUMNS)


@job
def forecast_daily(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Publish the daily trade count forecast with an 80% prediction interval."""
    predictions = forecast_with_interval(read_daily_counts(spark, source), horizon)
    return Warehouse(spark, target).publish("forecast_daily", predictions)


@job
def forecast_components(
    spark: SparkSession, source: Source, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Decompose the daily forecast into additive trend, weekly seasonality and yearly seasonality components."""
    return forecast(read_daily_counts(spark, source), horizon=horizon).select(
        "ds", "trend", "weekly", "yearly", "yhat"
    )


@job
def forecast_per_stock(
    spark: SparkSession, source: Source, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily trade counts with a separate model for each stock that has enough history."""
    counts = daily_counts(
        read_trades(spark, source, ["date", "symbol"]).filter("stock IS NOT NULL"),
        "stock",
    )
    # Repartition explicitly: Spark sizes partitions by bytes, so this small input would fit many models per task.
    repartitioned = counts.repartition(spark.sparkContext.defaultParallelism, "stock")
    return forecast(repartitioned, ["stock"], horizon, MIN_DAYS).select(
        "stock", "ds", "y", *INTERVAL_COLUMNS
    )


@job
def forecast_backtest(
    spark: SparkSession, source: Source, horizon: int = HORIZON_DAYS, cutoffs: int = 6
) -> DataFrame:
    """Refit the daily model at historical cutoffs one horizon apart and return predicted and actual counts."""
    replicated = read_daily_counts(spark, source).withColumn(
        "steps_back", explode(sequence(lit(1), lit(cutoffs)))
    )
    last_day = F.max("ds").over(Window.partitionBy("steps_back"))
    folds = replicated.withColumn(
        "cutoff", date_sub(last_day, col("steps_back") * horizon)
    )
    is_held_out = col("ds") > col("cutoff")
    within_horizon = folds.filter(col("ds") <= date_add("cutoff", horizon))
    predictions = forecast(
        within_horizon,
        ["steps_back", "cutoff"],
        horizon=0,
        min_days=MIN_DAYS,
        held_out=is_held_out,
    )
    return predictions.filter(is_held_out).select(
        "cutoff", "ds", "y", *INTERVAL_COLUMNS
    )
