"""Linear regression models that predict a trade's value from its volume and unit price."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when, year

from docfolio.functions.values import deterministic_uniform
from docfolio.jobs import job
from docfolio.operators.frames import (
    create_small_dataframe,
    union_all,
    with_columns_evaluated_once,
)
from docfolio.operators.least_squares import LinearModel
from docfolio.plans.trades import SIDES, read_trades
from docfolio.session import run_concurrently, staged
from docfolio.sources.database import Source
from docfolio.warehouse.store import Load, Warehouse

VALUE_MODEL = LinearModel("volume", "unit_price", target="total_value")
MODEL_FIELDS = ("date", "amount", "transaction_code", "price", "total")
FEATURE_COLUMNS = (
    "account_id",
    "transaction_date",
    "type",
    "volume",
    "unit_price",
    "total_value",
)
RESULT_COLUMNS = (*VALUE_MODEL.coefficients, "mse", "r2")

SEED = 42
TEST_SHARE = 0.2
CUTOFF = "2015-12-31"

# Minimum training set size and collinearity threshold for the per-stock and per-year models.
MIN_TRAIN_ROWS = 30
MAX_CORRELATION_SQUARED = 0.999999


def filter_usable_trades(trades: DataFrame) -> DataFrame:
    """Return the buys and sells with no nulls in ``FEATURE_COLUMNS``. Zero and negative volumes are kept."""
    buys_and_sells = trades.filter(
        f"type IN {SIDES} AND account_id IS NOT NULL AND transaction_date IS NOT NULL AND volume IS NOT NULL"
    )
    parsed = with_columns_evaluated_once(
        buys_and_sells, _price=col("unit_price"), _total=col("total_value")
    )
    non_null = parsed.filter("_price IS NOT NULL AND _total IS NOT NULL").drop(
        "unit_price", "total_value"
    )
    renamed = non_null.withColumnsRenamed(
        {"_price": "unit_price", "_total": "total_value"}
    )
    return renamed.withColumn("volume", col("volume").cast("double"))


def feature_table(trades: DataFrame) -> DataFrame:
    return filter_usable_trades(trades).select(*FEATURE_COLUMNS)


def random_test_split(seed: int = SEED, test_share: float = TEST_SHARE) -> Column:
    """Flag random test rows, keyed by document ID and array index so that identical trades are sampled independently."""
    return deterministic_uniform(seed, "_id", "list_idx") < test_share


def temporal_test_split(cutoff: str | date = CUTOFF) -> Column:
    """Flag trades after the cutoff date as test rows. Trades on or before it form the training set."""
    return col("transaction_date") > lit(cutoff).cast("date")


def fit_models_by_side(trades: DataFrame, is_test: Column) -> DataFrame:
    """Fit a model and compute its test metrics for each side present in ``trades``."""
    return VALUE_MODEL.train_and_test(trades, ["type"], is_test)


def fit_models_until_cutoff(trades: DataFrame, cutoff: str | date) -> DataFrame:
    """Return the coefficients for each side, fitted on trades on or before the cutoff."""
    return fit_models_by_side(
        trades.filter(~temporal_test_split(cutoff)), lit(False)
    ).select("type", *VALUE_MODEL.coefficients)


def score(trades: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``actual`` and ``predicted`` columns. ``models`` has at most two rows, one per side, so it is broadcast."""
    joined = trades.join(broadcast(models), "type", "left")
    return joined.withColumns(
        {"actual": col(VALUE_MODEL.target), "predicted": VALUE_MODEL.prediction()}
    )


def predict_after_cutoff(
    spark: SparkSession, source: Source, cutoff: str | date
) -> DataFrame:
    """Score trades after the cutoff with models trained on trades on or before it."""
    trades = filter_usable_trades(read_trades(spark, source, MODEL_FIELDS))
    return score(
        trades.filter(temporal_test_split(cutoff)),
        fit_models_until_cutoff(trades, cutoff),
    )


def publish_models(
    load: Load, name: str, trades: DataFrame, is_test: Column
) -> DataFrame:
    """Publish the model summary (always one row per side) as ``name`` and the scored test set as ``<name>_predictions``."""
    sides = create_small_dataframe(load.spark, zip(SIDES), "type string")
    grouped_by_side = union_all([fit_models_by_side(trades, is_test), sides]).groupBy(
        "type"
    )
    models = load.publish(
        name,
        grouped_by_side.agg(
            *(F.max(column).alias(column) for column in RESULT_COLUMNS)
        ),
    )
    predictions = score(trades.filter(is_test), models).select(
        "_id", "list_idx", "type", "actual", "predicted"
    )
    load.replace(f"{name}_predictions", predictions)
    return models


@job
def regression_features(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the regression feature table: all typed buys and sells with no missing values."""
    features = feature_table(read_trades(spark, source, MODEL_FIELDS))
    return Warehouse(spark, target).publish("regression_features", features)


@job
def split_random(
    spark: SparkSession,
    source: Source,
    seed: int = SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Deterministically assign each usable trade to ``train`` or ``test``."""
    split = when(random_test_split(seed, test_share), "test").otherwise("train")
    return filter_usable_trades(read_trades(spark, source, MODEL_FIELDS)).select(
        "_id", "list_idx", "type", split.alias("split")
    )


@job
def regression_per_type(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Fit a trade value model per side on a random train/test split and publish the features, predictions and summary."""
    features = filter_usable_trades(read_trades(spark, source, MODEL_FIELDS)).select(
        "_id", "list_idx", *FEATURE_COLUMNS
    )
    with Warehouse(spark, target).load() as load, staged(features) as staged_features:
        models, _ = run_concurrently(
            spark,
            lambda: publish_models(
                load,
                "regression_per_type",
                staged_features,
                random_test_split(seed, test_share),
            ),
            lambda: load.publish(
                "regression_features", staged_features.select(*FEATURE_COLUMNS)
            ),
        )
    return models


@job
def regression_per_type_temporal(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: str | date = CUTOFF,
) -> DataFrame:
    """Fit a trade value model per side up to the cutoff, test on later trades, and publish the predictions and summary."""
    trades = filter_usable_trades(read_trades(spark, source, MODEL_FIELDS))
    with Warehouse(spark, target).load() as load:
        return publish_models(
            load, "regression_per_type_temporal", trades, temporal_test_split(cutoff)
        )


@job
def regression_predictions(
    spark: SparkSession, source: Source, cutoff: str | date = CUTOFF
) -> DataFrame:
    """Score every trade after the cutoff with its side's model and return the actual and predicted values."""
    return predict_after_cutoff(spark, source, cutoff).select(
        "_id", "list_idx", "type", "actual", "predicted"
    )


@job
def regression_per_stock(
    spark: SparkSession, source: Source, cutoff: str | date = CUTOFF
) -> DataFrame:
    """Fit and evaluate a model for each stock and side with enough trades up to the cutoff, in a single scan."""
    trades = filter_usable_trades(
        read_trades(spark, source).filter("stock IS NOT NULL")
    )
    models = VALUE_MODEL.train_and_test(
        trades, ["stock", "type"], temporal_test_split(cutoff), MAX_CORRELATION_SQUARED
    )
    return models.filter(col("train_rows") >= MIN_TRAIN_ROWS)


@job
def regression_walk_forward(spark: SparkSession, source: Source) -> DataFrame:
    """Measure model drift with walk-forward validation: for each side, test on each year after training on all prior years."""
    trades = filter_usable_trades(read_trades(spark, source, MODEL_FIELDS)).withColumn(
        "test_year", year("transaction_date")
    )
    models = VALUE_MODEL.walk_forward(
        trades, ["type"], "test_year", MAX_CORRELATION_SQUARED
    )
    return models.filter(col("train_rows") >= MIN_TRAIN_ROWS)
