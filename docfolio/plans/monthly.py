"""The scheduled job that rebuilds and publishes every dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from docfolio.jobs import job
from docfolio.operators import kmeans
from docfolio.operators.frames import union_all
from docfolio.operators.versions import KEY
from docfolio.plans import forecasts, products, regression, segments
from docfolio.plans.ingestion import load_missing_collections
from docfolio.plans.publishing import publish_product_reports, publish_stock_reports
from docfolio.plans.trades import (
    CLEANED_COLUMNS,
    aggregate_account_activity,
    clean,
    daily_counts,
    read_stored_trades,
)
from docfolio.session import run_concurrently, staged
from docfolio.sources.database import Source, open_database
from docfolio.warehouse.store import Load, Warehouse

# Each dataset contains the output of the job with the same name.
DATASETS = (
    "cleaned_transactions",
    "stock_summary_by_date",
    "top_selling_stocks",
    "top_buying_stocks",
    "accounts_flattened_products",
    "product_distribution",
    "average_limit_by_product",
    "top_products",
    "account_transaction_features",
    "standardized_features",
    "elbow_curve",
    "account_clusters",
    "regression_features",
    "regression_per_type",
    "regression_per_type_temporal",
    "forecast_daily",
)


@job
def publish_analytics(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Rebuild every report, feature table and model result from a loaded warehouse, and publish them as CSV.

    All datasets are built from one snapshot and replaced atomically, so an interrupted run changes nothing. Trades
    are joined and cast once, then staged as Parquet so that each dataset reads only the columns it needs.
    Returns the row count of each published dataset.
    """
    snapshot = Warehouse(spark, warehouse).snapshot()
    with (
        Warehouse(spark, output).load() as load,
        staged(
            read_stored_trades(snapshot).select(KEY, "list_idx", *CLEANED_COLUMNS)
        ) as trades,
        staged(
            products.read_stored_holdings(snapshot).select(
                KEY, *products.HOLDING_COLUMNS
            )
        ) as holdings,
    ):
        usable_trades = regression.filter_usable_trades(trades)
        run_concurrently(
            spark,
            lambda: _publish_segments(
                load,
                segments.build_holding_features(
                    holdings, aggregate_account_activity(trades)
                ),
            ),
            lambda: publish_stock_reports(load, trades),
            lambda: publish_product_reports(load, holdings),
            lambda: load.publish("accounts_flattened_products", holdings.drop(KEY)),
            lambda: load.publish("cleaned_transactions", clean(trades)),
            lambda: load.publish(
                "regression_features", usable_trades.select(*regression.FEATURE_COLUMNS)
            ),
            lambda: regression.publish_models(
                load,
                "regression_per_type",
                usable_trades,
                regression.random_test_split(),
            ),
            lambda: regression.publish_models(
                load,
                "regression_per_type_temporal",
                usable_trades,
                regression.temporal_test_split(),
            ),
            lambda: load.publish(
                "forecast_daily", forecasts.forecast_with_interval(daily_counts(trades))
            ),
        )
    return union_all(
        load.table(name).agg(lit(name).alias("dataset"), count("*").alias("row_count"))
        for name in DATASETS
    )


def _publish_segments(load: Load, features: DataFrame) -> None:
    z_scores = segments.publish_z_scores(load, features)
    models_by_k = kmeans.fit(
        z_scores,
        segments.FEATURE_COLUMNS,
        range(segments.FEWEST_SEGMENTS, segments.MOST_SEGMENTS + 1),
    )
    load.publish(
        "elbow_curve", segments.build_distortion_curve(load.spark, models_by_k)
    )
    load.publish(
        "account_clusters",
        segments.with_cluster(z_scores, models_by_k[segments.NUM_SEGMENTS].centres),
    )


@job
def monthly_analytics_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load accounts and trades into ``target`` if they are missing, then publish all datasets to ``output``."""
    warehouse = Warehouse(spark, target)
    load_missing_collections(
        warehouse, open_database(spark, source), ["accounts", "trade_buckets"]
    )
    return publish_analytics(
        spark, warehouse.folder.path, output or warehouse.folder / "published"
    )
