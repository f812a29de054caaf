"""End-to-end pipeline that republishes the trade and product reports after every load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from docfolio.jobs import job
from docfolio.operators.frames import step_numbers, union_all
from docfolio.plans import products
from docfolio.plans.ingestion import load_missing_collections, merge_updates
from docfolio.plans.trades import (
    TOP_N,
    daily_summary,
    get_top_stocks,
    with_typed_columns,
)
from docfolio.session import run_concurrently
from docfolio.sources.database import Source, open_database
from docfolio.sources.schemas import UPDATE_COLLECTIONS
from docfolio.warehouse.store import Load, Warehouse

RUNS_TABLE = "report_runs"

# Maps each report to the column summed for its control total in the run log.
TOTAL_COLUMN_BY_REPORT = {
    "stock_summary_by_date": "total_volume",
    "top_selling_stocks": "total_volume",
    "top_buying_stocks": "total_volume",
    "product_distribution": "num_accounts",
    "average_limit_by_product": "accounts",
    "top_products": "num_accounts",
}


def publish_stock_reports(load: Load, trades: DataFrame) -> None:
    summary = load.publish("stock_summary_by_date", daily_summary(trades))
    run_concurrently(
        load.spark,
        lambda: load.publish("top_selling_stocks", get_top_stocks(summary, "sell")),
        lambda: load.publish("top_buying_stocks", get_top_stocks(summary, "buy")),
    )


def publish_product_reports(load: Load, holdings: DataFrame) -> None:
    load.publish(
        "average_limit_by_product", products.aggregate_limits_by_product(holdings)
    )
    distribution = load.publish(
        "product_distribution", products.count_accounts_by_product(holdings)
    )
    load.publish("top_products", products.sort_by_popularity(distribution).limit(TOP_N))


@job
def load_and_publish_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load accounts and trades, merge each update batch, and republish the six reports after each of these runs.

    Reports are written to ``output`` as CSV and registered in the catalog as ``namespace.<report>``, which exposes only
    the latest completed run. Returns the row count and control total of each catalog table after each run.
    """
    database = open_database(spark, source)
    warehouse = Warehouse(spark, target)
    report_warehouse = Warehouse(
        spark, output or warehouse.folder / "published", namespace
    )
    updates = union_all(
        database.collection(name, "batch_no int")
        for name in UPDATE_COLLECTIONS.values()
    )
    batch_numbers = step_numbers(updates, "batch_no")
    load_missing_collections(warehouse, database, UPDATE_COLLECTIONS)
    for run_no in report_warehouse.unfinished(
        RUNS_TABLE, range(len(batch_numbers) + 1)
    ):
        if run_no:
            merge_updates(
                warehouse,
                database,
                list(UPDATE_COLLECTIONS),
                last_batch=batch_numbers[run_no - 1],
            )
        snapshot = warehouse.snapshot()
        with report_warehouse.load() as load:
            run_concurrently(
                spark,
                lambda: publish_stock_reports(
                    load,
                    with_typed_columns(snapshot.table("trade_buckets__transactions")),
                ),
                lambda: publish_product_reports(
                    load, products.read_stored_holdings(snapshot)
                ),
            )
        with report_warehouse.load(RUNS_TABLE, run_no) as load:
            load.append(
                RUNS_TABLE,
                _read_published_totals(spark, load.namespace).select(
                    lit(run_no).alias("run_no"), "*"
                ),
            )
    return report_warehouse.table(RUNS_TABLE)


def _read_published_totals(spark: SparkSession, namespace: str) -> DataFrame:
    return union_all(
        spark.table(f"{namespace}.{name}").agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(column)).alias("total"),
        )
        for name, column in TOTAL_COLUMN_BY_REPORT.items()
    )
