"""Poll a folder for new forecast requests and respond to them."""

from collections.abc import Callable, Hashable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, zeroifnull
from pyspark.sql.types import ArrayType

from docfolio.functions.values import constant
from docfolio.jobs import job
from docfolio.operators.forecasting import forecast
from docfolio.operators.joins import bloom_prefilter
from docfolio.operators.versions import get_new_records
from docfolio.plans.forecasts import INTERVAL_COLUMNS, HORIZON_DAYS, read_daily_counts
from docfolio.session import cached, checkpoint, run_concurrently
from docfolio.sources.database import (
    Source,
    WatchableSource,
    open_database,
    read_collection,
)
from docfolio.sources.request_folder import (
    detect_file_changes,
    filter_json_files,
    list_folder,
    read_requests,
    with_file_contents,
)
from docfolio.warehouse.loading import ApplyBatch, for_each_batch
from docfolio.warehouse.store import Load, Warehouse

POLLS_TABLE = "request_polls"
REQUEST_KEY = ("filename", "modified_at")


@job
def parse_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Parse and validate each listed request file, extracting ``filename`` and ``sensor_data``."""
    requests = read_requests(read_collection(spark, source, "request_files"))
    return requests.select(
        "source_file", "poll_no", "status", "filename", "sensor_data"
    )


def record_poll(load: Load, entries: DataFrame) -> DataFrame:
    """Append the changes since the last poll to ``request_changes``, save the current listing, and return the changes."""
    current_files = filter_json_files(entries).select("filename", "modified_at")
    changes = detect_file_changes(
        load.table_or_empty("_known_requests", current_files), current_files
    )
    changes = changes.select(
        lit(load.progress.get(POLLS_TABLE)).cast("int").alias("poll_no"), "*"
    )
    run_concurrently(
        load.spark,
        lambda: load.append("request_changes", changes),
        lambda: load.replace("_known_requests", current_files),
    )
    return changes


@job
def changed_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Report the new, modified and deleted request files for each poll. Each poll is recorded only once."""
    warehouse = Warehouse(spark, target)
    for_each_batch(
        warehouse,
        POLLS_TABLE,
        read_collection(spark, source, "request_files"),
        record_poll,
        "poll_no",
    )
    return warehouse.table("request_changes")


def make_forecaster(
    spark: SparkSession, database: WatchableSource, horizon: int
) -> Callable[[], Column]:
    """Build a function that returns the forecast as a literal array of ``horizon`` rows, cached until the trades change."""

    @lru_cache(maxsize=1)
    def compute_forecast(_fingerprint: Hashable) -> Column:
        predictions = forecast(read_daily_counts(spark, database), horizon=horizon)
        future = predictions.filter("y IS NULL").select("ds", *INTERVAL_COLUMNS)
        return constant(
            [row.asDict() for row in future.collect()], ArrayType(future.schema)
        )

    return lambda: compute_forecast(database.fingerprint("trade_buckets"))


def make_request_handler(
    spark: SparkSession, database: WatchableSource, horizon: int = HORIZON_DAYS
) -> ApplyBatch:
    """Build a batch handler that responds to the requests in a folder listing with a forecast from the current trades.

    Responses are appended to ``request_forecasts``, keyed by file name and modification time. Requests that already
    have a response are skipped, and invalid files are written to ``rejected_requests``.
    """
    get_forecast = make_forecaster(spark, database, horizon)

    def write_forecasts(load: Load, valid_requests: DataFrame) -> None:
        pending = get_new_records(
            valid_requests,
            load.table_or_empty("request_forecasts", valid_requests),
            REQUEST_KEY,
        )
        if "request_forecasts" not in load.tables or not pending.isEmpty():
            load.append(
                "request_forecasts",
                pending.select(*REQUEST_KEY, inline(get_forecast())),
            )

    def write_rejections(load: Load, invalid_requests: DataFrame) -> None:
        existing = load.table_or_empty("rejected_requests", invalid_requests)
        load.append(
            "rejected_requests",
            get_new_records(invalid_requests, existing, [*REQUEST_KEY, "reason"]),
        )

    def handle_batch(load: Load, entries: DataFrame) -> None:
        parsed = read_requests(entries).selectExpr(
            "source_file AS filename",
            "modified_at",
            "status AS reason",
            "IF(status = 'ok', NULL, body) AS body",
        )
        with cached(parsed) as requests:
            run_concurrently(
                load.spark,
                lambda: write_forecasts(
                    load, requests.filter("reason = 'ok'").select(*REQUEST_KEY)
                ),
                lambda: write_rejections(load, requests.filter("reason <> 'ok'")),
            )

    return handle_batch


class RequestPoller:
    """Polls a folder of request files and writes to the warehouse at ``target``. Only new and modified files are read.

    Each file read is logged in ``request_log`` with a ``status``: ``not_object`` or ``bad_field`` if it is invalid (the
    body is logged too), ``repeat`` if the same file name and modification time were already answered, and otherwise
    ``answered``, in which case its forecast is written to ``request_forecasts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: WatchableSource | str,
        target: str,
        horizon: int = HORIZON_DAYS,
    ) -> None:
        self._warehouse = Warehouse(spark, target)
        self._coming_days = make_forecaster(
            spark, open_database(spark, source), horizon
        )

    def poll(self, folder: str, poll_no: int | None = None) -> DataFrame:
        """Run one poll in a single load and return the detected changes. ``poll_no`` defaults to the next poll number."""
        if poll_no is None:
            poll_no = self._warehouse.snapshot().progress.get(POLLS_TABLE, 0) + 1
        with self._warehouse.load(POLLS_TABLE, poll_no) as load:
            changes = record_poll(load, list_folder(load.spark, folder)).filter(
                "change_type <> 'deleted'"
            )
            classified = checkpoint(self._judge(load, folder, changes))
            run_concurrently(
                load.spark,
                lambda: load.append("request_log", classified),
                lambda: self._answer(load, classified),
            )
        return load.table("request_changes").filter(col("poll_no") == poll_no)

    def _judge(self, load: Load, folder: str, changes: DataFrame) -> DataFrame:
        files = with_file_contents(
            changes.repartition(load.spark.sparkContext.defaultParallelism, "filename"),
            folder,
        )
        files = files.withColumn("is_file", lit(True))
        requests = (
            read_requests(files)
            .drop("filename")
            .withColumnRenamed("source_file", "filename")
        )
        answered = load.table_or_empty("request_log", requests).filter(
            "status = 'answered'"
        )
        answered_keys = bloom_prefilter(answered, changes, REQUEST_KEY).select(
            *REQUEST_KEY, lit(True).alias("is_repeat")
        )
        return requests.join(answered_keys, list(REQUEST_KEY), "left").selectExpr(
            "poll_no",
            "filename",
            "change_type",
            "modified_at",
            "CASE WHEN status <> 'ok' THEN status WHEN is_repeat THEN 'repeat' ELSE 'answered' END AS status",
            "IF(status = 'ok', NULL, body) AS body",
        )

    def _answer(self, load: Load, classified: DataFrame) -> None:
        pending = classified.filter("status = 'answered'")
        if "request_forecasts" not in load.tables or not pending.isEmpty():
            load.append(
                "request_forecasts",
                pending.select(*REQUEST_KEY, inline(self._coming_days())),
            )


@job
def poll_request_folder(
    spark: SparkSession,
    source: WatchableSource | str,
    target: str,
    folder: str,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Poll a folder once, respond to new or modified request files, and return the detected changes."""
    return RequestPoller(spark, source, target, horizon).poll(folder)


@job
def request_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the status of each new or modified file per poll, with the row count, last date and total of its forecast."""
    snapshot = Warehouse(spark, warehouse).snapshot()
    responses = snapshot.table("request_forecasts").groupBy(
        *REQUEST_KEY, lit("answered").alias("status")
    )
    responses = responses.agg(
        count("*").alias("days"),
        F.max("ds").alias("last_ds"),
        F.sum("yhat").alias("yhat_total"),
    )
    request_log = snapshot.table("request_log").drop("body")
    return request_log.join(responses, [*REQUEST_KEY, "status"], "left").select(
        *request_log.columns,
        zeroifnull("days").alias("forecast_rows"),
        "last_ds",
        "yhat_total"
    )
