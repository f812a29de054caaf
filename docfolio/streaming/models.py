"""Streaming inference jobs for the trade value model and trade count forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docfolio.jobs import job
from docfolio.plans.forecasts import HORIZON_DAYS
from docfolio.plans.regression import (
    CUTOFF,
    MODEL_FIELDS,
    fit_models_until_cutoff,
    score,
    filter_usable_trades,
)
from docfolio.plans.requests import make_request_handler
from docfolio.plans.trades import read_trades, explode_trades
from docfolio.sources.database import Database
from docfolio.sources.schemas import trade_update_schema
from docfolio.streaming.feeds import Stream
from docfolio.warehouse.store import Load


@job
def stream_score_trades(
    spark: SparkSession,
    source: Database | str,
    target: str | None = None,
    interval: str | None = None,
    cutoff: str | date = CUTOFF,
) -> DataFrame:
    """Score the trades in a change stream with the saved value model, deduplicating changes by ``change_id``.

    The model is fitted only if ``target`` does not contain one yet. The stream never retrains it.
    """
    stream = Stream(spark, "stream_score_trades", source, target, interval)
    if "value_model" not in stream.warehouse.snapshot().tables:
        with stream.warehouse.load() as load:
            load.replace(
                "value_model",
                fit_models_until_cutoff(
                    filter_usable_trades(read_trades(spark, source, MODEL_FIELDS)),
                    cutoff,
                ),
            )

    def append_scores(load: Load, changes_df: DataFrame) -> None:
        scored_df = score(
            filter_usable_trades(explode_trades(changes_df)), load.table("value_model")
        )
        load.append(
            "trade_scores",
            scored_df.select("change_id", "list_idx", "type", "actual", "predicted"),
        )

    stream.follow(
        "trade_updates",
        append_scores,
        trade_update_schema(MODEL_FIELDS),
        unique_by=["change_id"],
    )
    return stream.warehouse.table("trade_scores")


@job
def stream_forecast_requests(
    spark: SparkSession,
    source: Database | str,
    target: str | None = None,
    interval: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily trade counts for each new or modified request file in a stream of directory listings."""
    stream = Stream(spark, "stream_forecast_requests", source, target, interval)
    stream.follow(
        "request_files", make_request_handler(spark, stream.database, horizon)
    )
    return stream.warehouse.table("request_forecasts")
