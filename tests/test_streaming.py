"""Tests for streaming jobs whose source collections are directories that receive new files between runs."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from docfolio import Warehouse
from docfolio.plans import forecasts, requests_sql
from docfolio.streaming import documents, feeds, models, reports
from tests import awkward
from tests.sql_for_jobs import SQL_BY_JOB
from tests.support import (
    assert_rows_equal,
    collect_rows,
    run_sql,
    stopping_after_load,
    trade,
    utc,
    write_collection,
    write_database,
)

SOURCE_COLLECTION_BY_JOB = {
    documents.stream_merge_trades: "trade_updates",
    documents.stream_append_comments: "movie_comments",
    reports.stream_top_stocks: "trade_updates",
    reports.stream_product_report: "account_updates",
    models.stream_score_trades: "trade_updates",
}


@pytest.mark.parametrize("job", SOURCE_COLLECTION_BY_JOB, ids=lambda job: job.__name__)
def test_late_and_duplicate_records_do_not_affect_result(
    spark, awkward_database, tmp_path, target, job
):
    collection = SOURCE_COLLECTION_BY_JOB[job]
    source = write_database(
        tmp_path,
        **{
            name: rows
            for name, rows in awkward.COLLECTIONS.items()
            if name != collection
        },
    )
    newest_first = sorted(awkward.COLLECTIONS[collection], key=lambda row: -row[1])
    midpoint = len(newest_first) // 2
    for batch_idx, batch_rows in enumerate(
        [newest_first[:midpoint], newest_first[midpoint - 2 :]]
    ):
        write_collection(
            tmp_path / collection / f"{batch_idx}.parquet", collection, batch_rows
        )
        result_df = job(spark, source, target)
    assert_rows_equal(result_df, run_sql(awkward_database, SQL_BY_JOB[job]))


def test_batch_replayed_after_commit_is_not_double_counted(
    spark, awkward_database, target
):
    with stopping_after_load(3):
        reports.stream_stock_summary(spark, awkward_database, target)
    expected = run_sql(awkward_database, SQL_BY_JOB[reports.stream_stock_summary])
    assert_rows_equal(
        reports.stream_stock_summary(spark, awkward_database, target), expected
    )


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, tmp_path, target
):
    input_dir = tmp_path / "trade_buckets"
    staging_file = tmp_path / "staged.parquet"
    input_dir.mkdir()
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            reports.stream_stock_summary,
            spark,
            str(tmp_path),
            target,
            "100 milliseconds",
        )
        try:
            for batch_id in range(2):
                write_collection(
                    staging_file,
                    "trade_buckets",
                    [(str(batch_id), 1, [trade(price=str(batch_id))])],
                )
                staging_file.rename(input_dir / f"{batch_id}.parquet")
                deadline = time.monotonic() + 60
                while Warehouse(spark, target).unfinished(
                    "stream_stock_summary", [batch_id]
                ):
                    assert time.monotonic() < deadline and not job_future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(
        job_future.result().select("transactions", "avg_price"), [(2, 0.5)]
    )


def test_missing_checkpoint_raises_instead_of_skipping_batches(
    spark, awkward_database, target
):
    with Warehouse(spark, target).load("stream_stock_summary", 5) as load:
        load.state["checkpoint:stream_stock_summary"] = "_streams/gone"
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        reports.stream_stock_summary(spark, awkward_database, target)


def test_rankings_are_published_after_every_batch(spark, awkward_database, target):
    reports.stream_top_stocks(spark, awkward_database, target)
    num_batches = Warehouse(spark, target).snapshot().progress["stream_top_stocks"] + 1
    assert (
        num_batches > 1
        and len(list(Path(target, "stock_rankings").iterdir())) == num_batches + 1
    )


def test_each_valid_request_gets_daily_forecast_exactly_once(spark, database, target):
    valid_requests_sql = f"""
        SELECT DISTINCT files.filename, modified_at
        FROM ({requests_sql.PARSE_REQUESTS_SQL}) AS parsed
        JOIN request_files AS files ON source_file = files.filename AND parsed.poll_no = files.poll_no
        WHERE status = 'ok'
    """
    forecast_rows = sorted(collect_rows(forecasts.forecast_daily(spark, database)))[
        -30:
    ]
    expected = [
        (*request, *row)
        for request in collect_rows(run_sql(database, valid_requests_sql))
        for row in forecast_rows
    ]
    assert_rows_equal(
        models.stream_forecast_requests(spark, database, target), expected
    )
    assert_rows_equal(
        models.stream_forecast_requests(spark, database, target), expected
    )


def test_forecast_uses_trades_available_at_processing_time(spark, tmp_path, target):
    body = '{"sensor_data": "x"}'
    for poll_no, day in enumerate(["2020-01-02", "2020-01-09"]):
        buckets = [(str(poll_no), 1, [trade("2020-01-01"), trade(day)])]
        write_collection(
            tmp_path / "trade_buckets" / f"{poll_no}.parquet", "trade_buckets", buckets
        )
        listing = [
            ("kept.json", poll_no, utc("2020-02-01"), True, body),
            ("edited.json", poll_no, utc(day), True, body),
        ]
        listing.append(("bad.json", poll_no, utc("2020-02-01"), True, "{}"))
        write_collection(
            tmp_path / "request_files" / f"{poll_no}.parquet", "request_files", listing
        )
        forecasts_df = models.stream_forecast_requests(
            spark, str(tmp_path), target, horizon=1
        )
    assert_rows_equal(
        forecasts_df.selectExpr("filename", "day(ds)"),
        [("kept.json", 3), ("edited.json", 3), ("edited.json", 10)],
    )
    rejected_df = Warehouse(spark, target).table("rejected_requests")
    assert_rows_equal(
        rejected_df.drop("modified_at"), [("bad.json", "bad_field", "{}")]
    )


def test_batches_respect_byte_limit_and_rewrite_only_affected_partitions(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(feeds, "BACKLOG_BATCHES", 1)
    monkeypatch.setattr(feeds, "MAX_BATCH_BYTES", 100)
    for month in ("01", "02"):
        buckets = [(month, 1, [trade(f"2020-{month}-05")])]
        write_collection(
            tmp_path / "trade_buckets" / f"{month}.parquet", "trade_buckets", buckets
        )
    assert reports.stream_stock_summary(spark, str(tmp_path), target).count() == 2
    first, second = (
        Warehouse(spark, target).snapshot(load_no).tables["running_stock_summary"]
        for load_no in (2, 3)
    )
    assert (
        len(first.folders) == 1
        and len(second.folders) == 2
        and first.folders[0] in second.folders
    )


def test_modified_single_file_source_raises(spark, tmp_path, target):
    comments = awkward.COLLECTIONS["movie_comments"]
    documents.stream_append_comments(
        spark, write_database(tmp_path, movie_comments=comments[:1]), target
    )
    with pytest.raises(ValueError, match="has changed"):
        documents.stream_append_comments(
            spark, write_database(tmp_path, movie_comments=comments), target
        )


def test_deduplication_state_includes_keys_from_batch_replayed_after_commit(
    spark, tmp_path, target
):
    comments = awkward.COLLECTIONS["movie_comments"][:1]
    input_dir = tmp_path / "movie_comments"
    write_collection(input_dir / "first.parquet", "movie_comments", comments)
    with stopping_after_load(2):
        documents.stream_append_comments(spark, str(tmp_path), target)
    write_collection(input_dir / "again.parquet", "movie_comments", comments)
    assert documents.stream_append_comments(spark, str(tmp_path), target).count() == 1
