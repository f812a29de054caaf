import json
import os

import pytest

from docfolio import Database, Namespace, Warehouse
from docfolio.plans import requests, trades, trades_sql
from docfolio.sources import request_folder
from tests.support import assert_rows_equal, run_sql


def test_database_discovers_collections_and_infers_schemas(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "first.json").write_text(
        json.dumps({"_id": "n", "tags": ["x"]})
    )
    (tmp_path / "users.json").write_text(json.dumps({"_id": "u", "age": 3}))
    for ignored_file in ("README.md", "_SUCCESS"):
        (tmp_path / ignored_file).write_text("")
    database = Database(spark, str(tmp_path), "json")
    assert database.names() == ["notes", "users"]
    assert_rows_equal(database.collection("notes"), [("n", ["x"])])
    assert_rows_equal(database.collection("users", "age double"), [(3.0,)])


def test_jobs_read_catalog_tables(spark, awkward_database):
    spark.sql("CREATE NAMESPACE brokerage")
    Database(spark, awkward_database).collection("trade_buckets").write.saveAsTable(
        "brokerage.trade_buckets"
    )
    namespace = Namespace(spark, "brokerage")
    assert namespace.names() == ["trade_buckets"]
    assert_rows_equal(
        trades.account_activity(spark, namespace),
        run_sql(awkward_database, trades_sql.ACCOUNT_ACTIVITY_SQL),
    )


def test_folder_listing_is_complete_and_materialized_once_on_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(request_folder, "BATCH_NAMES", 7, raising=False)
    assert request_folder.list_folder(spark, str(tmp_path)).isEmpty()
    expected = [(f"{'_.a'[i % 3]}: {i}.json", i * 1_000, i % 10 > 0) for i in range(50)]
    for name, mtime_micros, is_file in expected:
        (tmp_path / name).touch() if is_file else (tmp_path / name).mkdir()
        os.utime(tmp_path / name, ns=(0, mtime_micros * 1_000 + 999_999))
    (tmp_path / "dangling.json").symlink_to(tmp_path / "absent")

    monkeypatch.setattr(
        spark, "createDataFrame", lambda *_: pytest.fail("The listing was collected.")
    )
    listing_df = request_folder.list_folder(spark, str(tmp_path))
    (tmp_path / "late.json").touch()
    (tmp_path / expected[1][0]).touch()
    assert_rows_equal(
        listing_df.selectExpr("filename", "unix_micros(modified_at)", "is_file"),
        expected,
    )
    with pytest.raises(FileNotFoundError):
        request_folder.list_folder(spark, str(tmp_path / "absent"))


def test_polling_detects_file_changes_and_processes_requests(
    spark, awkward_database, tmp_path, target
):
    folder = tmp_path / "requests"
    (folder / "nested.json").mkdir(parents=True)
    request_file = folder / "café 100%.json"
    for file in (
        request_file,
        folder / "notes.txt",
        folder / "nested.json" / "inner.json",
    ):
        file.write_text('{\n  "sensor_data": "x"\n}')

    def poll():
        changes_df = requests.poll_request_folder(
            spark, awkward_database, target, str(folder), horizon=2
        )
        return [(row.filename, row.change_type) for row in changes_df.collect()]

    assert poll() == [(request_file.name, "new")]
    assert poll() == []
    os.utime(request_file, (0, 1_000_000))
    assert poll() == [(request_file.name, "modified")]
    request_file.unlink()
    assert poll() == [(request_file.name, "deleted")]
    assert Warehouse(spark, target).table("request_forecasts").count() == 4


def test_polling_processes_each_file_exactly_once(
    spark, awkward_database, tmp_path, target
):
    valid_body = '{"sensor_data": "x"}'
    files_per_poll = [
        {
            "_a.json": valid_body,
            ".b.json": valid_body,
            "empty.json": "",
            "bad.json": "{}",
        },
        {"_a.json": "rewritten with its time kept, so never read"},
        {".b.json": valid_body},
    ]
    poller = requests.RequestPoller(spark, awkward_database, target, horizon=2)
    for poll_idx, files in enumerate(files_per_poll):
        (tmp_path / str(poll_idx)).mkdir()
        for name, body in files.items():
            (tmp_path / str(poll_idx) / name).write_text(body)
            os.utime(tmp_path / str(poll_idx) / name, ns=(0, 1_000_999_999 - poll_idx))
        poller.poll(str(tmp_path / str(poll_idx)))
    history_df = requests.request_history(spark, target)
    assert_rows_equal(
        history_df.selectExpr("unix_micros(modified_at)").distinct(), [(1_000_000,)]
    )
    assert_rows_equal(
        history_df.select("poll_no", "filename", "status", "forecast_rows"),
        [
            (1, "_a.json", "answered", 2),
            (1, ".b.json", "answered", 2),
            (1, "empty.json", "not_object", 0),
            (1, "bad.json", "bad_field", 0),
            (3, ".b.json", "repeat", 0),
        ],
    )
