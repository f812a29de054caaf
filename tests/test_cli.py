import json
from datetime import date
from pathlib import Path

import pytest

from docfolio import Warehouse
from docfolio.cli import main
from docfolio.jobs import all_jobs
from docfolio.plans.ingestion_sql import MERGED_TRADE_BUCKETS_SQL
from docfolio.plans.trades_sql import volume_by_side_sql
from tests.support import assert_rows_equal, run_sql, utc


@pytest.fixture(autouse=True)
def keep_session_zone(spark):
    """Restore the session time zone after each test, since the CLI sets it to UTC."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


def test_every_job_supports_help_flag(capsys):
    for args in [[], *([name] for name in all_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
    assert "rank the stocks" in capsys.readouterr().out


def test_report_respects_cli_options(spark, awkward_database, target, capsys):
    main(
        [
            "top_buying_stocks",
            "--source",
            awkward_database,
            "--target",
            target,
            "--count",
            "1",
        ]
    )
    assert capsys.readouterr().out.splitlines()[3:5] == [
        "| gone|      999999|1000.0K|",
        "+-----+------------+-------+",
    ]


def test_reports_and_requests_run_on_a_merged_warehouse(
    spark, awkward_database, target, tmp_path
):
    main(
        ["ingest_accounts_and_trades", "--source", awkward_database, "--target", target]
    )
    source_args = ["--source", target, "--source-format", "warehouse"]
    reports_path = str(tmp_path / "reports")
    main(["stock_volume_by_side", *source_args, "--publish-to", reports_path])
    expected = run_sql(awkward_database, volume_by_side_sql(MERGED_TRADE_BUCKETS_SQL))
    assert_rows_equal(
        Warehouse(spark, reports_path).table("stock_volume_by_side"), expected
    )
    main(["register_reports", "--warehouse", reports_path, "--namespace", "desk"])
    assert_rows_equal(spark.table("desk.stock_volume_by_side"), expected)

    (tmp_path / "requests").mkdir()
    (tmp_path / "requests" / "a.json").write_text('{"sensor_data": "x"}')
    main(
        [
            "poll_request_folder",
            *source_args,
            "--target",
            reports_path,
            "--folder",
            f"{tmp_path}/requests",
            "--horizon",
            "1",
        ]
    )
    assert_rows_equal(
        Warehouse(spark, reports_path).table("request_forecasts").select("ds"),
        [(date(2017, 3, 4),)],
    )


def test_boolean_flag_can_be_disabled(spark, awkward_database, target):
    window_args = ["--no-backward", "--start", "2005-07-01", "--end", "2006-01-01"]
    main(
        [
            "extract_ordered_backward",
            "--source",
            awkward_database,
            *window_args,
            "--publish-to",
            target,
        ]
    )
    extracted_df = Warehouse(spark, target).table("extract_ordered_backward")
    assert_rows_equal(extracted_df.select("_id", "row_no"), [("d", 1), ("n", 2)])


def test_json_incremental_load_compaction_and_query(spark, tmp_path, target, capsys):
    notes_dir = tmp_path / "source" / "notes"
    notes_dir.mkdir(parents=True)
    load_args = [
        "load_collections",
        "--source",
        str(notes_dir.parent),
        "--source-format",
        "json",
        "--target",
        target,
    ]
    batches = [
        [
            {"_id": "a", "seq": 1, "tags": ["x", "y"], "draft": "?"},
            {"_id": "early", "seq": 0},
        ],
        [{"_id": "a", "seq": 2, "tags": ["z"], "pinned": True}],
    ]
    for batch_id, documents in enumerate(batches):
        (notes_dir / f"{batch_id}.json").write_text(
            "\n".join(map(json.dumps, documents))
        )
        main([*load_args, "--cursor", "seq", "--start", "1", "--exclude", "draft"])
    main(["compact_warehouse", "--warehouse", target])
    capsys.readouterr()
    main(
        [
            "query_warehouse",
            "--warehouse",
            target,
            "--sql",
            "SELECT collect_list(value) AS tag FROM notes__tags",
        ]
    )
    assert "|[z]|" in capsys.readouterr().out
    notes_df = Warehouse(spark, target).table("notes")
    assert_rows_equal(notes_df.select("_id", "seq", "pinned"), [("a", 2, True)])
    assert "draft" not in notes_df.columns
