import re
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from docfolio import Warehouse
from docfolio.operators import joins
from docfolio.plans import ingestion, monthly, refresh, regression
from docfolio.plans.trades import CLEANED_COLUMNS, read_stored_trades, explode_trades
from docfolio.session import staged
from docfolio.sources.database import read_collection
from docfolio.warehouse.loading import Mode, load_documents
from tests.sql_for_jobs import SQL_BY_JOB
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    plans_of_writes,
    run_sql,
    stopping_before_load,
    trade,
    write_database,
)

SQL_BY_NAME = {job.__name__: sql for job, sql in SQL_BY_JOB.items()}


def load_snapshot(warehouse, documents_df):
    with warehouse.load() as load:
        load_documents(load, "trade_buckets", documents_df, Mode.REPLACE)
    return warehouse.snapshot()


def test_monthly_run_output_matches_individual_jobs(spark, database, target, tmp_path):
    row_counts = dict(
        monthly.monthly_analytics_run(
            spark, database, target, str(tmp_path / "out")
        ).collect()
    )
    snapshot = Warehouse(spark, str(tmp_path / "out")).snapshot()
    assert len(row_counts) == 16
    tables_without_sql = {
        "elbow_curve",
        "account_clusters",
        "regression_per_type",
        "forecast_daily",
    }
    assert row_counts.keys() - SQL_BY_NAME.keys() == tables_without_sql
    for name in row_counts.keys() & SQL_BY_NAME.keys():
        expected = run_sql(database, SQL_BY_NAME[name])
        assert_rows_equal(snapshot.table(name), expected)
        assert row_counts[name] == len(expected)
    assert_rows_equal(
        snapshot.table("regression_per_type"),
        regression.regression_per_type(spark, database),
    )
    num_days = len(
        run_sql(database, SQL_BY_NAME["daily_transaction_counts"]).drop_null()
    )
    assert row_counts["forecast_daily"] == (num_days and num_days + 30)
    assert (row_counts["elbow_curve"], row_counts["account_clusters"]) == (
        8,
        row_counts["standardized_features"],
    )


def test_interrupted_monthly_run_publishes_nothing_until_rerun(
    spark, awkward_database, target, tmp_path
):
    ingestion.ingest_accounts_and_trades(spark, awkward_database, target)
    output_path = str(tmp_path / "out")
    with stopping_before_load(1):
        monthly.publish_analytics(spark, target, output_path)
    assert Warehouse(spark, output_path).snapshot().tables == {}
    with plans_of_writes() as plans:
        assert monthly.publish_analytics(spark, target, output_path).count() == 16
    [join_plan] = [plan for plan in plans if "trade_buckets__transactions" in plan]
    assert "InMemoryTableScan" not in join_plan
    expected_summary = run_sql(awkward_database, SQL_BY_NAME["refresh_changed_months"])
    assert_rows_equal(
        Warehouse(spark, output_path).table("stock_summary_by_date"), expected_summary
    )


def test_stored_trades_are_cast_before_shuffle_and_not_sorted(
    spark, awkward_database, warehouse, many_partitions
):
    documents_df = read_collection(spark, awkward_database, "trade_buckets").withColumn(
        "type", lit("bucket")
    )
    trades_df = read_stored_trades(load_snapshot(warehouse, documents_df)).select(
        "_id", "list_idx", *CLEANED_COLUMNS
    )
    after_shuffle, _, before_shuffle = get_physical_plan(trades_df).partition(
        "Exchange"
    )
    assert "RLIKE" in before_shuffle and "RLIKE" not in after_shuffle
    assert "Sort" not in after_shuffle
    assert_rows_equal(trades_df, explode_trades(documents_df).select(trades_df.columns))


def test_stored_trades_join_partition_count_scales_with_table_size(
    spark, awkward_database, warehouse, monkeypatch
):
    documents_df = read_collection(spark, awkward_database, "trade_buckets")
    snapshot = load_snapshot(warehouse, documents_df)
    monkeypatch.setattr(
        joins, "HASHED_BYTES", snapshot.stored_bytes("trade_buckets") / 32
    )
    trades_df = read_stored_trades(snapshot).select("_id", "list_idx", *CLEANED_COLUMNS)
    assert re.findall(
        r"Exchange hashpartitioning\(\S+, (\d+)\)", get_physical_plan(trades_df)
    ) == ["32", "32"]
    assert_rows_equal(trades_df, explode_trades(documents_df).select(trades_df.columns))


def test_stored_and_staged_trades_use_zstd_compression(spark, tmp_path, warehouse):
    source = write_database(tmp_path, trade_buckets=[("only", 1, [trade()])])
    snapshot = load_snapshot(warehouse, read_collection(spark, source, "trade_buckets"))
    with staged(read_stored_trades(snapshot)) as staged_df:
        for df in (snapshot.table("trade_buckets__transactions"), staged_df):
            footers = [pq.read_metadata(file) for file in df.inputFiles()]
            assert {
                footer.row_group(0).column(0).compression
                for footer in footers
                if footer.num_rows
            } == {"ZSTD"}


def test_batch_rewrites_only_affected_month_partitions(spark, tmp_path, target):
    source = write_database(
        tmp_path,
        trade_buckets=[
            ("kept", 1, [trade("2012-01-31")]),
            ("moved", 1, [trade("2012-02-01")]),
        ],
        trade_updates=[(1, 1, "moved", 1, [trade("2012-03-01")])],
    )
    refresh.refresh_changed_months(spark, source, target)
    warehouse = Warehouse(spark, target)
    name = refresh.CURRENT_SUMMARY_TABLE
    latest = warehouse.snapshot()
    before = set(warehouse.snapshot(latest.number - 1).tables[name].folders)
    after = set(latest.tables[name].folders)
    for partitions, month in [
        (before & after, "2012-01"),
        (before - after, "2012-02"),
        (after - before, "2012-03"),
    ]:
        assert [path.split("/")[-1] for path in partitions] == [f"month={month}-01"]
    march_df = refresh.filter_by_months(
        latest.table(refresh.trades_table_name(refresh.DOCUMENTS)), [date(2012, 3, 1)]
    )
    assert "EqualTo(month,2012-03-01)" in get_physical_plan(march_df)


def test_single_month_refresh_reads_only_that_months_stored_trades(
    spark, awkward_database, target
):
    refresh.monthly_refresh(spark, awkward_database, target)
    with plans_of_writes() as plans:
        refresh.monthly_refresh(spark, awkward_database, target, "2015-03", "2015-03")
    assert len(plans) == 4
    for plan in plans:
        assert (
            "EqualTo(month,2015-03-01)" in plan
            and "trade_buckets" not in plan
            and "InMemoryTableScan" not in plan
        )
