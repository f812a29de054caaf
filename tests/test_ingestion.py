import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docfolio import Warehouse
from docfolio.operators.normalize import LINK_COLUMNS
from docfolio.plans import ingestion, ingestion_sql
from tests import awkward
from tests.support import (
    assert_rows_equal,
    run_sql,
    stopping_before_load,
    trade,
    write_database,
)


def test_collections_can_be_ingested_in_separate_runs(spark, awkward_database, target):
    ingestion.ingest_accounts_and_trades(spark, awkward_database, target, ["accounts"])
    result_df = ingestion.ingest_accounts_and_trades(spark, awkward_database, target)
    assert_rows_equal(
        result_df,
        run_sql(awkward_database, ingestion_sql.INGEST_ACCOUNTS_AND_TRADES_SQL),
    )
    orphans_clause = "FROM trade_buckets__transactions AS trade ANTI JOIN trade_buckets AS root ON _parent_id = root._row_id"
    assert Warehouse(spark, target).sql(f"SELECT * {orphans_clause}").isEmpty()


def test_full_refresh_discovers_collections_and_replaces_all_tables(
    spark, awkward_database, tmp_path, target
):
    ingestion.ingest_accounts_and_trades(spark, awkward_database, target)
    previous_snapshot = Warehouse(spark, target).snapshot()
    source = write_database(
        tmp_path / "source", accounts=awkward.ACCOUNTS[-1:], movie_comments=[]
    )
    with stopping_before_load(previous_snapshot.number + 1):
        ingestion.load_database_replace(spark, source, target)
    assert Warehouse(spark, target).snapshot().tables == previous_snapshot.tables
    for _ in range(2):
        table_counts_df = ingestion.load_database_replace(spark, source, target)
        assert_rows_equal(
            table_counts_df,
            [
                ("accounts", 1, 1),
                ("accounts__products", 2, 1),
                ("movie_comments", 0, 0),
            ],
        )
    assert Warehouse(spark, target).snapshot().progress == {}


def write_documents(path, *documents):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(documents)), path)


@pytest.mark.parametrize("job", [ingestion.load_database_replace])
def test_merges_file_schemas_regardless_of_collection_name(
    spark, tmp_path, warehouse, caplog, job
):
    write_documents(
        tmp_path / "db/accounts/1.parquet",
        {"_id": "a", "limit": 9, "owners": ["x", "y"]},
    )
    write_documents(tmp_path / "db/accounts/2.parquet", {"_id": "b", "closed": True})
    write_documents(tmp_path / "db/regions.parquet", {"name": "no documents"})
    (tmp_path / "db/nothing").mkdir()
    job(spark, str(tmp_path / "db"), warehouse.folder.path)
    accounts_df = warehouse.table("accounts").drop(*LINK_COLUMNS)
    assert accounts_df.columns == ["_id", "limit", "closed"]
    assert_rows_equal(accounts_df, [("a", 9, None), ("b", None, True)])
    assert_rows_equal(
        warehouse.table("accounts__owners").select("value"), [("x",), ("y",)]
    )
    assert "without _id: nothing, regions" in caplog.text


def test_full_refresh_rejects_source_without_collections(spark, tmp_path, target):
    with pytest.raises(ValueError, match="no collections"):
        ingestion.load_database_replace(spark, str(tmp_path), target)
