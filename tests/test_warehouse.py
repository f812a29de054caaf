import csv
import itertools
from datetime import date
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from docfolio import Mode, Warehouse
from docfolio.operators.links import join_children
from docfolio.operators.normalize import LINK_COLUMNS
from docfolio.warehouse import loading, store
from docfolio.warehouse.formats import create_reader
from docfolio.warehouse.loading import compact, load_documents
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
    stopping_before_load,
    utc,
)

BATCH_STRATEGY = st.dictionaries(
    st.sampled_from("abcd"), st.none() | st.lists(st.integers(0, 9))
)


def load_lists(warehouse, items_by_id, mode):
    documents_df = warehouse.spark.createDataFrame(
        list(items_by_id.items()), "_id string, items array<int>"
    ).coalesce(1)
    with warehouse.load() as load:
        load_documents(load, "lists", documents_df, mode)


def assert_stored_lists(warehouse, items_by_id):
    root_df = warehouse.table("lists")
    items_df = warehouse.table("lists__items")
    expected = [
        (key, item, index)
        for key, values in items_by_id.items()
        for index, item in enumerate(values or [])
    ]
    assert_rows_equal(root_df.select("_id"), zip(items_by_id))
    assert_rows_equal(join_children(root_df, items_df), expected)
    assert items_df.count() == len(expected)


def test_merge_removes_stale_child_rows(warehouse):
    load_lists(warehouse, {"a": [1, 2, 3], "b": [4]}, Mode.MERGE)
    for updated_items in ([9], [], [5, None], None):
        load_lists(warehouse, {"a": updated_items}, Mode.MERGE)
        assert_stored_lists(warehouse, {"a": updated_items, "b": [4]})


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(BATCH_STRATEGY, min_size=2, max_size=4))
def test_merge_upserts_by_key_and_is_idempotent(spark, batches):
    warehouse, expected = Warehouse(spark), {}
    for batch in [*batches, batches[-1]]:
        load_lists(warehouse, batch, Mode.MERGE)
        expected |= batch
    assert_stored_lists(warehouse, expected)


def test_append_links_child_rows_to_their_document_version(warehouse):
    load_lists(warehouse, {"a": [1, 2]}, Mode.APPEND)
    load_lists(warehouse, {"a": [3]}, Mode.APPEND)
    versions_df = warehouse.table("lists").withColumn(
        "load", col("_load_id").cast("int")
    )
    joined_df = join_children(versions_df, warehouse.table("lists__items"))
    assert_rows_equal(joined_df.select("load", "value"), [(1, 1), (1, 2), (2, 3)])


def test_merge_replaces_all_appended_versions(warehouse):
    load_lists(warehouse, {"a": [1], "b": [2]}, Mode.APPEND)
    load_lists(warehouse, {"a": [3]}, Mode.APPEND)
    load_lists(warehouse, {"a": [4]}, Mode.MERGE)
    assert_stored_lists(warehouse, {"a": [4], "b": [2]})


def test_replace_drops_obsolete_child_tables(spark, warehouse):
    load_lists(warehouse, {"a": [1]}, Mode.MERGE)
    with warehouse.load() as load:
        load_documents(
            load, "lists", spark.createDataFrame([("z",)], "_id string"), "replace"
        )
    assert list(warehouse.snapshot().tables) == ["lists"]
    assert_rows_equal(warehouse.table("lists").select("_id"), [("z",)])


@pytest.mark.parametrize(("rewrite_share", "changes_left"), [(0.0, 0), (1e9, 1)])
def test_accumulated_merges_trigger_compaction(
    warehouse, monkeypatch, rewrite_share, changes_left
):
    monkeypatch.setattr(loading, "MAX_CHANGES", 2)
    monkeypatch.setattr(loading, "REWRITE_SHARE", rewrite_share)
    for batch in (
        {"a": [1], "b": [2], "c": [3]},
        {"a": [4, 5]},
        {"a": [6], "d": [7]},
        {"b": []},
    ):
        load_lists(warehouse, batch, Mode.MERGE)
    assert [len(table.changes) for table in warehouse.snapshot().tables.values()] == [
        changes_left
    ] * 2
    assert_stored_lists(warehouse, {"a": [6], "b": [], "c": [3], "d": [7]})
    load_lists(warehouse, {"d": [8]}, Mode.MERGE)
    assert_stored_lists(warehouse, {"a": [6], "b": [], "c": [3], "d": [8]})


def test_appends_are_compacted_to_stay_within_folder_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 4)
    for row_id in range(8):
        with warehouse.load() as load:
            load.append("log", spark.range(row_id, row_id + 1, numPartitions=1))
    assert len(load.tables["log"].folders) == 4
    assert_rows_equal(warehouse.table("log"), zip(range(8)))


def test_compacted_collection_is_readable_as_plain_parquet(spark, warehouse):
    load_lists(warehouse, {"a": [1], "b": [2]}, Mode.MERGE)
    load_lists(warehouse, {"a": [3]}, Mode.MERGE)
    with warehouse.load() as load:
        compact(load, "lists")
    [folder] = load.tables["lists__items"].folders
    assert_rows_equal(
        spark.read.parquet(warehouse.folder / folder).select("value"), [(2,), (3,)]
    )
    assert "Join" not in get_physical_plan(warehouse.table("lists__items"))


@pytest.mark.parametrize(("most_bytes", "most_rows"), [(2**20, 0), (0, 50)])
def test_unchanged_child_rows_are_not_shuffled(
    warehouse, many_partitions, monkeypatch, most_bytes, most_rows
):
    monkeypatch.setattr(store, "BROADCAST_CHANGE_BYTES", most_bytes)
    items_by_id = {str(key): [key] * 5 for key in range(1_000)}
    load_lists(warehouse, items_by_id, Mode.APPEND)
    for batch in ({"7": [1], "new": [2]}, {"7": [3, 4], "8": []}):
        load_lists(warehouse, batch, Mode.MERGE)
        items_by_id |= batch
    assert_stored_lists(warehouse, items_by_id)
    assert count_shuffled_rows(warehouse.table("lists__items")) <= most_rows


def test_exceeding_filter_key_limit_triggers_compaction(
    warehouse, many_partitions, monkeypatch
):
    monkeypatch.setattr(store, "BROADCAST_CHANGE_BYTES", 0)
    monkeypatch.setattr(loading, "FILTER_KEYS", 3)
    items_by_id, pending_change_counts = {}, []
    for batch in (
        {str(key): [key] for key in range(100)},
        {"7": [1], "new": [2]},
        {"7": [3, 4], "8": []},
    ):
        load_lists(warehouse, batch, Mode.MERGE)
        items_by_id |= batch
        pending_change_counts.append(len(warehouse.snapshot().tables["lists"].changes))
    assert pending_change_counts == [0, 1, 0]
    assert_stored_lists(warehouse, items_by_id)
    assert count_shuffled_rows(warehouse.table("lists__items")) == 0


def test_compaction_preserves_clustering(warehouse):
    with warehouse.load() as load:
        load.create("lists__items", root="lists", cluster_by="value")
    load_lists(warehouse, {"a": [3, 1], "b": [2]}, Mode.MERGE)
    load_lists(warehouse, {"b": [2, 4, 0]}, Mode.MERGE)
    with warehouse.load() as load:
        compact(load, "lists")
    assert [row.value for row in warehouse.table("lists__items").collect()] == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_null_document_id_fails_load(warehouse):
    with pytest.raises(Exception, match="A document has no _id"):
        load_lists(warehouse, {"a": [1], None: [2]}, Mode.MERGE)
    assert warehouse.snapshot().tables == {}


def test_interrupted_load_leaves_tables_unchanged(warehouse):
    load_lists(warehouse, {"a": [1]}, Mode.MERGE)
    with stopping_before_load(2):
        load_lists(warehouse, {"a": [2]}, Mode.MERGE)
    assert_stored_lists(warehouse, {"a": [1]})
    assert [Path(folder).name[:13] for folder in warehouse.unused_folders()] == [
        "load-00000002"
    ] * 2
    load_lists(warehouse, {"b": [3]}, Mode.MERGE)
    assert_stored_lists(warehouse, {"a": [1], "b": [3]})


def test_snapshots_remain_readable_after_later_loads(warehouse):
    load_lists(warehouse, {"old": [1]}, Mode.REPLACE)
    load_lists(warehouse, {"new": [2]}, Mode.REPLACE)
    assert_rows_equal(warehouse.snapshot(1).table("lists").select("_id"), [("old",)])
    assert_rows_equal(warehouse.sql("SELECT value FROM lists__items"), [(2,)])


def test_second_concurrent_commit_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.load("slow", 1), warehouse.load(
        "fast", 1
    ):
        pass
    assert warehouse.snapshot().progress == {"fast": 1}


def test_snapshot_defaults_to_latest_load(warehouse):
    for step in range(19):
        assert warehouse.snapshot().number == step
        with warehouse.load("job", step):
            pass
    assert warehouse.unfinished("job", range(21)) == [19, 20]


def test_schema_evolution_adds_columns_and_routes_type_conflicts_to_variant_columns(
    spark, warehouse
):
    batches = [
        ("score bigint", ("a", 1)),
        ("score int, note string", ("b", 2, "new")),
        ("score string", ("c", "high")),
        ("score double", ("d", 0.5)),
    ]
    for fields, row in batches:
        with warehouse.load() as load:
            load_documents(
                load,
                "t",
                spark.createDataFrame([row], f"_id string, {fields}"),
                Mode.MERGE,
            )
    stored_df = warehouse.table("t").drop(*LINK_COLUMNS)
    assert stored_df.columns == [
        "_id",
        "score",
        "note",
        "score__v_text",
        "score__v_double",
    ]
    assert_rows_equal(
        stored_df,
        [
            ("a", 1, None, None, None),
            ("b", 2, "new", None, None),
            ("c", None, None, "high", None),
            ("d", None, None, None, 0.5),
        ],
    )


def test_replace_partitions_overwrites_only_listed_partitions(spark, warehouse):
    january, february, march = (date(2020, month, 1) for month in (1, 2, 3))

    def replace_months(rows, months):
        with warehouse.load() as load:
            load.replace_partitions(
                "t", spark.createDataFrame(rows, "n int, month date"), "month", months
            )

    replace_months([(1, january), (2, february), (3, march)], None)
    replace_months([(20, february)], [february, march])
    assert_rows_equal(warehouse.table("t"), [(1, january), (20, february)])
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        warehouse.table("t").filter("month = '2020-01-01'")
    )
    with pytest.raises(ValueError, match="outside the partitions"):
        replace_months([(10, january)], [march])
    replace_months([], [january, february])
    assert_rows_equal(warehouse.table("t").select("n", "month"), [])


@pytest.mark.parametrize("format", ["csv", "json"])
def test_round_trip_preserves_arbitrary_text(spark, warehouse, format):
    fragments = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\ufeff",
        " ",
        "😀",
    ]
    texts = [
        None,
        "null",
        "NA",
        "\\N",
        "x" * 300_000,
        *sorted(set(map("".join, itertools.product(fragments, repeat=3)))),
    ]
    rows = [
        (text, n, texts[-n], 0.1 * n, utc("1960-01-01T00:00:00.000001"))
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "first string, number int, second string, x double, at timestamp"
    )
    with warehouse.load() as load:
        stored_df = load.replace(
            "t", df.select("*", col("first").alias("last")), format
        )
    assert collect_rows(stored_df.orderBy("number")) == [(*row, row[0]) for row in rows]


def test_publish_writes_standard_csv_and_replaces_previous_report(spark, warehouse):
    for name in ("old", 'new, "quoted"'):
        warehouse.publish(
            "report",
            spark.createDataFrame(
                [(name, None, 2)], "name string, gap int, n int"
            ).coalesce(1),
        )
    [folder] = warehouse.snapshot().tables["report"].folders
    [csv_path] = Path(warehouse.folder / folder).glob("part-*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["name", "gap", "n"],
        ['new, "quoted"', "", "2"],
    ]
    assert_rows_equal(
        create_reader(spark, "csv").load(str(csv_path)), [('new, "quoted"', None, 2)]
    )


def test_catalog_name_resolves_to_latest_committed_report(spark, target):
    def publish_report(*values):
        Warehouse(spark, target).publish(
            "report", spark.sql(f"SELECT * FROM VALUES {', '.join(values)}")
        )

    with Warehouse(spark, target, namespace="readers").load():
        pass
    publish_report("('old')", "('older')")
    assert_rows_equal(spark.table("readers.report"), [("old",), ("older",)])
    publish_report("('two\\nlines')")
    with stopping_before_load(4):
        publish_report("('stopped')")
    assert_rows_equal(spark.table("readers.report"), [("two\nlines",)])
    publish_report("('', 2)")
    assert_rows_equal(spark.newSession().sql("SELECT * FROM readers.report"), [("", 2)])
    assert_rows_equal(
        Warehouse(spark, target).snapshot(2).table("report"), [("old",), ("older",)]
    )


def test_direct_read_of_table_folder_does_not_mix_loads(spark, warehouse):
    for _ in range(2):
        with warehouse.load() as load:
            load.replace("whole", spark.range(2))
            load.replace_partitions(
                "divided", spark.range(2).selectExpr("id", "id AS part"), "part"
            )
    for table_name in ("whole", "divided"):
        assert (
            spark.read.schema("id long")
            .parquet(warehouse.folder / table_name)
            .isEmpty()
        )
    assert len(warehouse.unused_folders()) == 2
