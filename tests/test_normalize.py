import pytest

from docfolio import Warehouse
from docfolio.operators.links import join_children
from docfolio.operators.normalize import LINK_COLUMNS, normalize
from docfolio.plans import ingestion
from docfolio.plans.ingestion_sql import latest_versions_sql
from tests.support import assert_rows_equal, get_physical_plan, run_sql


def test_flattens_structs_and_explodes_arrays_and_maps_into_child_tables(spark):
    schema = """
        _id string, `odd.Key` int, homeAddress struct<geoPoint: struct<lat: double>, tags: array<string>>,
        grid array<array<int>>, scores map<string, int>
    """
    documents_df = spark.createDataFrame(
        [
            ("a", 1, ((2.5,), ["x", None]), [[1, 2], None, []], {"k": 3}),
            ("b", None, None, None, {}),
        ],
        schema,
    )
    tables = normalize(documents_df, "t", "load")
    assert set(tables) == {
        "t",
        "t__home_address__tags",
        "t__grid",
        "t__grid__value",
        "t__scores",
    }
    assert tables["t"].columns == [
        "_id",
        "odd_key",
        "home_address__geo_point__lat",
        "_row_id",
        "_load_id",
    ]
    assert_rows_equal(
        tables["t"].drop(*LINK_COLUMNS), [("a", 1, 2.5), ("b", None, None)]
    )
    assert_rows_equal(
        tables["t__home_address__tags"].select("_list_idx", "value"),
        [(0, "x"), (1, None)],
    )
    assert_rows_equal(tables["t__scores"].select("key", "value"), [("k", 3)])
    assert tables["t__grid"].count() == 3
    assert_rows_equal(
        join_children(tables["t__grid"], tables["t__grid__value"]), [(1, 0), (2, 1)]
    )
    assert not any("Exchange" in get_physical_plan(df) for df in tables.values())


@pytest.mark.parametrize(
    "fields",
    [
        "userName string, user_name string",
        "a__b int, a struct<b: int>",
        "_row_id string",
        "items array<struct<_parent_id: int>>",
        "a__b array<int>, a array<struct<b: array<int>>>",
    ],
)
def test_rejects_name_collisions_after_flattening(spark, fields):
    with pytest.raises(ValueError, match="same name"):
        normalize(spark.createDataFrame([], f"_id string, {fields}"), "t", "load")


def test_each_version_has_unique_row_id(spark):
    rows = [("a", 1, 11), ("a", 11, 1), ("a@1", 1, 1)]
    versions_df = spark.createDataFrame(rows, "_id string, batch_no int, line_id int")
    root_dfs = [
        normalize(versions_df, "t", load_id, versioned=True)["t"]
        for load_id in ("1", "2")
    ]
    assert root_dfs[0].union(root_dfs[1]).select("_row_id").distinct().count() == 6


def test_root_table_contains_all_listings_with_deterministic_row_ids(spark, database):
    expected_sql = f"""
        SELECT _id, name, price, last_scraped, host.host_id, host.host_name, address.street, address.town,
               address.geo.lat, address.geo.lon
        FROM {latest_versions_sql("listings")}
    """
    root_df = ingestion.normalize_root(spark, database)
    assert_rows_equal(root_df.drop(*LINK_COLUMNS), run_sql(database, expected_sql))
    assert root_df.select("_row_id").dropna().distinct().count() == root_df.count()
    rerun_df = ingestion.normalize_root(spark, database, "later")
    assert_rows_equal(
        root_df.select("_id", "_row_id"), rerun_df.select("_id", "_row_id")
    )


def test_tags_reference_parent_review_and_root_listing(spark, database, target):
    expected_sql = f"""
        SELECT _id, review_idx, generate_subscripts(review.tags, 1) - 1, unnest(review.tags)
        FROM (
            SELECT _id, generate_subscripts(reviews, 1) - 1 AS review_idx, unnest(reviews) AS review
            FROM {latest_versions_sql("listings")}
        )
    """
    tags_df = ingestion.unnest_nested_arrays(spark, database, target)
    assert_rows_equal(tags_df.drop(*LINK_COLUMNS), run_sql(database, expected_sql))
    rows = tags_df.collect()

    def count_distinct(*columns):
        return len({tuple(row[column] for column in columns) for row in rows})

    assert (
        count_distinct("_row_id")
        == len(rows)
        == Warehouse(spark, target).table("listings__reviews__tags").count()
    )
    assert (
        count_distinct("_parent_id")
        == count_distinct("_id", "review_idx")
        == count_distinct("_parent_id", "_id", "review_idx")
    )
    assert (
        count_distinct("_root_id")
        == count_distinct("_id")
        == count_distinct("_root_id", "_id")
    )
