import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    hll_sketch_agg,
    sha1,
    spark_partition_id,
)

from docfolio.operators import joins, ordering
from docfolio.operators.frames import (
    create_small_dataframe,
    with_columns_evaluated_once,
)
from docfolio.operators.sampling import sample_per_group
from docfolio.operators.sketches import distinct_estimate, heavy_hitters
from docfolio.operators.versions import (
    get_newer_versions,
    build_changelog,
    get_new_records,
)
from tests.support import assert_rows_equal, get_physical_plan


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_global_row_number_stays_distributed_with_skewed_sort_key(
    spark, many_partitions
):
    df = spark.range(3000).selectExpr("id", "IF(id % 2 = 0, 5, id % 11) AS value")
    numbered_df = ordering.with_global_row_number(df, [desc("value"), asc("id")])
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.value, row.id))
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )
    assert max_partition_rows(numbered_df) < 750


@pytest.mark.parametrize("count", [3, ordering.TOP_K_ROWS + 500, 9000])
def test_take_first_returns_top_rows_for_any_limit(spark, many_partitions, count):
    top_df = ordering.take_first(spark.range(3000).repartition(5), {"id": False}, count)
    assert sorted(row.id for row in top_df.collect()) == list(range(3000))[-count:]


@pytest.mark.parametrize(("rises", "count"), [(True, 5), (True, 31), (False, 31)])
def test_take_first_sorts_only_key_columns_for_large_limit(
    spark, monkeypatch, rises, count
):
    df = spark.range(60).selectExpr(
        "id", "struct(nullif(id % 4, 0) AS at) AS meta", "repeat('x', 99) AS body"
    )
    sort_spec = {"meta.at": rises, "id": True}
    sorted_columns = []
    checkpoint = ordering.checkpoint
    monkeypatch.setattr(ordering, "TOP_K_ROWS", 1)
    monkeypatch.setattr(
        ordering,
        "checkpoint",
        lambda keys_df: sorted_columns.extend(keys_df.columns) or checkpoint(keys_df),
    )
    expected_df = df.orderBy(*ordering.sort_order(sort_spec)).limit(count)
    assert_rows_equal(
        ordering.take_first(df, sort_spec, count).select("id"), expected_df.select("id")
    )
    assert sorted_columns == ["key_0", "key_1", "row_no"]


def test_salted_join_matches_left_join_and_distributes_skewed_key(
    spark, many_partitions
):
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "id * 2 AS found")
    joined_df = joins.salted_left_join(df, lookup_df, "key", spread_by="id")
    assert_rows_equal(joined_df, df.join(lookup_df, "key", "left"))
    assert max_partition_rows(joined_df.filter("found = 14")) < 500


@pytest.mark.parametrize(
    ("most_keys", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_threshold(
    spark, many_partitions, monkeypatch, most_keys, join
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", most_keys)
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, id string"
    )
    flagged_df = joins.flag_matching_keys(
        df, spark.createDataFrame([(1,), (None,)], "key int"), "listed", spread_by="id"
    )
    assert join in get_physical_plan(flagged_df)
    assert_rows_equal(
        flagged_df,
        [(1, "a", True), (1, "b", True), (2, "c", False), (None, "d", False)],
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORD_BITS", 8)
    keys_df = spark.range(0, 50_000, 50).selectExpr("int(id) AS id")
    candidates_df = joins.bloom_prefilter(spark.range(50_000), keys_df, ["id"])
    assert "BroadcastHashJoin" in get_physical_plan(candidates_df)
    assert keys_df.subtract(candidates_df).isEmpty()
    assert 1000 < candidates_df.count() < 2000
    assert_rows_equal(
        joins.bloom_anti_join(spark.range(50_000), keys_df, ["id"]),
        spark.range(50_000).subtract(keys_df),
    )


def test_only_newer_versions_are_kept(spark):
    schema = "_id string, batch_no int, change_id bigint"
    stored_rows = [
        ("first", None, None),
        ("same", 2, 5),
        ("ahead", 2, 1),
        ("behind", 1, 9),
        ("untouched", 1, 1),
    ]
    stored_df = spark.createDataFrame(stored_rows, schema)
    incoming_rows = [
        ("first", 1, 1),
        ("same", 2, 5),
        ("ahead", 1, 9),
        ("behind", 2, 1),
        ("new", 1, 1),
        ("new", 1, 2),
    ]
    incoming_df = spark.createDataFrame(incoming_rows, schema)
    upserts = [("first", 1, 1), ("behind", 2, 1), ("new", 1, 2)]
    assert_rows_equal(get_newer_versions(incoming_df, stored_df), upserts)
    retractions = [("first", None, None, -1), ("behind", 1, 9, -1)]
    assert_rows_equal(
        build_changelog(incoming_df, stored_df),
        [*((*row, 1) for row in upserts), *retractions],
    )


def test_get_new_records_drops_existing_keys_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORD_BITS", 1)
    incoming_df = spark.createDataFrame(
        [("x", 1), ("x", 2), ("x", 2)], "text string, key int"
    )
    assert_rows_equal(
        get_new_records(
            incoming_df, spark.createDataFrame([(1,), (1,), (3,)], "key int"), ["key"]
        ),
        [("x", 2)],
    )


def test_computed_column_is_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(
        spark.range(5), digest=sha1(col("id").cast("string"))
    )
    assert (
        get_physical_plan(df.filter("digest > '5' AND digest < 'c'")).count("sha1(")
        == 1
    )


def test_create_small_dataframe_preserves_double_precision(spark):
    rows = [("a", 0.1 + 0.2, [1e-300, 2.0]), (None, None, [])]
    assert [
        tuple(row)
        for row in create_small_dataframe(
            spark, rows, "name string, x double, xs array<double>"
        ).collect()
    ] == rows


def test_sample_per_group_has_exact_size_regardless_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "IF(id < 30, 'few', 'many') AS kind")
    single_partition_df, multi_partition_df = (
        sample_per_group(df.repartition(n), "kind", ["id"], 100, seed=1) for n in (1, 7)
    )
    assert_rows_equal(single_partition_df, multi_partition_df)
    assert_rows_equal(
        single_partition_df.groupBy("kind").count(), [("few", 30), ("many", 100)]
    )
    assert (
        single_partition_df.intersect(
            sample_per_group(df, "kind", ["id"], 100, seed=2)
        ).count()
        < 45
    )


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    estimate_expr = distinct_estimate(hll_sketch_agg("id", 12))
    baseline = spark.range(0, 100_000, numPartitions=1).agg(estimate_expr).first()[0]
    assert (
        baseline
        == spark.range(100_000).union(spark.range(50_000)).agg(estimate_expr).first()[0]
    )
    assert baseline == pytest.approx(100_000, rel=0.05)


@pytest.mark.parametrize("partitions", [1, 6])
def test_heavy_hitters_error_bounds_hold_when_sketch_capacity_is_exceeded(
    spark, partitions
):
    rng = random.Random(3)
    rows = [
        (
            rng.choice("ab"),
            int(rng.paretovariate(0.8)) if n % 2 else -n,
            rng.randint(1, 50),
        )
        for n in range(60_000)
    ]
    exact_weights, side_totals = Counter(), Counter()
    for side, item, weight in rows:
        exact_weights[side, item] += weight
        side_totals[side] += weight
    df = spark.createDataFrame(
        rows, "side string, item bigint, weight bigint"
    ).repartition(partitions)
    heavy_hitters_df = heavy_hitters(
        df, "side", ["a", "b"], ["item"], "weight", share=0.02, error=0.005
    )
    estimates = {
        (side, item): weight for side, item, weight in heavy_hitters_df.collect()
    }
    assert {
        key
        for key, weight in exact_weights.items()
        if weight >= 0.02 * side_totals[key[0]]
    } <= estimates.keys()
    assert any(weight < exact_weights[key] for key, weight in estimates.items())
    for key, weight in estimates.items():
        assert 0 <= exact_weights[key] - weight <= 0.005 * side_totals[key[0]]
        assert exact_weights[key] >= 0.015 * side_totals[key[0]]
