import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg

from docfolio.llm import mixing
from docfolio.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, get_physical_plan


def make_documents_with_source(spark, rows):
    return documents(
        spark, rows, clashing="size target copies document", more=", source string"
    )


def test_redistributes_excess_from_capped_sources_by_weight(spark):
    docs_df = make_documents_with_source(
        spark,
        [
            (1, "w " * 900, "Z"),
            (2, "w " * 80, "a"),
            (3, "w " * 10, "é"),
            (4, "w " * 410, None),
        ],
    )
    targets_df = plan_mix(docs_df, (1, 2, 3)).select("source", "source_size", "target")
    assert_rows_equal(
        targets_df,
        [("Z", 900, 565.0), ("a", 80, 240.0), ("é", 10, 30.0), (None, 410, 565.0)],
    )


def test_deep_tree_meets_targets_within_one_document_regardless_of_input_order(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(1)
    rows = [
        (
            i,
            "w " * rng.randint(1, 50),
            rng.choice(["hot", "hot", "hot", "b", "c", None]),
        )
        for i in range(900)
    ]
    rows += (
        [(*row, "b") for row in EDGE_CASE_ROWS]
        + [(7, "same row", "c")] * 40
        + [(8, None, "wordless")]
    )
    plan_df = plan_mix(make_documents_with_source(spark, rows), (1, 2, 3))
    plan_rows = plan_df.collect()
    sampled_sizes = Counter()
    assert len(plan_rows) == len(rows) and "Python" not in get_physical_plan(plan_df)
    for row in plan_rows:
        sampled_sizes[row.source] += row.size * row.copies
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    assert all(
        abs(sampled_sizes[source] - target) < 50 for source, target in targets.items()
    )

    mixed_df = mix_sources(
        make_documents_with_source(spark, reversed(rows)).repartition(5), (1, 2, 3)
    )
    assert mixed_df.columns == make_documents_with_source(spark, []).columns
    expected = [
        (row.doc_id, row.source, "extra")
        for row in plan_rows
        for _ in range(row.copies)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "source", "copies"), expected)


def test_sampling_probability_is_independent_of_document_size(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(pow(3, id % 4))) AS text",
        "string(id DIV 4) AS source",
    )
    sampling_rates = (
        plan_mix(docs_df, [1], scale=0.3).groupBy("size").agg(avg("copies")).collect()
    )
    assert [rate for _, rate in sampling_rates] == pytest.approx([0.3] * 4, abs=0.03)


def test_sources_can_be_weighted_by_name(spark):
    docs_df = make_documents_with_source(
        spark,
        [(i, "w", source) for i, source in enumerate(["a", None, "unlisted"] * 20)],
    )
    assert_rows_equal(
        mix_sources(docs_df, {"a": 2, None: 1}).groupBy("source").count(),
        [("a", 40), (None, 20)],
    )


def test_empty_input_returns_empty_result(spark):
    assert plan_mix(make_documents_with_source(spark, []), (1, 2, 3)).isEmpty()
