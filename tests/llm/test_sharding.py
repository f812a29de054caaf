import random
import zlib

import numpy as np

from docfolio.llm import sharding
from docfolio.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_rows_equal


def test_pack_bins_matches_group_load_to_remaining_capacity():
    remaining_capacity = np.array([[1.0, 0.2, 1.0], [1.0, 1.0, 0.2], [0.1, 5.0, 5.0]])
    assert pack_bins(
        np.array([[0.3, 0.5, 0.0], [0.3, 0.0, 0.5]]), remaining_capacity
    ).tolist() == [1, 0]


def test_balances_bytes_tokens_and_rows_and_colocates_duplicates_with_many_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "LANE_GROUPS", 1_000)
    rng = random.Random(1)
    texts = [
        f"{i} "
        + rng.choice(["w ", "longword" * 3 + " "]) * int(rng.lognormvariate(2, 1))
        for i in range(4_000)
    ]
    rows = list(enumerate(texts + texts[:100] * 3 + texts[:1] * 60))
    manifest_df = assign_shards(documents(spark, rows), 6).drop("document")
    manifest_pdf = manifest_df.toPandas()
    shard_loads = manifest_pdf.groupby("shard").agg(
        {"size": "sum", "n_tokens": "sum", "slot": "count"}
    )
    assert list(shard_loads.index) == list(range(6))
    assert (
        (shard_loads.max() - shard_loads.min()) / shard_loads.mean() < [0.01, 0.1, 0.1]
    ).all()
    assert (
        manifest_pdf.groupby(manifest_pdf.doc_id.map(dict(rows))).shard.nunique().max()
        == 1
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest_pdf.groupby("shard").slot
    )
    assert_rows_equal(
        assign_shards(documents(spark, reversed(rows)).repartition(7), 6).drop(
            "document"
        ),
        manifest_df,
    )


def test_long_texts_from_different_partitions_do_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_GROUPS", 500)
    length_expr = "int(if(id % 500 = 0, 4000, id % 40))"
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", f"concat(id, repeat('w', {length_expr})) AS text"
    )
    sizes = [
        size
        for _, size in assign_shards(docs_df, 8).groupBy("shard").sum("size").collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)


def test_shards_stay_balanced_when_shard_count_exceeds_groups_per_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "LANE_GROUPS", 250)
    docs_df = spark.range(90_000).selectExpr(
        "id AS doc_id", "concat(id, repeat(' w', int(id % 40))) AS text"
    )
    sizes = [
        size
        for _, size in assign_shards(docs_df, 300)
        .groupBy("shard")
        .sum("size")
        .collect()
    ]
    assert len(sizes) == 300 and max(sizes) < 1.1 * min(sizes)


def test_splits_oversized_duplicate_group_across_shards(spark):
    rows = enumerate(
        [generate_prose(30, 0)] * 1_000
        + [generate_prose(30, seed) for seed in range(2_000)]
    )
    sizes = [
        size
        for _, size in assign_shards(documents(spark, rows), 8)
        .groupBy("shard")
        .sum("size")
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, generate_prose(200_000, 1))]
    docs_df = documents(spark, rows, clashing="size shard group")
    manifest_df = assign_shards(docs_df, 24)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        manifest_df.select("doc_id", "size", "text_crc32"),
        [(i, len(t) + 8, zlib.crc32(t)) for i, t in encoded],
    )
    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.columns == ["doc_id", "text", "size", "group", "slot", "shard"]
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    assert_rows_equal(
        written_df.select("doc_id", "shard", "slot"),
        manifest_df.select("doc_id", "shard", "slot"),
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
