import random

import numpy as np
import pytest
import xxhash

from docfolio.llm import simhash
from docfolio.llm.bk_tree import BkForest, hamming_distance
from docfolio.llm.components import EDGE_SCHEMA, connected_components
from docfolio.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_rows_equal


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    value = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return value - (value >> 63 << 64)


def propagate_min_labels(fingerprints: np.ndarray, labels: np.ndarray) -> np.ndarray:
    adjacency = hamming_distance(fingerprints[:, None], fingerprints) <= 3
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def generate_random_walks(num_walks: int, num_steps: int) -> np.ndarray:
    rng, visited = random.Random(1), set()
    for _ in range(num_walks):
        value = rng.getrandbits(64)
        for _ in range(num_steps):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 1, 2, 3, 3, 4]))
            )
            visited.add(value)
    return np.array(list(visited), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 3, 40])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_random_walks(10, 60)
    roots = np.zeros(len(fingerprints), np.int64)
    pairs = [
        pair
        for batch in BkForest.build(fingerprints, roots).search(
            fingerprints, roots, radius
        )
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(
        zip(
            *np.nonzero(hamming_distance(fingerprints[:, None], fingerprints) <= radius)
        )
    )


def test_connected_components_labels_long_path_with_min_node(spark):
    nodes = random.Random(1).sample(range(-100, 100), 200)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])], EDGE_SCHEMA
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 60)
    try:
        assert_rows_equal(
            connected_components(edges_df), [(node, -100) for node in range(-99, 100)]
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    "limits", [{"TREE_NODES": 3}, {"TREE_NODES": 3, "BROADCAST_NODES": 0}]
)
def test_oversized_shards_preserve_connectivity(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(simhash, name, limit)
    fingerprints = generate_random_walks(12, 50)
    edges_df = link_fingerprints(
        spark.createDataFrame(zip(fingerprints.tolist()), "fingerprint long"), 3
    )
    expected = zip(
        fingerprints.tolist(), propagate_min_labels(fingerprints, fingerprints).tolist()
    )
    assert_rows_equal(
        connected_components(edges_df),
        [(node, root) for node, root in expected if node != root],
    )


@pytest.mark.parametrize("total", [0, 10**6, 10**9, 10**12])
def test_similar_fingerprints_share_a_shard_at_any_corpus_size(total):
    masks = simhash._shard_masks(total, 3)
    rng = random.Random(1)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    texts = [
        f"{generate_prose(400, seed)} {generate_prose(extra, extra)}"
        for seed in range(12)
        for extra in (0, 0, 1, 2, 4, 30)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*texts, texts[0].replace("b", "B"), "a b c d", generate_prose(70_000, 1)]
        ),
    ]
    docs_df = documents(spark, rows, clashing="fingerprint component_id document")
    fingerprints = np.array([fingerprint(text) for _, text in rows])
    labels = propagate_min_labels(
        fingerprints,
        np.array([np.inf if doc_id is None else doc_id for doc_id, _ in rows]),
    )
    component_ids = [None if label == np.inf else int(label) for label in labels]
    assert len(set(component_ids)) < len(set(fingerprints))
    assert_rows_equal(
        near_duplicate_groups(docs_df),
        zip((doc_id for doc_id, _ in rows), fingerprints.tolist(), component_ids),
    )

    representative_ids = dict(
        zip(propagate_min_labels(fingerprints, fingerprints), component_ids)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip(representative_ids.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
