"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

When fingerprints are split into bit blocks, two within Hamming distance r differ in at most r blocks (Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Fingerprints are therefore sharded by block, with one
BK-tree per shard. A regular shard is searched locally. An oversized shard is split into parts, whose trees are
broadcast and probed by the other parts. Each task reduces its matches to star graphs, so it never emits more edges
than it has fingerprints.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from docfolio.llm.bk_tree import BkForest
from docfolio.llm.components import EDGE_SCHEMA, LocalComponents, connected_components
from docfolio.llm.frames import (
    join_lookup_table,
    document_key,
    temp_column_name,
    with_block_results,
)
from docfolio.operators.joins import salted_left_join
from docfolio.session import checkpoint

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Target number of unrelated fingerprints per shard, used to choose the shard key width.
TYPICAL_SHARD_SIZE = 256

# Shards with more fingerprints than this are oversized and are split into parts.
TREE_NODES = 4_096

# Approximate number of fingerprints indexed and searched per applyInArrow call.
FOREST_NODES = 50_000

# Broadcast threshold for the trees of oversized shards, in nodes (24 bytes each). Above it, a shuffle join is used.
BROADCAST_NODES = 1_000_000

# Number of shingles per chunk when summing the bit votes of a long text.
VOTE_SHINGLES = 65_536

TREE_SCHEMA = "shard long, part long, fingerprints array<long>, edges array<long>, children array<long>"


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` column. A bit is set if it is set in over half of the XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_block(column: pa.Array) -> list[tuple]:
        return [
            (_compute_simhash(text or b"", shingle_words),)
            for text in column.cast(pa.large_binary()).to_pylist()
        ]

    return with_block_results(docs, "text", fingerprint_block, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) for each input row.

    Groups are the connected components of documents within Hamming distance ``max_distance``. The search is exact.

    Null, empty and blank texts get fingerprint 0 and are matched normally. Texts are never truncated, and tied bits
    are 0. Rows with null or duplicate ids are grouped by their own text, and a group with only null ids has a null
    ``component_id``. Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    fingerprints = _checkpoint_fingerprints(docs, shingle_words)
    grouped = salted_left_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
        spread_by="document",
    )
    return grouped.selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per group in ``near_duplicate_groups``, with all columns."""
    key = temp_column_name()
    representatives = _find_group_representatives(
        _checkpoint_fingerprints(docs, shingle_words), max_distance
    )
    representative_keys = representatives.filter("first = leader").select(
        col("leader").alias(key)
    )
    return (
        docs.withColumn(key, document_key())
        .join(representative_keys, key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    total = fingerprints.count()
    masks = _shard_masks(total, max_distance)
    shard_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    sharded = fingerprints.select(
        "fingerprint", explode(array(*shard_keys)).alias("shard")
    )
    oversized_shards = (
        sharded.groupBy("shard")
        .agg(ceil(F.count("*") / TREE_NODES).alias("parts"))
        .filter("parts > 1")
    )
    sharded = join_lookup_table(
        sharded, checkpoint(oversized_shards), "shard", spread_by="fingerprint"
    )

    forest_id = pmod("shard", lit(total * len(masks) // FOREST_NODES + 1)).alias(
        "forest"
    )
    forests = sharded.filter("parts IS NULL").groupBy(forest_id)
    local_edges = forests.applyInArrow(
        lambda table: _search_local_trees(max_distance, table), EDGE_SCHEMA
    )
    return local_edges.unionByName(
        _link_oversized_shards(sharded.filter("parts IS NOT NULL"), max_distance)
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), VOTE_SHINGLES):
        bits = np.unpackbits(hashes[start : start + VOTE_SHINGLES].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def _checkpoint_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("document"), "text")
    return checkpoint(with_fingerprints(keyed_docs, shingle_words).drop("text"))


def _find_group_representatives(rows: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its ``first`` document and its group's first (``leader``), null ids last."""
    sort_key = expr("struct(document.doc_id IS NULL AS has_no_id, document)")
    first_docs = checkpoint(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        link_fingerprints(first_docs, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = checkpoint(
        first_docs.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    with_representatives = salted_left_join(
        with_roots, representatives, "root", spread_by="fingerprint"
    )
    return with_representatives.selectExpr(
        "fingerprint", "first.document AS first", "leader.document AS leader"
    )


def _shard_masks(total: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one mask."""
    target_bits = min((total // TYPICAL_SHARD_SIZE).bit_length(), FINGERPRINT_BITS // 2)
    blocks_per_mask = next(
        n for n in count(1) if FINGERPRINT_BITS * n >= target_bits * (n + max_distance)
    )
    blocks = np.array_split(
        np.int64(1) << np.arange(FINGERPRINT_BITS), blocks_per_mask + max_distance
    )
    return [
        int(np.concatenate(mask_blocks).sum())
        for mask_blocks in combinations(blocks, blocks_per_mask)
    ]


def _search_local_trees(max_distance: int, rows: pa.Table) -> pa.Table:
    fingerprints = rows["fingerprint"].to_numpy()
    _, first_indices, shard_indices = np.unique(
        rows["shard"].to_numpy(), return_index=True, return_inverse=True
    )
    components = LocalComponents(fingerprints)
    roots = first_indices[shard_indices]
    for probes, nodes in BkForest.build(fingerprints, roots).search(
        fingerprints, roots, max_distance
    ):
        components.link(probes, nodes)
    return pa.table(components.stars())


def _link_oversized_shards(sharded: DataFrame, max_distance: int) -> DataFrame:
    parts = sharded.withColumn("part", pmod(xxhash64("fingerprint"), "parts")).groupBy(
        "shard", "part"
    )
    trees = checkpoint(parts.applyInArrow(_build_tree, TREE_SCHEMA))
    probes = trees.selectExpr("shard", "part AS probe_part", "fingerprints AS probes")
    if (trees.agg(F.sum(size("fingerprints"))).first()[0] or 0) <= BROADCAST_NODES:
        part_pairs = probes.join(broadcast(trees), "shard").filter("part <= probe_part")
    else:
        part_pairs = probes.withColumn(
            "part", expr("explode(sequence(0, probe_part))")
        ).join(trees, ["shard", "part"])
    return part_pairs.mapInArrow(
        partial(_search_other_trees, max_distance), EDGE_SCHEMA
    )


def _build_tree(rows: pa.Table) -> pa.Table:
    tree = BkForest.build(rows["fingerprint"].to_numpy(), np.zeros(len(rows), np.int64))
    arrays = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in tree._asdict().items()
    }
    return pa.table({"shard": rows["shard"][:1], "part": rows["part"][:1], **arrays})


def _search_other_trees(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part_pair in (row for batch in batches for row in batch.to_struct_array()):
        tree = BkForest(
            *(part_pair[name].values.to_numpy() for name in BkForest._fields)
        )
        fingerprints = part_pair["probes"].values.to_numpy()
        components = LocalComponents(np.concatenate([tree.fingerprints, fingerprints]))
        for probes, nodes in tree.search(
            fingerprints, np.zeros(len(fingerprints), np.int64), max_distance
        ):
            components.link(len(tree.fingerprints) + probes, nodes)
        yield components.stars()
