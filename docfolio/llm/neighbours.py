"""Approximate nearest neighbours by cosine, from a kd-tree of low-dimensional Gaussian projections.

Gaussians are 2-stable: the squared distance of two projected unit vectors, over their true squared distance, follows
a chi-square law (Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space
with a Tiny Index", 2014). A query walks outward through the projected points and verifies them on the original
vectors. It stops when a point nearer than its k-th best would, with the wanted confidence, have come up already.

The tree's top levels divide the space into cells. Each cell is stored as one or more shards with a subtree of their
own. A query searches one shard of its own cell first, and then only the shards that the stopping test still allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    desc,
    forall,
    greatest,
    inline,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from docfolio.functions.values import constant, deterministic_uniform
from docfolio.llm.frames import with_block_results
from docfolio.llm.kd_tree import KdTree
from docfolio.llm.texts import group_starts, lengths_to_offsets, concat_ranges
from docfolio.operators.ordering import top_per_group
from docfolio.session import checkpoint

NUM_PROJECTIONS = 10
CONFIDENCE = 0.98

# The cells are fitted to about this many vectors. All vectors are indexed.
SAMPLE_ROWS = 100_000
SAMPLE_ROWS_PER_CELL = 16

# A shard holds about this many vector components, and a block of queries at most a quarter as many.
SHARD_VALUES = 2**18
QUERY_BLOCK_ROWS = 512
LEAF_ROWS = 64

# Squared distances of unit vectors are exact to well within this.
ROUNDING_TOLERANCE = 1e-12

SHARD_SCHEMA = """
    shard long, ids array<long>, vectors array<array<double>>, copy_nos array<long>,
    axes array<long>, cuts array<double>
"""
QUERY_SCHEMA = "query_id long, vector array<double>, least_score double"
QUERY_BLOCK_SCHEMA = f"shard long, queries array<struct<{QUERY_SCHEMA}>>"
RESULT_SCHEMA = (
    f"shard long, {QUERY_SCHEMA}, found array<struct<vec_id long, score double>>"
)


class Points(NamedTuple):
    vectors: np.ndarray
    norms: np.ndarray
    projected: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array, directions: np.ndarray) -> "Points":
        """Each vector is scaled by a power of two, which changes no cosine and keeps its squares in range."""
        vectors = np.zeros((len(lists), len(directions)))
        vectors[
            np.arange(len(directions)) < pc.list_value_length(lists).to_numpy()[:, None]
        ] = lists.flatten()
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt(np.square(vectors).sum(axis=1))
        return cls(vectors, norms, vectors @ directions / norms[:, None])


@dataclass(frozen=True)
class ShardLayout:
    """Where vectors belong. Cell ``i`` has the shards from ``first_shards[i]`` up to ``first_shards[i + 1]``."""

    directions: np.ndarray
    cells: KdTree
    first_shards: np.ndarray


@dataclass(frozen=True)
class ProjectionIndex:
    """An index of rows with a ``vec_id`` and an ``embedding``.

    A row takes no part, as a candidate or a query, if its id is null or its vector is null, empty, zero or holds a
    null or non-finite component. Shorter vectors are padded with zeros. A candidate id that several rows share counts
    once, by its nearest row, and queries that share an id get one list. Ties go to the smaller id. No rows or no
    queries give no rows, and other columns are ignored.
    """

    layout: ShardLayout
    shards: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        projections: int = NUM_PROJECTIONS,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 42,
    ) -> "ProjectionIndex":
        """Index all rows. A cell with many vectors, such as copies of one, is split into shards by id."""
        vectors = _filter_valid_vectors(rows)
        total, dimensions = vectors.agg(
            count("*"), coalesce(F.max(F.size("vector")), lit(1))
        ).first()
        directions = np.random.default_rng(seed).standard_normal(
            (dimensions, projections)
        )
        shard_rows = max(SHARD_VALUES // dimensions, 1)

        sample = vectors.filter(
            deterministic_uniform(seed, "vec_id", "vector") * total < sample_rows
        ).distinct()
        cell_count = min(total / shard_rows, sample_rows / SAMPLE_ROWS_PER_CELL)
        cells = KdTree.build(_project_vectors(sample, directions), cell_count)
        located = with_block_results(
            vectors, "vector", partial(_locate, directions, cells), "cell int"
        )
        parts = np.ones(cells.leaves, np.int64)
        for cell, size in located.groupBy("cell").count().collect():
            parts[cell] = math.ceil(size / shard_rows)

        first_shards = constant(lengths_to_offsets(parts).tolist(), "array<long>")
        first = first_shards[col("cell")]
        beyond = first_shards[col("cell") + 1]
        sharded = located.withColumn(
            "shard", first + pmod(xxhash64("vec_id", "vector"), beyond - first)
        )
        shards = checkpoint(
            sharded.groupBy("shard").applyInArrow(
                lambda part: _build_shard(directions, part), SHARD_SCHEMA
            )
        )
        return cls(ShardLayout(directions, cells, lengths_to_offsets(parts)), shards)

    def search(
        self, queries: DataFrame, k: int, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Each query's ``k`` nearest rows but its own id: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

        A true neighbour is found with a probability of at least ``confidence``; with 1, every row is verified. Scores
        are exact cosines. A query with more components than any indexed vector takes no part.
        """
        if k < 1 or not 0 < confidence <= 1:
            raise ValueError(
                "k must be at least 1, and the confidence above 0 and at most 1."
            )
        dimensions, projections = self.layout.directions.shape
        quantile = (
            chi_square_quantile(confidence, projections) if confidence < 1 else math.inf
        )

        def visit(asking: DataFrame) -> DataFrame:
            blocks = asking.mapInArrow(
                partial(_route_queries, self.layout, quantile), QUERY_BLOCK_SCHEMA
            )
            visits = blocks.join(self.shards, "shard", "left")
            return visits.mapInArrow(
                partial(_answer, self.layout.directions, k, quantile), RESULT_SCHEMA
            )

        asking = _filter_valid_vectors(queries).filter(F.size("vector") <= dimensions)
        at_home = checkpoint(
            visit(
                asking.selectExpr(
                    "vec_id AS query_id", "vector", "double('-inf') AS least_score"
                )
            )
        )
        answers = at_home.unionByName(visit(at_home.drop("found"))).select(
            "query_id", inline("found")
        )
        scores = answers.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        nearest = top_per_group(
            scores, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return nearest.select("query_id", "rank", "vec_id", "score")

    def recall(
        self, queries: DataFrame, k: int, confidence: float = CONFIDENCE
    ) -> float | None:
        """The share of the queries' true ``k`` nearest rows that ``search`` finds, or None if they have none."""
        found = self.search(queries, k, confidence).select(
            "query_id", "vec_id", lit(1).alias("is_found")
        )
        exact = self.search(queries, k, confidence=1).join(
            found, ["query_id", "vec_id"], "left"
        )
        return exact.agg(avg(zeroifnull("is_found"))).first()[0]


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value that a chi-square variable stays below with this probability, by bisection on the gamma series."""
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        powers = (degrees / 2 + step for step in range(int(middle) + 50))
        below = sum(
            math.exp(power * math.log(middle / 2) - middle / 2 - math.lgamma(power + 1))
            for power in powers
        )
        low, high = (middle, high) if below < probability else (low, middle)
    return high


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """NaN sorts above every number, so the largest magnitude tells whether a vector is finite and not zero."""
    vectors = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    largest = greatest(array_max("vector"), -array_min("vector"))
    is_complete = forall("vector", lambda component: component.isNotNull())
    return vectors.filter(
        col("vec_id").isNotNull() & is_complete & (largest > 0) & (largest < math.inf)
    )


def _project_vectors(vectors: DataFrame, directions: np.ndarray) -> np.ndarray:
    def project(lists: pa.Array) -> list[tuple]:
        return [(point,) for point in Points.of(lists, directions).projected]

    points = (
        with_block_results(vectors, "vector", project, "point array<double>")
        .select("point")
        .toArrow()["point"]
    )
    return pc.list_flatten(points).to_numpy().reshape(-1, directions.shape[1])


def _locate(directions: np.ndarray, cells: KdTree, lists: pa.Array) -> pa.StructArray:
    found = cells.leaf_of(Points.of(lists, directions).projected)
    return pa.StructArray.from_arrays([found.astype(np.int32)], ["cell"])


def _build_shard(directions: np.ndarray, rows: pa.Table) -> pa.Table:
    [rows] = rows.combine_chunks().to_batches()
    points = Points.of(rows["vector"], directions)
    copy_nos = _rank_duplicate_vectors(points.vectors, rows["vec_id"].to_numpy())
    distinct = points.projected[copy_nos == 0]
    tree = KdTree.build(distinct, len(distinct) / LEAF_ROWS)
    columns = {
        "ids": rows["vec_id"],
        "vectors": rows["vector"],
        "copy_nos": copy_nos,
        **tree._asdict(),
    }
    lists = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }
    return pa.table({"shard": rows["shard"][:1], **lists})


def _rank_duplicate_vectors(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row, how many smaller ids have the same vector."""
    _, kinds = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    copies, copy_of = np.unique(
        np.column_stack([kinds, ids]), axis=0, return_inverse=True
    )
    return copy_of - np.searchsorted(copies[:, 0], kinds)


def _squared_search_radius(least_score: np.ndarray, quantile: float) -> np.ndarray:
    """The stopping test: the projected squared distance beyond which a better cosine has become too unlikely."""
    return quantile * (2 - 2 * least_score + ROUNDING_TOLERANCE)


def _route_queries(
    layout: ShardLayout, quantile: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Blocks of queries for shards: one of its own cell for a new query, and all others in reach after that."""
    parts = np.diff(layout.first_shards)
    block_rows = min(SHARD_VALUES // (4 * len(layout.directions)) + 1, QUERY_BLOCK_ROWS)
    for block in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        queries = block.select(["query_id", "vector", "least_score"]).to_struct_array()
        projected = Points.of(block["vector"], layout.directions).projected
        if "shard" in block.column_names:
            near = (
                layout.cells.leaf_distances(projected)
                <= _squared_search_radius(block["least_score"].to_numpy(), quantile)[
                    :, None
                ]
            )
            cells, homes = np.flatnonzero(near.any(axis=0)), block["shard"].to_numpy()
            shards = zip(
                concat_ranges(layout.first_shards[cells], parts[cells]),
                np.repeat(cells, parts[cells]),
            )
            visits = (
                (shard, near[:, cell] & (homes != shard)) for shard, cell in shards
            )
        else:
            cells = layout.cells.leaf_of(projected)
            homes = (
                layout.first_shards[cells]
                + (block["query_id"].to_numpy() * 0x9E3779B1 >> 32) % parts[cells]
            )
            visits = ((shard, homes == shard) for shard in np.unique(homes))
        for shard, is_asking in visits:
            if is_asking.any():
                asking = pa.ListArray.from_arrays(
                    [0, is_asking.sum()], queries.filter(is_asking)
                )
                yield pa.record_batch({"shard": [shard], "queries": asking})


def _answer(
    directions: np.ndarray, k: int, quantile: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each query of each block with what it ``found`` in the block's shard, and the score that is now to be beaten."""
    for visit in (visit for batch in batches for visit in batch.to_struct_array()):
        queries = pa.RecordBatch.from_struct_array(visit["queries"].values)
        best = _TopK(queries["least_score"].to_numpy(), k)
        if visit["ids"].is_valid:
            _search_shard(visit, queries, directions, quantile, best)
        is_found = np.isfinite(best.scores)
        found = pa.StructArray.from_arrays(
            [best.ids[is_found], best.scores[is_found]], ["vec_id", "score"]
        )
        yield pa.record_batch(
            {
                "shard": pa.repeat(visit["shard"], len(queries)),
                "query_id": queries["query_id"],
                "vector": queries["vector"],
                "least_score": best.least_scores,
                "found": pa.ListArray.from_arrays(
                    lengths_to_offsets(is_found.sum(axis=1)), found
                ),
            }
        )


class _TopK:
    """The ``k`` best ids of each query so far, best first."""

    def __init__(self, least_scores: np.ndarray, k: int) -> None:
        self.k, self.least_scores = k, least_scores
        self.scores = np.full((len(least_scores), k), -np.inf)
        self.ids = np.zeros((len(least_scores), k), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_good = scores >= self.least_scores[queries]
        is_changing = np.isin(np.arange(len(self.scores)), queries[is_good])
        held = np.nonzero(is_changing[:, None] & np.isfinite(self.scores))
        old_and_new = (
            (held[0], queries),
            (self.ids[held], ids),
            (self.scores[held], scores),
        )
        queries, ids, scores = (
            np.concatenate([old, new[is_good]]) for old, new in old_and_new
        )

        order = np.lexsort([-scores, ids, queries])
        order = order[group_starts(queries[order]) | group_starts(ids[order])]
        order = order[np.lexsort([-scores[order], queries[order]])]
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        self.ids[queries[order], ranks], self.scores[queries[order], ranks] = (
            ids[order],
            scores[order],
        )
        self.least_scores = np.maximum(self.least_scores, self.scores[:, -1])


def _search_shard(
    shard: pa.StructScalar,
    queries: pa.RecordBatch,
    directions: np.ndarray,
    quantile: float,
    best: _TopK,
) -> None:
    """In each step every query takes its next nearest leaves, twice as many as before, until none is in its reach."""
    ids = shard["ids"].values.to_numpy()
    query_ids = queries["query_id"].to_numpy()
    points = Points.of(shard["vectors"].values, directions)
    probes = Points.of(queries["vector"], directions)
    tree = KdTree(shard["axes"].values.to_numpy(), shard["cuts"].values.to_numpy())
    # Copies tie, so only their k smallest ids can be found, or the next one if a query has one of those itself.
    findable = np.flatnonzero(shard["copy_nos"].values.to_numpy() <= best.k)
    leaves = tree.leaf_of(points.projected[findable])
    members = np.split(
        findable[np.argsort(leaves)],
        np.cumsum(np.bincount(leaves, minlength=tree.leaves)),
    )
    distances = tree.leaf_distances(probes.projected)
    steps = np.frexp(np.argsort(np.argsort(distances, axis=1, kind="stable"), axis=1))[
        1
    ]

    for step in range(tree.leaves.bit_length()):
        reach = _squared_search_radius(best.least_scores, quantile)
        is_visited = (steps == step) & (distances <= reach[:, None])
        if not is_visited.any():
            break
        contenders = [
            _verify_candidates(
                probes,
                np.flatnonzero(is_visited[:, leaf]),
                points,
                members[leaf],
                reach,
                best.least_scores,
            )
            for leaf in np.flatnonzero(is_visited.any(axis=0))
        ]
        pairs = np.concatenate(contenders, axis=1)
        pairs = pairs[:, query_ids[pairs[0]] != ids[pairs[1]]]
        # A matrix product may round equal vectors differently. Scoring each pair on its own lets them tie.
        for query, point in np.array_split(
            pairs, pairs.shape[1] * len(directions) // SHARD_VALUES + 1, axis=1
        ):
            products = (probes.vectors[query] * points.vectors[point]).sum(axis=1)
            best.offer(
                query,
                ids[point],
                products / (probes.norms[query] * points.norms[point]),
            )


def _verify_candidates(
    probes: Points,
    asking: np.ndarray,
    points: Points,
    leaf: np.ndarray,
    reach: np.ndarray,
    least_scores: np.ndarray,
) -> np.ndarray:
    """The pairs of a query and a point of the leaf that is in its reach and as near as its k-th best."""
    here = probes.projected[asking]
    there = points.projected[leaf]
    gaps = (
        np.square(here).sum(axis=1)[:, None]
        + np.square(there).sum(axis=1)
        - 2 * here @ there.T
    )
    cosines = (
        probes.vectors[asking]
        @ points.vectors[leaf].T
        / np.outer(probes.norms[asking], points.norms[leaf])
    )
    queries, found = np.nonzero(
        (gaps <= reach[asking, None])
        & (cosines >= least_scores[asking, None] - ROUNDING_TOLERANCE)
    )
    return np.stack([asking[queries], leaf[found]])
