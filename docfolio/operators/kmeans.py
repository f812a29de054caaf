"""K-means that updates all runs (random restarts) for every k in a single scan per iteration.

MLlib fits one run at a time and does not accept initial centres from Python, so sweeping eight values of k with ten
runs would take 80 fits of many scans each. Here, each iteration is one Spark job for all runs: tasks compute partial
sums per run and cluster, and only those sums are shuffled and collected.

Each run samples its own candidate centres from all points using k-means|| (Bahmani et al., "Scalable K-Means++", 2012),
with the scans shared across runs. The candidates are weighted by their assigned points and reduced to k centres.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, expr, xxhash64

from docfolio.operators.ordering import top_per_group
from docfolio.session import cached

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of k-means|| rounds after the first candidate. Each round samples OVERSAMPLING * k candidates per run.
SEEDING_ROUNDS = 2
OVERSAMPLING = 2

# Number of local k-means++ trials used to reduce candidates to k centres, and the maximum iterations per trial.
REDUCTIONS, REDUCTION_STEPS = 4, 100

# By default, a run has converged when an iteration reassigns at most this fraction of the points.
CONVERGENCE_TOLERANCE = 0.001

# Maps the id of each unconverged run to its previous centres (if any) and its current centres.
ActiveCentres = dict[int, tuple[np.ndarray | None, np.ndarray]]

# Column indices of the per-cluster sums. Columns from OFFSETS onwards hold the points' summed offsets from the centre.
MEMBERS, MOVED, SQUARES, OFFSETS = range(4)


@dataclass(frozen=True)
class Clustering:
    """A k-means result in which each point is assigned to the nearest of ``centres``.

    ``distortion`` is the sum of squared distances from the points to their cluster ``means``.
    """

    centres: np.ndarray
    means: np.ndarray
    members: np.ndarray
    distortion: float

    def renumbered(self) -> "Clustering":
        """Return a copy with clusters sorted by centre, so that labels do not depend on which run found them."""
        order = np.lexsort(self.centres.round(9).T[::-1])
        return Clustering(
            self.centres[order], self.means[order], self.members[order], self.distortion
        )


def fit(
    points: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int],
    num_runs: int = 10,
    max_iterations: int = 300,
    seed: int = 42,
    settled_share: float = CONVERGENCE_TOLERANCE,
) -> dict[int, Clustering]:
    """Return the best of ``num_runs`` clusterings for each k. Features should be standardised and must not be null.

    A run converges when an iteration reassigns at most ``settled_share`` of the points. Use 0 for strict convergence.
    """
    k_values = list(k_values)
    with cached(_distinct_points(points, features)) as weighted:
        candidates = _run_lloyd(
            weighted,
            _sample_candidates(weighted, max(k_values), num_runs, seed),
            1,
            settled_share,
        )
        rng = np.random.default_rng(seed)
        initial_centres = [
            _reduce_candidates(clustering, k, rng)
            for k in k_values
            for clustering in candidates
        ]
        results = _run_lloyd(weighted, initial_centres, max_iterations, settled_share)
    return {
        k: min(results[i * num_runs : (i + 1) * num_runs], key=_rank).renumbered()
        for i, k in enumerate(k_values)
    }


def refine_centres(
    points: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    max_iterations: int = 300,
) -> Clustering:
    """Run Lloyd's algorithm from the given centres until no point is reassigned. Empty clusters keep their centres."""
    if centres.ndim != 2 or centres.shape[1] != len(features):
        raise ValueError(
            f"Each centre needs {len(features)} coordinates: {', '.join(features)}."
        )
    with cached(_distinct_points(points, features)) as weighted:
        return _run_lloyd(weighted, [centres], max_iterations, settled_share=0.0)[0]


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each row's features, breaking ties by lowest index."""

    def build_score_sql(centre: np.ndarray) -> str:
        """Build SQL for the squared distance, omitting the point's squared norm, which is the same for every centre."""
        dot_product = " + ".join(
            f"{name} * {coordinate!r}D"
            for name, coordinate in zip(features, centre.tolist())
        )
        return f"{float(centre @ centre)!r}D - 2 * ({dot_product})"

    candidates = ", ".join(
        f"struct({build_score_sql(centre)} AS score, {j} AS number)"
        for j, centre in enumerate(centres)
    )
    return expr(f"array_min(array({candidates})).number")


def find_elbow(distortions: dict[int, float]) -> int:
    """Return the k whose distortion is farthest below the chord from first to last k, breaking ties by smallest k."""
    k_values = sorted(distortions)
    chord = np.interp(
        k_values,
        [k_values[0], k_values[-1]],
        [distortions[k_values[0]], distortions[k_values[-1]]],
    )
    return k_values[int(np.argmax(chord - [distortions[k] for k in k_values]))]


def _distinct_points(points: DataFrame, features: Sequence[str]) -> DataFrame:
    return points.groupBy(*features).agg(count("*").cast("double").alias("weight"))


def _sample_candidates(
    weighted: DataFrame, k: int, num_runs: int, seed: int
) -> list[np.ndarray]:
    """Sample at least k distinct points per run (all, if fewer exist), favouring those far from earlier candidates."""
    features = weighted.drop("weight").columns
    # Cast to float to drop the low-order digits, which depend on the order in which a feature was summed.
    hashed_points = weighted.withColumn(
        "identity", xxhash64(*(col(name).cast("float") for name in features))
    )
    candidates = [np.zeros((0, len(features)))] * num_runs
    for round_no in range(SEEDING_ROUNDS + 1):
        sample_size = k * OVERSAMPLING if round_no else 1
        sample_partition = partial(
            _sample_partition, candidates, sample_size, [seed, round_no]
        )
        samples = hashed_points.mapInArrow(
            sample_partition, "start bigint, priority double, point array<double>"
        )
        top_samples = top_per_group(
            samples, ["start"], [desc("priority"), "point"], sample_size, "place"
        ).collect()
        for run_id, _, point, _ in sorted(top_samples):
            candidates[run_id] = np.vstack([candidates[run_id], point])
    return [
        points if len(points) else np.zeros((1, len(features))) for points in candidates
    ]


def _sample_partition(
    candidates: list[np.ndarray],
    wanted: int,
    seed: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``wanted`` points per batch and run, ranked by weighted squared distance / exponential variate."""
    for batch in batches:
        *coordinates, weights, point_hashes = (
            column.to_numpy() for column in batch.columns
        )
        points = np.column_stack(coordinates)
        for run_id, run_candidates in enumerate(candidates):
            sq_distances = [
                np.square(points - candidate).sum(axis=1)
                for candidate in run_candidates
            ]
            priorities = (
                weights
                * (np.min(sq_distances, axis=0) if sq_distances else 1)
                / _exponential_variates(point_hashes, [*seed, run_id])
            )
            if top_idx := [
                i for i in np.argsort(-priorities)[:wanted] if priorities[i] > 0
            ]:
                columns = {
                    "start": [run_id] * len(top_idx),
                    "priority": priorities[top_idx],
                    "point": list(points[top_idx]),
                }
                yield pa.record_batch(columns)


def _exponential_variates(point_hashes: np.ndarray, seed: list[int]) -> np.ndarray:
    """Generate one exponential variate per point, deterministic across partitions and task retries."""
    mixed = point_hashes.view(np.uint64) ^ np.random.SeedSequence(seed).generate_state(
        1, np.uint64
    )
    for _ in range(2):
        mixed = (mixed ^ mixed >> 32) * np.uint64(0x9E3779B97F4A7C15)
    return -np.log(((mixed >> 12) + 0.5) / 2**52)


def _reduce_candidates(
    clustering: Clustering, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce the candidate cluster means to k centres using weighted k-means++, the final step of k-means||."""
    if len(clustering.means) <= k:
        return clustering.means
    means = clustering.means
    weights = np.maximum(clustering.members, 1)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(means[:, None] - centres).sum(axis=2)

    def run_local_kmeans() -> np.ndarray:
        centres, labels = means[:0], None
        while len(centres) < k:
            sampling_weights = (
                weights * squared_distances(centres).min(axis=1)
                if len(centres)
                else weights
            )
            centres = np.vstack(
                [
                    centres,
                    means[
                        (sampling_weights / rng.exponential(size=len(means))).argmax()
                    ],
                ]
            )
        for _ in range(REDUCTION_STEPS):
            previous_labels = labels
            labels = squared_distances(centres).argmin(axis=1)
            if np.array_equal(previous_labels, labels):
                break
            membership = (labels == np.arange(k)[:, None]) * weights
            np.divide(
                membership @ means,
                membership.sum(axis=1)[:, None],
                out=centres,
                where=membership.any(axis=1)[:, None],
            )
        return centres

    return min(
        (run_local_kmeans() for _ in range(REDUCTIONS)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=1),
    )


def _rank(found: Clustering) -> tuple[int, float]:
    """Return a sort key (lower is better) that prefers fewer empty clusters, then lower distortion."""
    return -np.count_nonzero(found.members), found.distortion


def _run_lloyd(
    weighted: DataFrame,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int,
    settled_share: float,
) -> list[Clustering]:
    """Apply Lloyd's algorithm to all runs together, excluding each run from further iterations once it converges."""
    active_centres: ActiveCentres = {
        run_id: (None, centres) for run_id, centres in enumerate(initial_centres)
    }
    results: dict[int, Clustering] = {}
    for _ in range(max_iterations):
        for run_id, sums in _sum_up_all(weighted, active_centres).items():
            _, centres = active_centres.pop(run_id)
            cluster_sizes = sums[:, MEMBERS]
            if (
                run_id in results
                and sums[:, MOVED].sum() <= settled_share * cluster_sizes.sum()
            ):
                continue
            shifts = sums[:, OFFSETS:] / np.maximum(cluster_sizes, 1)[:, None]
            distortion = sums[:, SQUARES].sum() - cluster_sizes @ np.square(shifts).sum(
                axis=1
            )
            results[run_id] = Clustering(
                centres, centres + shifts, cluster_sizes, max(float(distortion), 0.0)
            )
            active_centres[run_id] = (centres, centres + shifts)
        if not active_centres:
            break
    return [results[run_id] for run_id in range(len(initial_centres))]


def _sum_up_all(weighted: DataFrame, moving: ActiveCentres) -> dict[int, np.ndarray]:
    """Aggregate the cluster sums in a single scan of the points, collecting one row per run and cluster."""
    sums = _init_cluster_sums(moving)
    sum_columns = [f"sum_{i}" for i in range(OFFSETS + len(weighted.columns) - 1)]
    schema = ", ".join(
        ["start bigint", "cluster bigint", *(f"{name} double" for name in sum_columns)]
    )
    partial_sums = weighted.mapInArrow(
        partial(_aggregate_partition, moving, sum_columns), schema
    )
    for run_id, cluster_id, *totals in (
        partial_sums.groupBy("start", "cluster").sum(*sum_columns).collect()
    ):
        sums[run_id][cluster_id] = totals
    return sums


def _aggregate_partition(
    moving: ActiveCentres, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = _init_cluster_sums(moving)
    for batch in batches:
        for run_id, batch_sums in _compute_cluster_sums(
            np.column_stack(batch.columns), moving
        ).items():
            sums[run_id] += batch_sums
    run_ids, cluster_ids = zip(
        *(
            (run_id, cluster_id)
            for run_id, rows in sums.items()
            for cluster_id in range(len(rows))
        )
    )
    columns = [run_ids, cluster_ids, *np.vstack(list(sums.values())).T]
    yield pa.record_batch(
        [pa.array(column) for column in columns], names=["start", "cluster", *names]
    )


def _init_cluster_sums(moving: ActiveCentres) -> dict[int, np.ndarray]:
    return {
        run_id: np.zeros((len(centres), OFFSETS + centres.shape[1]))
        for run_id, (_, centres) in moving.items()
    }


def _compute_cluster_sums(
    rows: np.ndarray, moving: ActiveCentres
) -> dict[int, np.ndarray]:
    """Compute weighted per-cluster sums for each run. Each row holds a point's coordinates followed by its weight."""
    points = np.ascontiguousarray(rows[:, :-1])
    weights = rows[:, -1]

    def assign_clusters(centres: np.ndarray) -> np.ndarray:
        return (points @ (-2 * centres.T) + np.square(centres).sum(axis=1)).argmin(
            axis=1
        )

    sums = {}
    terms = np.ones((len(points), OFFSETS + points.shape[1]))
    for run_id, (previous_centres, centres) in moving.items():
        labels = assign_clusters(centres)
        offsets = points - centres[labels]
        terms[:, MOVED] = (
            True
            if previous_centres is None
            else labels != assign_clusters(previous_centres)
        )
        terms[:, SQUARES] = np.einsum("ij,ij->i", offsets, offsets)
        terms[:, OFFSETS:] = offsets
        sums[run_id] = ((labels == np.arange(len(centres))[:, None]) * weights) @ terms
    return sums
