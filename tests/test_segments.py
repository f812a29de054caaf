from collections import Counter

import numpy as np
import pytest

from docfolio import Warehouse
from docfolio.operators import kmeans
from docfolio.operators.scaling import fit_scales, standardize
from docfolio.plans import segments, segments_sql
from docfolio.plans.ingestion_sql import MERGED_ACCOUNTS_SQL, MERGED_TRADE_BUCKETS_SQL
from docfolio.plans.segments import FEATURE_COLUMNS, SegmentModel
from docfolio.plans.trades_sql import trades_sql
from tests.support import assert_rows_equal, collect_rows, run_sql


def assign_nearest_centre(points, centres):
    return np.square(points[:, None] - centres).sum(axis=2).argmin(axis=1)


def run_lloyd_kmeans(points, centres):
    """Run Lloyd's k-means algorithm from the given centres and return the final labels and centres."""
    labels = None
    for _ in range(300):
        previous_labels, labels = labels, assign_nearest_centre(points, centres)
        centres = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else centre
                for j, centre in enumerate(centres)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    return labels, centres


def distortion(points, labels):
    return sum(
        np.square(points[labels == j] - points[labels == j].mean(axis=0)).sum()
        for j in set(labels)
    )


def best_reference_distortion(points, k):
    rng, distortions = np.random.default_rng(0), []
    for _ in range(10):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < min(k, len(np.unique(points, axis=0))):
            sq_distances = np.square(points[:, None] - centres).sum(axis=2).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        distortions.append(distortion(points, run_lloyd_kmeans(points, centres)[0]))
    return min(distortions)


def assert_good_clustering(df, k=5):
    labelled_points = np.array(collect_rows(df.select(*FEATURE_COLUMNS, "cluster")))
    points = labelled_points[:, :-1]
    labels = labelled_points[:, -1].astype(int)
    assert set(labels) == set(range(k))
    means = np.array([points[labels == j].mean(axis=0) for j in range(k)])
    assert (assign_nearest_centre(points, means) == labels).mean() >= 0.99
    assert (
        distortion(points, labels) <= 1.02 * best_reference_distortion(points, k) + 1e-9
    )


def query_z_scores(database):
    return np.array(
        [
            row[:-1]
            for row in collect_rows(
                run_sql(database, segments_sql.STANDARDIZED_FEATURES_SQL)
            )
        ]
    )


def query_account_features(
    database, accounts_sql="accounts", buckets_sql="trade_buckets"
):
    rows = collect_rows(
        run_sql(
            database,
            f"""
            SELECT account_id, coalesce(any_value(credit_limit), 0), count(list_idx), coalesce(sum(volume), 0),
                   coalesce(sum(total_value), 0), coalesce(avg(unit_price), 0)
            FROM (SELECT account_id, max(credit_limit) AS credit_limit FROM {accounts_sql} GROUP BY ALL)
            LEFT JOIN {trades_sql(buckets_sql)} USING (account_id)
            WHERE account_id IS NOT NULL GROUP BY ALL ORDER BY account_id
            """,
        )
    )
    return [row[0] for row in rows], np.array([row[1:] for row in rows], dtype=float)


def make_features_df(spark, points):
    return spark.createDataFrame(
        points.tolist(), ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    )


def test_z_scores_use_population_stddev_and_are_zero_for_constant_columns(spark):
    df = spark.createDataFrame(
        [(1, 7, 0.3), (2, 7, 0.1 + 0.2), (3, 7, 0.3)], "a int, b int, c double"
    )
    scaled_df = standardize(df, fit_scales(df, "abc"))
    assert_rows_equal(
        scaled_df, [(-(1.5**0.5), 0.0, 0.0), (0.0, 0.0, 0.0), (1.5**0.5, 0.0, 0.0)]
    )


def test_kmeans_recovers_synthetic_clusters_and_cluster_count(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(5, size=6_144)
    points = 3 * np.eye(5)[labels] + rng.normal(0, 0.2, (len(labels), 5))
    models_by_k = kmeans.fit(
        make_features_df(spark, points), FEATURE_COLUMNS, range(2, 10)
    )
    assert (
        kmeans.find_elbow({k: model.distortion for k, model in models_by_k.items()})
        == 5
    )
    assert (
        len(set(zip(labels, assign_nearest_centre(points, models_by_k[5].centres))))
        == 5
    )
    for model in models_by_k.values():
        assert model.distortion == pytest.approx(
            distortion(points, assign_nearest_centre(points, model.centres))
        )


def test_kmeans_runs_ten_distinct_initializations_per_k_on_all_points(
    spark, monkeypatch
):
    points = np.random.default_rng(3).normal(size=(3_000, 5))
    centres_per_scan = []
    original_scan = kmeans._sum_up_all

    def record_scan(weighted_points, active_runs):
        centres_per_scan.append([centres for _, centres in active_runs.values()])
        sums = original_scan(weighted_points, active_runs)
        assert all(
            cluster_stats[:, kmeans.MEMBERS].sum() == len(points)
            for cluster_stats in sums.values()
        )
        return sums

    monkeypatch.setattr(kmeans, "_sum_up_all", record_scan)
    kmeans.fit(
        make_features_df(spark, points), FEATURE_COLUMNS, [2, 3], max_iterations=1
    )
    assert Counter(map(len, centres_per_scan[-1])) == {2: 10, 3: 10}
    assert len({centres.tobytes() for centres in centres_per_scan[-1]}) == 20


def test_outlier_forms_singleton_cluster_regardless_of_partitioning(spark):
    points = np.vstack(
        [np.random.default_rng(2).normal(0, 0.1, (5000, 5)), np.full((1, 5), 70.0)]
    )
    single_partition_model, multi_partition_model = (
        kmeans.fit(
            make_features_df(spark, points).repartition(n), FEATURE_COLUMNS, [3]
        )[3]
        for n in (1, 6)
    )
    assert sorted(single_partition_model.members)[0] == 1
    np.testing.assert_allclose(
        single_partition_model.centres, multi_partition_model.centres, atol=1e-9
    )


def test_ties_resolve_to_lowest_index_and_empty_clusters_keep_their_centres(spark):
    centres = np.array([[1.0, 0, 0, 0, 0], [0, 1.0, 0, 0, 0], [9.0, 9, 9, 9, 9]])
    features_df = make_features_df(spark, np.zeros((3, 5)))
    result = kmeans.refine_centres(features_df, FEATURE_COLUMNS, centres)
    assert result.members.tolist() == [3, 0, 0]
    assert result.means.tolist() == [[0] * 5, *centres[1:].tolist()]
    assert (
        features_df.select(kmeans.nearest_centre(FEATURE_COLUMNS, centres)).first()[0]
        == 0
    )


def test_account_clusters_meet_quality_thresholds_and_match_profiles(
    spark, filled_database, target
):
    clusters_df = segments.account_clusters(spark, filled_database, target)
    assert_rows_equal(
        clusters_df.drop("cluster"),
        run_sql(filled_database, segments_sql.STANDARDIZED_FEATURES_SQL),
    )
    assert_good_clustering(clusters_df)
    assert len(Warehouse(spark, target).snapshot().tables) == 3

    raw_features = np.array(
        collect_rows(
            run_sql(
                filled_database, segments_sql.ACCOUNT_TRANSACTION_FEATURES_SQL
            ).select(FEATURE_COLUMNS)
        )
    )
    expected = []
    for cluster, members in clusters_df.toPandas().groupby("cluster"):
        points = members[list(FEATURE_COLUMNS)].to_numpy()
        means = raw_features.mean(axis=0) + raw_features.std(axis=0) * points.mean(
            axis=0
        )
        cluster_distortion = len(points) * points.var(axis=0).sum()
        expected.append(
            (
                cluster,
                len(points),
                members.account_id.nunique(),
                *means,
                cluster_distortion,
            )
        )
    assert_rows_equal(segments.segment_profiles(spark, filled_database), expected)


def test_elbow_curve_distortion_is_within_tolerance_of_reference(
    spark, filled_database
):
    curve = sorted(segments.elbow_curve(spark, filled_database).collect())
    points = query_z_scores(filled_database)
    assert [row.k for row in curve] == list(range(2, 10))
    for row in curve:
        assert row.distortion <= 1.02 * best_reference_distortion(points, row.k)
        assert (row.distortion == 0) == (len(np.unique(points, axis=0)) <= row.k)
    chord_distances = np.linspace(curve[0].distortion, curve[-1].distortion, 8) - [
        row.distortion for row in curve
    ]
    assert [row.k for row in curve if row.is_elbow] == [2 + chord_distances.argmax()]


def test_segments_from_given_centres_match_lloyd_kmeans(spark, filled_database):
    labels, centres = run_lloyd_kmeans(query_z_scores(filled_database), np.eye(5))
    expected = [(j, (labels == j).sum(), *centre) for j, centre in enumerate(centres)]
    assert_rows_equal(
        segments.segments_from_given_centres(spark, filled_database), expected
    )


def test_updated_accounts_are_assigned_using_saved_model(
    spark, filled_database, target
):
    ids, initial_features = query_account_features(filled_database)
    mean = initial_features.mean(axis=0)
    stddev = initial_features.std(axis=0)
    initial_df = segments.segment_accounts_once(spark, filled_database, target)
    assert_rows_equal(
        initial_df.drop("cluster"),
        [(key, *point) for key, point in zip(ids, (initial_features - mean) / stddev)],
    )
    assert_good_clustering(initial_df)

    snapshot = Warehouse(spark, target).snapshot()
    previous_clusters = dict(initial_df.select("account_id", "cluster").collect())
    ids, updated_features = query_account_features(
        filled_database, MERGED_ACCOUNTS_SQL, MERGED_TRADE_BUCKETS_SQL
    )
    points = (updated_features - mean) / stddev
    labels = assign_nearest_centre(points, SegmentModel.read(snapshot).centres)
    expected = [
        (key, *point, previous_clusters.get(key), label)
        for key, point, label in zip(ids, points, labels)
    ]
    assert_rows_equal(
        segments.assign_updated_accounts(spark, filled_database, target), expected
    )
    assert Warehouse(spark, target).snapshot().number == snapshot.number


def test_empty_input_produces_no_segments(spark, empty_database):
    for job in (
        segments.account_clusters,
        segments.segment_profiles,
        segments.assign_updated_accounts,
    ):
        assert job(spark, empty_database).count() == 0
    assert_rows_equal(
        segments.elbow_curve(spark, empty_database),
        [(k, 0.0, k == 2) for k in range(2, 10)],
    )
    assert_rows_equal(
        segments.segments_from_given_centres(spark, empty_database),
        [(j, 0, *np.eye(5)[j]) for j in range(5)],
    )
