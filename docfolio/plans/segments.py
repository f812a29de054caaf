"""Account segmentation by credit limit and trading activity."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, explode, struct, var_pop

from docfolio.jobs import job
from docfolio.operators import kmeans
from docfolio.operators.frames import create_small_dataframe
from docfolio.operators.joins import salted_left_join
from docfolio.operators.scaling import FeatureScale, fit_scales, standardize
from docfolio.operators.versions import upsert_documents
from docfolio.plans.trades import (
    ACTIVITY_FIELDS,
    account_activity,
    aggregate_account_activity,
    explode_trades,
)
from docfolio.session import checkpoint
from docfolio.sources.database import Source, open_database, read_collection
from docfolio.sources.schemas import trade_document_schema, trade_update_schema
from docfolio.warehouse.store import Load, Snapshot, Warehouse

FEATURE_COLUMNS = (
    "credit_limit",
    "num_transactions",
    "total_volume",
    "total_value",
    "avg_price",
)
NUM_SEGMENTS = 5
FEWEST_SEGMENTS, MOST_SEGMENTS = 2, 9
SEED = 42


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and k-means cluster centres in z-score space."""

    scales: list[FeatureScale]
    centres: np.ndarray

    @classmethod
    def fit(
        cls, features_df: DataFrame, k: int = NUM_SEGMENTS, seed: int = SEED
    ) -> "SegmentModel":
        scales = fit_scales(features_df, FEATURE_COLUMNS)
        return cls(
            scales,
            kmeans.fit(
                standardize(features_df, scales), FEATURE_COLUMNS, [k], seed=seed
            )[k].centres,
        )

    @classmethod
    def read(cls, snapshot: Snapshot) -> "SegmentModel":
        rows = sorted(
            snapshot.table("segment_model").collect(),
            key=lambda row: FEATURE_COLUMNS.index(row.feature),
        )
        return cls(
            [FeatureScale(*row[:3]) for row in rows],
            np.array([row.centres for row in rows]).T,
        )

    def save(self, load: Load) -> None:
        """Write one row per feature with its mean, standard deviation and cluster centre coordinates."""
        rows = [
            (*scale, coordinates)
            for scale, coordinates in zip(self.scales, self.centres.T.tolist())
        ]
        schema = "feature string, mean double, deviation double, centres array<double>"
        load.replace("segment_model", create_small_dataframe(load.spark, rows, schema))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Standardize the features and assign each row to its nearest ``cluster``."""
        return with_cluster(standardize(features_df, self.scales), self.centres)


def build_holding_features(holdings_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Join each holding's credit limit to its account's trading totals, filling null features with 0.

    Accounts are therefore weighted by product count, and accounts with no products are excluded.
    """
    features_df = salted_left_join(
        holdings_df, activity_df, "account_id", spread_by="_id"
    )
    return features_df.select("account_id", *FEATURE_COLUMNS).fillna(
        0, subset=FEATURE_COLUMNS
    )


def build_account_features(accounts_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Return the maximum credit limit and trading totals per account ID, filling null features with 0."""
    valid_df = accounts_df.filter("account_id IS NOT NULL")
    limits_df = valid_df.groupBy("account_id").agg(
        F.max("credit_limit").alias("credit_limit")
    )
    return limits_df.join(activity_df, "account_id", "left").fillna(
        0, subset=FEATURE_COLUMNS
    )


def compute_z_scores(features_df: DataFrame) -> DataFrame:
    return standardize(features_df, fit_scales(features_df, FEATURE_COLUMNS)).select(
        *FEATURE_COLUMNS, "account_id"
    )


def with_cluster(scaled_df: DataFrame, centres: np.ndarray) -> DataFrame:
    return scaled_df.withColumn(
        "cluster", kmeans.nearest_centre(FEATURE_COLUMNS, centres)
    )


def build_distortion_curve(
    spark: SparkSession, clusterings: dict[int, kmeans.Clustering]
) -> DataFrame:
    distortions = {k: clustering.distortion for k, clustering in clusterings.items()}
    rows = [
        (k, distortion, k == kmeans.find_elbow(distortions))
        for k, distortion in distortions.items()
    ]
    return create_small_dataframe(
        spark, rows, "k int, distortion double, is_elbow boolean"
    )


def publish_z_scores(load: Load, df: DataFrame) -> DataFrame:
    """Publish the raw features, then compute and publish z-scores from the published table."""
    return load.publish(
        "standardized_features",
        compute_z_scores(load.publish("account_transaction_features", df)),
    )


def _read_features(spark: SparkSession, source: Source) -> DataFrame:
    holdings_df = read_collection(spark, source, "accounts").withColumn(
        "product", explode("products")
    )
    return build_holding_features(holdings_df, account_activity(spark, source))


@job
def account_transaction_features(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the segmentation features: for each product held, the account's credit limit and trading totals."""
    return Warehouse(spark, target).publish(
        "account_transaction_features", _read_features(spark, source)
    )


@job
def standardized_features(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the segmentation features, both raw and scaled to zero mean and unit variance."""
    with Warehouse(spark, target).load() as load:
        return publish_z_scores(load, _read_features(spark, source))


@job
def account_clusters(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Run k-means on the standardized account features, and publish the features and cluster assignments."""
    with Warehouse(spark, target).load() as load:
        scaled_df = publish_z_scores(load, _read_features(spark, source))
        centres = kmeans.fit(scaled_df, FEATURE_COLUMNS, [k], seed=seed)[k].centres
        return load.publish("account_clusters", with_cluster(scaled_df, centres))


@job
def elbow_curve(
    spark: SparkSession,
    source: Source,
    fewest: int = FEWEST_SEGMENTS,
    most: int = MOST_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the distortion for a range of k and flag the elbow, beyond which more segments help little."""
    scaled_df = compute_z_scores(checkpoint(_read_features(spark, source)))
    return build_distortion_curve(
        spark,
        kmeans.fit(scaled_df, FEATURE_COLUMNS, range(fewest, most + 1), seed=seed),
    )


@job
def segment_profiles(
    spark: SparkSession, source: Source, k: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Compute each segment's size, unscaled feature means and distortion in z-score space."""
    features_df = checkpoint(_read_features(spark, source))
    clustered_df = SegmentModel.fit(features_df, k, seed).assign(
        features_df.withColumn("unscaled", struct(*FEATURE_COLUMNS))
    )
    return clustered_df.groupBy("cluster").agg(
        count("*").alias("members"),
        count_distinct("account_id").alias("accounts"),
        *(avg(f"unscaled.{name}").alias(name) for name in FEATURE_COLUMNS),
        (count("*") * sum(map(var_pop, FEATURE_COLUMNS))).alias("distortion"),
    )


@job
def segments_from_given_centres(
    spark: SparkSession,
    source: Source,
    centres: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Run k-means to convergence from the given centres, so that cluster IDs stay stable across runs.

    Centres are z-scores in ``FEATURE_COLUMNS`` order. The default is one unit vector per feature.
    """
    initial_centres = (
        np.eye(len(FEATURE_COLUMNS))
        if centres is None
        else np.array(centres, dtype=float)
    )
    result = kmeans.refine_centres(
        compute_z_scores(checkpoint(_read_features(spark, source))),
        FEATURE_COLUMNS,
        initial_centres,
    )
    rows = [
        (cluster, int(result.members[cluster]), *mean)
        for cluster, mean in enumerate(result.means.tolist())
    ]
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(
            ["cluster int", "members bigint", *(f"{n} double" for n in FEATURE_COLUMNS)]
        ),
    )


@job
def segment_accounts_once(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Segment accounts with equal weight, regardless of product count, and save the features and the model."""
    features_df = build_account_features(
        read_collection(spark, source, "accounts"), account_activity(spark, source)
    )
    with Warehouse(spark, target).load() as load:
        features_df = load.replace("segment_features", features_df)
        model = SegmentModel.fit(features_df, k, seed)
        model.save(load)
    return model.assign(features_df)


@job
def assign_updated_accounts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Score the updated accounts with the saved model, returning their previous and current clusters.

    A model is fitted only if ``target`` does not already contain one.
    """
    database = open_database(spark, source)
    warehouse = Warehouse(spark, target)
    if "segment_model" not in warehouse.snapshot().tables:
        segment_accounts_once(spark, database, warehouse.folder.path)
    snapshot = warehouse.snapshot()
    model = SegmentModel.read(snapshot)
    accounts_df = upsert_documents(
        *(
            read_collection(spark, database, name)
            for name in ("accounts", "account_updates")
        )
    )
    documents_df = upsert_documents(
        database.collection("trade_buckets", trade_document_schema(ACTIVITY_FIELDS)),
        database.collection("trade_updates", trade_update_schema(ACTIVITY_FIELDS)),
    )
    current_df = model.assign(
        build_account_features(
            accounts_df, aggregate_account_activity(explode_trades(documents_df))
        )
    )
    previous_df = model.assign(snapshot.table("segment_features")).selectExpr(
        "account_id", "cluster AS previous_cluster"
    )
    return current_df.join(previous_df, "account_id", "left").select(
        "account_id", *FEATURE_COLUMNS, "previous_cluster", "cluster"
    )
