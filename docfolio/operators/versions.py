"""Version resolution and deduplication of documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    first,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from docfolio.operators.frames import union_all
from docfolio.operators.joins import bloom_prefilter, bloom_anti_join

KEY = "_id"

# Source position of a text line: the file, the block's start offset, and an id that increases within the block.
LINE_COLUMNS = ("_file", "_block", "_line")

# The columns that order the versions of one document, most significant first.
VERSION_COLUMNS = ("batch_no", "change_id", "line_id", *LINE_COLUMNS)


def version_columns(df: DataFrame) -> list[str]:
    return [name for name in VERSION_COLUMNS if name in df.columns]


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key. Nulls rank lowest.

    Spark also applies the rank limit before the shuffle, so a skewed key shuffles only one row per task.
    """
    rank = row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(desc_nulls_last, order_by))
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def current(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return the latest version of each document if it matches ``condition``. Older matching versions are ignored.

    Without version columns, every row is treated as current. Versions that fail ``condition`` are only needed to
    supersede older ones, so only their key and version columns are read and shuffled.
    """
    version_cols = version_columns(df)
    if not version_cols:
        return df if condition is None else df.filter(condition)
    if condition is None:
        return deduplicate_by_key(df, [KEY], version_cols)
    matched_df = df.filter(condition).withColumn("_matches", lit(True))
    unmatched_df = df.filter(~condition.eqNullSafe(True)).select(KEY, *version_cols)
    return (
        deduplicate_by_key(union_all([matched_df, unmatched_df]), [KEY], version_cols)
        .filter("_matches")
        .drop("_matches")
    )


def upsert_documents(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest version of each document in ``updates_df`` into ``stored_df`` and return the result."""
    return bloom_anti_join(stored_df, updates_df, [KEY]).unionByName(
        current(updates_df).select(*stored_df.columns)
    )


def get_newer_versions(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the latest incoming version of each document, unless the same or a later version is already stored."""
    version = struct(*version_columns(incoming_df))
    stored_versions_df = _with_version_columns(stored_df, incoming_df).select(
        col(KEY).alias("_known"), version.alias("_version")
    )
    return current(incoming_df).join(
        stored_versions_df,
        (col(KEY) == col("_known")) & (version <= col("_version")),
        "left_anti",
    )


def build_changelog(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows ``get_newer_versions`` would select with ``sign`` 1, and the versions they replace with -1."""
    aligned_df = _with_version_columns(stored_df, incoming_df).select(
        *incoming_df.columns
    )
    combined_df = union_all(
        [incoming_df.withColumn("sign", lit(1)), aligned_df.withColumn("sign", lit(-1))]
    )
    row = struct(*combined_df.columns)
    is_stored = col("sign") < 0
    resolved_df = combined_df.groupBy(KEY).agg(
        max_by(row, struct(*version_columns(incoming_df), is_stored)).alias("latest"),
        first(when(is_stored, row), ignorenulls=True).alias("replaced"),
    )
    return (
        resolved_df.filter("latest.sign > 0")
        .select(inline(array("latest", "replaced")))
        .filter("sign IS NOT NULL")
    )


def get_new_records(
    incoming_df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one incoming record for each key that is not stored yet.

    The stored keys are prefiltered with a Bloom filter of the incoming keys, so a batch never shuffles a large table.
    """
    stored_keys_df = bloom_prefilter(stored_df.select(*key_cols), incoming_df, key_cols)
    return (
        incoming_df.dropDuplicates(list(key_cols))
        .join(stored_keys_df, list(key_cols), "left_anti")
        .select(*incoming_df.columns)
    )


def _with_version_columns(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Add any incoming version columns missing from ``stored_df`` as nulls, which rank lowest."""
    return union_all(
        [stored_df, incoming_df.select(*version_columns(incoming_df)).limit(0)]
    )
