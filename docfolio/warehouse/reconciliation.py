"""Reconcile a loaded collection against its source.

Cursor-based loads miss late-arriving documents and updates that leave the cursor field unchanged, and no load detects
deletes. Reconciliation finds all three by comparing content hashes, so it needs no version numbers.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64

from docfolio.functions.dates import UTC_TEXT_OPTIONS
from docfolio.operators.frames import union_all
from docfolio.operators.normalize import LINK_COLUMNS, ROOT_ID, ROW_ID, normalize
from docfolio.operators.versions import KEY, VERSION_COLUMNS
from docfolio.warehouse.incremental import CURSOR_BEFORE
from docfolio.warehouse.store import Snapshot


def reconcile(snapshot: Snapshot, name: str, source_df: DataFrame) -> DataFrame:
    """Return the keys whose stored rows do not match ``source_df``, with the mismatch type in ``finding``.

    A document is ``missing`` from the warehouse, ``removed`` from the source, or ``different`` in a field or child row.
    Each task pre-aggregates its rows into one digest per document, so the documents themselves are not shuffled.
    """
    if snapshot.tables[name].versioned:
        raise ValueError(
            f"{name} keeps every version of a document, so it has no single one to compare."
        )
    expected_df = _compute_row_digests(
        name, normalize(source_df, name, load_id="")
    ).withColumn("side", lit(1))
    actual_df = _compute_row_digests(
        name, {table: snapshot.table(table) for table in snapshot.family(name)}
    ).withColumn("side", lit(-1))
    finding_sql = f"""
        CASE sum(side) FILTER (WHERE {KEY} IS NOT NULL) WHEN 1 THEN 'missing' WHEN -1 THEN 'removed'
        ELSE IF(sum(side) <> 0 OR bit_xor(digest) <> 0, 'different', NULL) END
    """
    findings_df = (
        expected_df.unionByName(actual_df)
        .groupBy(ROOT_ID)
        .agg(F.max(KEY).alias(KEY), expr(finding_sql).alias("finding"))
    )
    return findings_df.filter("finding IS NOT NULL").drop(ROOT_ID)


def _compute_row_digests(root_table: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Hash each row's table name, row ID and content. JSON omits nulls, so missing and null columns hash the same."""

    def hash_rows(table: str, df: DataFrame) -> DataFrame:
        content_cols = sorted(
            df.drop(*LINK_COLUMNS, *VERSION_COLUMNS, CURSOR_BEFORE).columns
        )
        digest = xxhash64(
            lit(table), to_json(struct(ROW_ID, *content_cols), UTC_TEXT_OPTIONS)
        )
        key_cols = (
            [col(ROW_ID).alias(ROOT_ID), KEY] if table == root_table else [ROOT_ID]
        )
        return df.select(*key_cols, digest.alias("digest"))

    return union_all(hash_rows(table, df) for table, df in tables.items())
