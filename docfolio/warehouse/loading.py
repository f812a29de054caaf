"""Load documents into a collection's root and child tables."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from enum import StrEnum
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docfolio.operators.frames import step_numbers
from docfolio.operators.joins import FILTER_KEYS
from docfolio.operators.normalize import normalize
from docfolio.operators.versions import current, version_columns
from docfolio.session import cached, run_concurrently
from docfolio.warehouse.store import Load, Warehouse

# Compact a collection once it has more than this many uncompacted merges.
MAX_CHANGES = 8

# Run a full compaction once the change files reach this fraction of the base files' size in bytes.
REWRITE_SHARE = 0.1

ApplyBatch = Callable[[Load, DataFrame], Any]


class Mode(StrEnum):
    """Write mode that determines how a load handles existing documents."""

    REPLACE = "replace"
    APPEND = "append"
    MERGE = "merge"


def load_documents(
    load: Load, name: str, documents_df: DataFrame, mode: Mode | str
) -> None:
    """Write documents to table ``name`` and its child tables. Only ``APPEND`` accepts multiple versions per document.

    ``REPLACE`` overwrites the collection. ``APPEND`` keeps existing rows and assigns each new version its own row ID.
    ``MERGE`` upserts by key, replacing the stored document and its child rows at every nesting level. A merge writes
    only the incoming documents, regardless of the collection's size.

    The tables are written concurrently and each write reads ``documents_df``, so cache it if it is costly to compute.
    """
    load_tables(
        load,
        name,
        normalize(documents_df, name, load.id, versioned=mode == Mode.APPEND),
        Mode(mode),
    )


def load_tables(
    load: Load, name: str, tables: Mapping[str, DataFrame], mode: Mode
) -> None:
    """Write normalized tables, which must already have their link columns, to the collection ``name``."""
    if mode is Mode.REPLACE:
        load.drop(*load.family(name))
    is_merge = mode is Mode.MERGE and name in load.tables
    run_concurrently(
        load.spark,
        *(
            partial(load.append, table, df, name, is_merge)
            for table, df in tables.items()
        )
    )
    load.tables[name].versioned |= mode is Mode.APPEND
    if is_merge and _changes_exceed_filter_limit(load, name):
        compact(load, name)
    elif len(load.tables[name].changes) > MAX_CHANGES:
        compact(load, name, whole=_changes_reach_rewrite_threshold(load, name))


def load_current(load: Load, name: str, versions: DataFrame, mode: Mode | str) -> None:
    """Load the latest version of each document. Deduplication needs a shuffle, so cache it for all table writes."""
    with (
        cached(current(versions))
        if version_columns(versions)
        else nullcontext(versions)
    ) as latest_df:
        load_documents(load, name, latest_df, mode)


def for_each_batch(
    warehouse: Warehouse,
    job_name: str,
    df: DataFrame,
    apply_batch: ApplyBatch,
    batch_col: str = "batch_no",
) -> None:
    """Apply the job's pending batches in ascending order, each in a separate load."""
    last_batch_id = warehouse.snapshot().progress.get(job_name)
    pending_batch_ids = step_numbers(df, batch_col, after=last_batch_id)
    if not pending_batch_ids and last_batch_id is None:
        # Apply an empty batch to create the job's tables.
        with warehouse.load() as load:
            apply_batch(load, df)
    for batch_id in pending_batch_ids:
        with warehouse.load(job_name, batch_id) as load:
            apply_batch(load, df.filter(col(batch_col) == batch_id))


def compact(load: Load, name: str, whole: bool = True) -> None:
    """Rewrite a collection without the rows superseded by merges, so readers do not have to filter them out.

    If ``whole`` is false, only the change files are consolidated and the base files are left untouched.
    """
    live_dfs = {
        table: load.table(table, changes_only=not whole) for table in load.family(name)
    }
    for table in live_dfs:
        load.tables[table].changes.clear()
        if whole:
            load.tables[table].folders.clear()
    run_concurrently(
        load.spark,
        *(
            partial(load.append, table, df, name, not whole)
            for table, df in live_dfs.items()
        )
    )


def _changes_exceed_filter_limit(load: Load, name: str) -> bool:
    """Return whether the number of merged documents exceeds ``FILTER_KEYS``.

    Above that limit every read would shuffle much of the collection, so rewriting it once is cheaper. Size in bytes is
    an upper bound on the document count, so small merges skip the count.
    """
    change_bytes = sum(map(load.folder.size, load.tables[name].changes))
    return change_bytes > FILTER_KEYS and load.merged_documents(name) > FILTER_KEYS


def _changes_reach_rewrite_threshold(load: Load, name: str) -> bool:
    tables = [load.tables[table] for table in load.family(name)]
    change_bytes = sum(
        load.folder.size(path) for table in tables for path in table.changes
    )
    return change_bytes >= REWRITE_SHARE * sum(
        load.folder.size(path) for table in tables for path in table.folders
    )
