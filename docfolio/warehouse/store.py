"""A directory-based table store with a commit log of completed loads.

A load writes standard Spark output to new directories, then adds a small JSON commit record that lists each table's
directories, the saved cursors and each job's progress. Readers use the latest commit record. As a result, parent
tables, child tables and cursors update atomically, a failed load has no effect, and no file is overwritten or deleted.

    <warehouse>/_loads/00000002.json
    <warehouse>/accounts/load-00000001-<attempt>/part-*.parquet
    <warehouse>/accounts__products/load-00000001-<attempt>/part-*.parquet

External readers access each report through a stable catalog table name that tracks the latest commit.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, substring_index
from pyspark.sql.types import StructType

from docfolio.files import HadoopDirectory
from docfolio.functions.text import quote_identifier
from docfolio.operators.joins import bloom_prefilter, split_by_bloom_filter
from docfolio.operators.normalize import LOAD_ID, ROOT_ID, ROW_ID, VERSION_MARK
from docfolio.operators.typed_evolution import evolve_schema
from docfolio.operators.versions import KEY
from docfolio.session import configure, new_scratch_path
from docfolio.warehouse.catalog import default_namespace, register_external_table
from docfolio.warehouse.formats import create_reader, writer

log = logging.getLogger(__name__)

# When appends push a table past this many directories, the smaller half of them is compacted into one.
MAX_FOLDERS = 64

# File systems limit directory name length, so longer table names are truncated. Tables may then share a directory;
# the commit record tracks which data belongs to each.
MAX_NAME_BYTES = 240

# Broadcast the merged keys when their change files total at most this size. Row IDs do not compress below 16 bytes.
BROADCAST_CHANGE_BYTES = 8 * 2**20

# Spark only reads directories as one partitioned table if they have partition-style names. The leading underscore hides
# them from direct reads of the table directory, which would otherwise return rows from every load.
PARTITIONED_PREFIX = "_partitioned/load="


@dataclass
class Table:
    """Table metadata: schema, file format and data locations.

    ``changes`` lists the directories written by merges; a document in one of them supersedes the same document from any
    earlier load. ``root`` names the root table of this table's collection, which becomes ``versioned`` once it has been
    appended to. Rows with the same ``cluster_by`` value are written to the same files.
    """

    schema: dict[str, Any]
    format: str = "parquet"
    root: str | None = None
    versioned: bool = False
    cluster_by: str | None = None
    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


class Snapshot:
    """A view of the warehouse's tables and saved state as of one load, isolated from later loads."""

    def __init__(self, warehouse: "Warehouse", commit_record: dict[str, Any]) -> None:
        self.spark = warehouse.spark
        self.folder = warehouse.folder
        self.number: int = commit_record.get("number", 0)
        self.tables = {
            name: Table(**table)
            for name, table in commit_record.get("tables", {}).items()
        }
        self.state: dict[str, Any] = commit_record.get("state", {})
        self.progress: dict[str, int] = commit_record.get("progress", {})
        self.namespace: str = (
            warehouse.namespace
            or commit_record.get("namespace")
            or default_namespace(self.folder)
        )

    def family(self, root: str) -> list[str]:
        """Return the names of a collection's root table and all its child tables."""
        return sorted(
            name for name, table in list(self.tables.items()) if table.root == root
        )

    def table(self, name: str, changes_only: bool = False) -> DataFrame:
        """Return a table's current rows, limited to those written by merges if ``changes_only`` is set."""
        if name not in self.tables:
            raise KeyError(
                f"The warehouse at {self.folder.path} has no table {name!r}."
            )
        table = self.tables[name]
        folders = table.changes if changes_only else table.folders + table.changes
        return self._without_replaced(name, self._scan(name, folders))

    def likely_rows(self, name: str, keys_df: DataFrame, key: str = KEY) -> DataFrame:
        """Return the current rows whose key is in ``keys_df``, plus Bloom filter false positives.

        The rest of the table is never shuffled.
        """
        if name not in self.tables:
            return keys_df.limit(0)
        df = self._scan(name, self.tables[name].folders + self.tables[name].changes)
        return self._without_replaced(name, bloom_prefilter(df, keys_df, [key]))

    def merged_documents(self, root: str) -> int:
        """Count the documents merged into a collection, including superseded ones. Reads only file footers."""
        return self._scan(root, self.tables[root].changes).count()

    def stored_bytes(self, name: str) -> int:
        """Return the total size of a table's files in bytes, including superseded rows."""
        return sum(
            map(self.folder.size, self.tables[name].folders + self.tables[name].changes)
        )

    def table_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Return a table, or an empty DataFrame with the schema of ``template_df`` if the table does not exist."""
        return self.table(name) if name in self.tables else template_df.limit(0)

    def register_views(self) -> None:
        """Register each table as a temporary view, skipping internal tables whose names start with ``_``."""
        for name in self.tables:
            if not name.startswith("_"):
                self.table(name).createOrReplaceTempView(quote_identifier(name))

    def register_reports(self, names: Iterable[str] | None = None) -> None:
        """Register the named reports (all by default) in the catalog as external tables ``namespace.<name>``."""
        for name, table in self.tables.items():
            if table.format == "csv" and (names is None or name in names):
                register_external_table(
                    self.spark,
                    self.namespace,
                    name,
                    self.folder,
                    table.folders[0],
                    table.struct,
                )

    def _without_replaced(self, name: str, df: DataFrame) -> DataFrame:
        """Filter out rows of documents superseded by a later merge, with minimal shuffling of unaffected rows."""
        table = self.tables[name]
        if table.root is None or not self.tables[table.root].changes:
            return df
        root = self.tables[table.root]
        merged_df = self._scan(table.root, root.changes).selectExpr(
            f"{ROW_ID} AS _merged_id", f"{LOAD_ID} AS _merged_in"
        )
        document_id = col(ROW_ID if name == table.root else ROOT_ID)
        if root.versioned:
            document_id = substring_index(document_id, VERSION_MARK, 1)
        is_superseded = (document_id == col("_merged_id")) & (
            col(LOAD_ID) < col("_merged_in")
        )
        if sum(map(self.folder.size, root.changes)) <= BROADCAST_CHANGE_BYTES:
            return df.join(broadcast(merged_df), is_superseded, "left_anti")
        keyed_df = df.withColumn("_document", document_id)
        merged_keys_df = merged_df.selectExpr("_merged_id AS _document")
        candidates_df, unmatched_df = split_by_bloom_filter(
            keyed_df, merged_keys_df, ["_document"]
        )
        return unmatched_df.unionByName(
            candidates_df.join(merged_df, is_superseded, "left_anti")
        ).drop("_document")

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        table = self.tables[name]
        reader = create_reader(self.spark, table.format, table.struct)
        if not any(PARTITIONED_PREFIX in folder for folder in folders):
            return reader.load([self.folder / folder for folder in folders])
        base_path = self.folder / folders[0].partition("/load=")[0]
        return reader.load(
            [self.folder / folder for folder in folders], basePath=base_path
        ).drop("load")


class Load(Snapshot):
    """An uncommitted load. It reads its own writes, and different tables may be written from different threads."""

    def __init__(self, warehouse: "Warehouse", commit_record: dict[str, Any]) -> None:
        super().__init__(warehouse, commit_record)
        self.number += 1
        self.id = f"{self.number:08d}"
        self.published: list[str] = []
        self.rows_per_file: int | None = None

    def replace(
        self, name: str, df: DataFrame, format: str = "parquet", **options: Any
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return it read back from storage. ``options`` go to the Spark writer."""
        folder = self._write(name, df, format, **options)
        self.tables[name] = Table(
            df.schema.toNullable().jsonValue(), format, folders=[folder]
        )
        return self._scan(name, [folder])

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report with ``df`` as CSV with a header, and return it read back with the same schema."""
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A report's name is its name in the catalog, so it cannot be {name!r}."
            )
        self.published.append(name)
        return self.replace(name, df, "csv")

    def create(
        self, name: str, root: str | None = None, cluster_by: str | None = None
    ) -> Table:
        """Get or create a table to append to. A new table starts with an empty schema."""
        return self.tables.setdefault(
            name, Table(StructType().jsonValue(), root=root, cluster_by=cluster_by)
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        root: str | None = None,
        as_changes: bool = False,
    ) -> None:
        """Append rows to a table. New columns are added to the schema, and existing columns never change type."""
        table = self.create(name, root)
        df, schema = evolve_schema(df, table.struct)
        if table.cluster_by:
            df = df.hint("rebalance", table.cluster_by).sortWithinPartitions(
                table.cluster_by
            )
        (table.changes if as_changes else table.folders).append(
            self._write(name, df, table.format)
        )
        table.schema = schema.jsonValue()
        if len(table.folders) > MAX_FOLDERS:
            folders_by_size = sorted(table.folders, key=self.folder.size)
            small_folders = folders_by_size[: MAX_FOLDERS // 2]
            large_folders = folders_by_size[MAX_FOLDERS // 2 :]
            table.folders = [
                *large_folders,
                self._write(name, self._scan(name, small_folders), table.format),
            ]

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Iterable[Any] | None = None
    ) -> None:
        """Overwrite the partitions in ``values`` (all if None) with ``df``, whose rows must belong to those partitions.

        Listed partitions with no new rows are dropped. Files in other partitions are left untouched.
        """
        # Rebalancing keeps the file count per partition low while still splitting large partitions across tasks.
        folder = self._write(
            name, df.hint("rebalance", column), "parquet", partitionBy=column
        )
        new_partitions = [
            f"{folder}/{partition}" for partition in self.folder.names(folder)
        ]
        retained_partitions = []
        if values is not None and name in self.tables:
            target_suffixes = tuple(f"/{column}={value}" for value in values)
            if not all(
                partition.endswith(target_suffixes) for partition in new_partitions
            ):
                raise ValueError(
                    f"Some rows for {name} lie outside the partitions that they are to replace."
                )
            retained_partitions = [
                partition
                for partition in self.tables[name].folders
                if not partition.endswith(target_suffixes)
            ]
        self.tables[name] = Table(
            df.schema.toNullable().jsonValue(),
            folders=retained_partitions + new_partitions,
        )

    def add_partitions(
        self, name: str, df: DataFrame, columns: list[str], format: str
    ) -> None:
        """Append partitions that the table does not have yet. ``df`` is written without repartitioning or sorting."""
        table = self.tables.setdefault(name, Table(StructType().jsonValue(), format))
        if table.format != format:
            raise ValueError(f"{name} has been written as {table.format} so far.")
        df, schema = evolve_schema(df, table.struct)
        folder = self._write(name, df, format, partitionBy=columns)
        table.folders += [
            f"{folder}/{partition}" for partition in self.folder.names(folder)
        ]
        table.schema = schema.jsonValue()

    def drop(self, *names: str) -> None:
        """Drop tables from the warehouse. Earlier snapshots can still read them."""
        for name in names:
            self.tables.pop(name, None)

    def clear(self) -> None:
        """Reset the warehouse by clearing all tables, saved cursors and job progress."""
        self.tables, self.state, self.progress = {}, {}, {}

    def _write(self, name: str, df: DataFrame, format: str, **options: Any) -> str:
        table_folder = name.encode()[:MAX_NAME_BYTES].decode(errors="ignore")
        folder = f"{table_folder}/{PARTITIONED_PREFIX if 'partitionBy' in options else 'load-'}{self.id}-{uuid.uuid4().hex[:12]}"
        if self.rows_per_file:
            options.setdefault("maxRecordsPerFile", self.rows_per_file)
        writer(df, format).save(self.folder / folder, **options)
        return folder

    def record(self) -> dict[str, Any]:
        return {
            "number": self.number,
            "completed_at": datetime.now(timezone.utc).isoformat(),
            "namespace": self.namespace,
            "progress": self.progress,
            "state": self.state,
            "tables": {
                name: asdict(table) for name, table in sorted(self.tables.items())
            },
        }


class Warehouse:
    """The warehouse in the folder ``path``, or a new one under ``spark.checkpoint.dir``, for one writer at a time.

    ``namespace`` is where in the catalog its reports appear. It is remembered, and by default derived from the path.
    A warehouse that was given neither stays out of the catalog.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, namespace: str | None = None
    ) -> None:
        self.spark = configure(spark)
        self.namespace = namespace
        self._has_readers = bool(path or namespace)
        self.folder = HadoopDirectory(spark, path or new_scratch_path(spark))

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return a snapshot as of the given load number, defaulting to the latest load."""
        return Snapshot(
            self, self._record(self._latest() if number is None else number)
        )

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query with the warehouse's tables registered as temporary views."""
        self.snapshot().register_views()
        return self.spark.sql(query)

    def unfinished(self, job: str, steps: Iterable[int]) -> list[int]:
        """Return the steps after the job's last completed step. ``steps`` must be in ascending order."""
        last_completed = self.snapshot().progress.get(job)
        return [
            step for step in steps if last_completed is None or step > last_completed
        ]

    @contextmanager
    def load(self, job: str | None = None, step: int | None = None) -> Iterator[Load]:
        """Start a load that commits, marking the job's ``step`` complete, only if the block exits without an error.

        Raises ``FileExistsError`` if a concurrent writer committed a load first.
        """
        load = Load(self, self._record(self._latest()))
        if job is not None:
            load.progress[job] = step
        yield load
        self.folder.create_text(
            _load_record_path(load.number), json.dumps(load.record())
        )
        if self._has_readers:
            load.register_reports(load.published)
        log.info("Completed load %s of %s", load.id, self.folder.path)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one CSV report in its own load and return it read back from storage."""
        with self.load() as load:
            return load.publish(name, df)

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories left by overwritten tables and failed loads.

        They are safe to delete once no load or reader is running.
        """
        tables = self.snapshot().tables.values()
        table_folders = [
            folder for table in tables for folder in table.folders + table.changes
        ]
        referenced_folders = {
            folder.rpartition("/")[0] if PARTITIONED_PREFIX in folder else folder
            for folder in table_folders
        }
        all_folders = self.folder.glob("*/load-*") + self.folder.glob(
            f"*/{PARTITIONED_PREFIX}*"
        )
        return [
            self.folder / folder
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _record(self, number: int) -> dict[str, Any]:
        return (
            json.loads(self.folder.read_text(_load_record_path(number)))
            if number
            else {}
        )

    def _latest(self) -> int:
        """Return the latest load number. Numbers are contiguous, so a binary search avoids listing commit records."""

        def is_missing(number: int) -> bool:
            return not self.folder.exists(_load_record_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _load_record_path(number: int) -> str:
    return f"_loads/{number:08d}.json"
