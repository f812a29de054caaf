"""Sources that expose a document database to Spark as named collections of nested rows."""

import logging
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from os import PathLike
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructType

from docfolio.files import HadoopDirectory
from docfolio.functions.text import quote_identifier
from docfolio.operators.versions import KEY
from docfolio.session import configure
from docfolio.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

# Reader options for inferring a schema that includes the fields of every file in a collection.
DISCOVERY_OPTIONS = {
    "parquet": {"mergeSchema": "true"},
    "orc": {"mergeSchema": "true"},
    "json": {
        "inferTimestamp": "true",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    },
}


class CollectionSource(Protocol):
    """The source interface required by batch jobs."""

    def names(self) -> list[str]:
        """Return the names of all collections."""

    def collection(self, name: str, schema: str | None = None) -> DataFrame:
        """Read all rows of a collection, with all fields or only those in the given DDL ``schema``."""


class WatchableSource(CollectionSource, Protocol):
    """A source that supports low-cost change detection for its collections."""

    def fingerprint(self, name: str) -> Hashable:
        """Return a value that changes whenever the collection changes."""


class Database:
    """A directory with one file or subdirectory per collection, named ``<name>.<format>`` or just ``<name>``.

    ``format`` and ``options`` are passed to Spark's reader, which splits the files and reads them in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.folder = HadoopDirectory(spark, path)
        self.format = format
        self.options = dict(options or {})

    def names(self) -> list[str]:
        names = {entry.removesuffix(f".{self.format}") for entry in self.folder.names()}
        return sorted(name for name in names if "." not in name)

    def collection(self, name: str, schema: str | None = None) -> DataFrame:
        options = (
            self.options
            if schema
            else DISCOVERY_OPTIONS.get(self.format, {}) | self.options
        )
        return self.spark.read.load(self.location(name), self.format, schema, **options)

    def location(self, name: str) -> str:
        return self.folder / self._entry(name)

    def is_folder(self, name: str) -> bool:
        return self.folder.is_folder(self._entry(name))

    def size(self, name: str) -> int:
        return self.folder.size(self._entry(name))

    def fingerprint(self, name: str) -> int | None:
        """Hash the paths, sizes and modification times of a collection's files."""
        files_df = self.spark.read.load(
            self.location(name), "binaryFile", recursiveFileLookup=True
        )
        return files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def _entry(self, name: str) -> str:
        with_suffix = f"{name}.{self.format}"
        return with_suffix if self.folder.exists(with_suffix) else name


@dataclass(frozen=True)
class Connector:
    """A source that reads ``collections`` through a Spark connector installed on the cluster.

    ``options`` holds the connection settings, and ``name_option`` is the connector option for the collection name.
    """

    spark: SparkSession
    format: str
    collections: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    name_option: str = "collection"

    def names(self) -> list[str]:
        return list(self.collections)

    def collection(self, name: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(
            format=self.format,
            schema=schema,
            **self.options,
            **{self.name_option: name},
        )


@dataclass(frozen=True)
class Namespace:
    """A source backed by the tables in a namespace of the session's catalog."""

    spark: SparkSession
    name: str

    def names(self) -> list[str]:
        return sorted(
            table.name
            for table in self.spark.catalog.listTables(self.name)
            if not table.isTemporary
        )

    def collection(self, name: str, schema: str | None = None) -> DataFrame:
        df = self.spark.table(f"{self.name}.{quote_identifier(name)}")
        return df if schema is None else df.to(StructType.fromDDL(schema))


@dataclass(frozen=True)
class Batch:
    """One incremental batch of a source, with each collection filtered to a single ``batch_no``."""

    source: CollectionSource
    batch_no: int

    def names(self) -> list[str]:
        return self.source.names()

    def collection(self, name: str, schema: str | None = None) -> DataFrame:
        return self.source.collection(name, schema).filter(
            col("batch_no") == self.batch_no
        )


Source = CollectionSource | str


def open_database(spark: SparkSession, source: Source) -> CollectionSource:
    """Open a path as a Parquet ``Database``, or return an existing source unchanged."""
    return Database(spark, source) if isinstance(source, str | PathLike) else source


def read_collection(
    spark: SparkSession, source: Source, name: str, schema: str | None = None
) -> DataFrame:
    """Read a collection for reporting, using ``schema`` or falling back to its entry in ``SCHEMAS``."""
    return open_database(spark, source).collection(name, schema or SCHEMAS.get(name))


def read_documents(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a collection for loading, including every field present in any of its documents."""
    return open_database(spark, source).collection(name)


def discover_collections(database: CollectionSource) -> tuple[list[str], list[str]]:
    """Return the collection names and the skipped entry names. Entries without a key column are skipped and logged."""

    def has_key(name: str) -> bool:
        try:
            return KEY in database.collection(name).columns
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return False

    has_key_by_name = {name: has_key(name) for name in database.names()}
    if skipped := [name for name in has_key_by_name if not has_key_by_name[name]]:
        log.warning("Skipping the entries without %s: %s", KEY, ", ".join(skipped))
    return [name for name in has_key_by_name if has_key_by_name[name]], skipped
