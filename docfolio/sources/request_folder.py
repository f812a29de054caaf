"""Readers for the landing directory where forecast requests arrive as JSON files.

Spark's file sources skip empty files and names that start with a dot or an underscore, so the directory is accessed
through Arrow's file systems: a mounted path, HDFS, S3, Google Cloud Storage or Azure.
"""

import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, try_validate_utf8, when
from pyspark.sql.pandas.types import from_arrow_schema

from docfolio.functions.extended_json import member, string
from docfolio.session import checkpoint, staged
from docfolio.sources.json_lines import DOCUMENT, parse

ENTRY_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_file": pa.bool_(),
    }
)

# Maximum number of filenames per Arrow batch when listing a directory.
BATCH_NAMES = 10_000


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """List a directory non-recursively as ``filename``, ``modified_at`` (millisecond precision) and ``is_file``.

    A single task streams the filenames to the shared directory, then their metadata is fetched in parallel. Entries
    deleted in the meantime are skipped. The result is checkpointed, so all consumers see the same listing. Arrow cannot
    paginate remote listings, so unless the directory is mounted, the first task holds the full listing in memory.
    """
    filesystem, directory = _resolve_file_system(path)
    if filesystem.get_file_info(directory).type == fs.FileType.NotFound:
        raise FileNotFoundError(path)

    def iter_filenames() -> Iterator[str]:
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(directory) as entries:
                yield from (entry.name for entry in entries)
        else:
            yield from (
                entry.base_name
                for entry in filesystem.get_file_info(fs.FileSelector(directory))
            )

    def batch_filenames(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for filenames in batched(iter_filenames(), BATCH_NAMES):
            yield pa.record_batch({"filename": pa.array(filenames, pa.string())})

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = filesystem.get_file_info(
                [f"{directory}/{name}" for name in batch["filename"].to_pylist()]
            )
            existing_entries = (
                entry for entry in entries if entry.mtime_ns is not None
            )
            rows = [
                (entry.base_name, entry.mtime_ns // 10**6 * 1000, entry.is_file)
                for entry in existing_entries
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(ENTRY_SCHEMA))
            )

    with staged(
        spark.range(1, numPartitions=1).mapInArrow(batch_filenames, "filename string")
    ) as filenames_df:
        repartitioned_df = filenames_df.repartition(
            spark.sparkContext.defaultParallelism, "filename"
        )
        return checkpoint(
            repartitioned_df.mapInArrow(fetch_metadata, from_arrow_schema(ENTRY_SCHEMA))
        )


def with_file_contents(entries_df: DataFrame, path: str) -> DataFrame:
    """Read each file on the executors into a ``body`` column, which is null if the file is missing or not UTF-8."""
    filesystem, directory = _resolve_file_system(path)

    def iter_file_contents(filenames: pa.Array) -> Iterator[bytes | None]:
        for name in filenames.to_pylist():
            try:
                with filesystem.open_input_file(f"{directory}/{name}") as file:
                    yield file.read()
            except FileNotFoundError:
                yield None

    @arrow_udf("binary")
    def read_files(filenames: pa.Array) -> pa.Array:
        return pa.array(iter_file_contents(filenames), pa.binary())

    return entries_df.withColumn(
        "body",
        try_validate_utf8(read_files.asNondeterministic()("filename").cast("string")),
    )


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in str(path):
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def filter_json_files(entries_df: DataFrame) -> DataFrame:
    """Filter a listing to ``.json`` request files, excluding subdirectories."""
    return entries_df.where(col("is_file") & col("filename").endswith(".json"))


def read_requests(entries_df: DataFrame) -> DataFrame:
    """Parse and validate requests, setting ``status`` to ``ok``, ``not_object`` or ``bad_field``.

    A request requires a string ``sensor_data`` and may include a string ``filename`` override. Both columns are null
    unless the status is ``ok``. The original filename is kept in ``source_file``.
    """
    document = col(DOCUMENT)
    sensor_data = expr(string(member(DOCUMENT, "sensor_data")))
    override = member(DOCUMENT, "filename")
    filename = expr(f"IF({override} IS NULL, source_file, {string(override)})")
    status = when(document.isNull(), "not_object").when(
        sensor_data.isNull() | filename.isNull(), "bad_field"
    )
    parsed_df = parse(
        filter_json_files(entries_df).withColumnRenamed("filename", "source_file"),
        "body",
    )
    is_ok = col("status") == "ok"
    return (
        parsed_df.withColumn("status", status.otherwise("ok"))
        .withColumns(
            {"filename": when(is_ok, filename), "sensor_data": when(is_ok, sensor_data)}
        )
        .drop(DOCUMENT)
    )


def detect_file_changes(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare two listings by name and modification time, returning ``new``, ``modified`` and ``deleted`` files."""
    joined_df = current_df.join(
        previous_df.selectExpr("filename", "modified_at AS modified_before"),
        "filename",
        "full",
    )
    change_type = (
        when(col("modified_before").isNull(), "new")
        .when(col("modified_at").isNull(), "deleted")
        .otherwise("modified")
    )
    changed_df = joined_df.where("modified_at IS DISTINCT FROM modified_before")
    return changed_df.select(
        "filename", change_type.alias("change_type"), "modified_at"
    )
