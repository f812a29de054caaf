"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from docfolio.llm.texts import iter_block_slices
from docfolio.operators.joins import salted_left_join
from docfolio.session import configure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcast threshold for tables with narrow, fixed-width rows. This amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 250_000


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{directory}/{name}.parquet")


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def byte_count(text: Column | str = "text") -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def document_key(*extra_columns: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same ``doc_id`` but different text."""
    hashes = (xxhash64(name).alias(f"{name}_hash") for name in ("text", *extra_columns))
    return struct(col("doc_id").cast("long").alias("doc_id"), *hashes)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a checkpointed, fixed-width lookup table with unique keys, tolerating key skew in ``df``.

    Triggers a count of the lookup table, then uses a broadcast join if it is small and a salted join otherwise.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, "left")
    return salted_left_join(df, lookup_df, key, spread_by)


def with_block_results(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], pa.StructArray | list],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to blocks of ``column`` and add the ``schema`` columns, replacing any with the same name."""
    configure(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def compute_in_blocks(values: pa.Array) -> pa.Array:
        results = [
            pa.array(compute(values[block]), arrow_type)
            for block in iter_block_slices(values)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Catalyst cannot push a filter through a generator, so downstream filters do not re-evaluate the UDF.
    result_column = temp_column_name()
    result_df = df.withColumn(result_column, explode(array(compute_in_blocks(column))))
    return result_df.withColumns(
        {name: col(result_column)[name] for name in struct_type.names}
    ).drop(result_column)
