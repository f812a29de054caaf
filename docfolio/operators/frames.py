"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import ArrayType, StructType

from docfolio.functions.values import constant


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With ``withColumns``, Catalyst inlines a column's expression into every downstream filter that references it.
    Filters cannot be pushed through a generator, so the columns are produced by a single-row generator instead.
    """
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def step_numbers(rows: DataFrame, column: str, after: int | None = None) -> list[int]:
    """Return the distinct batch or poll numbers in ``column`` in ascending order, collecting one value per run.

    Values up to and including ``after`` are filtered out at the source.
    """
    pending = rows if after is None else rows.filter(col(column) > after)
    return sorted(row[0] for row in pending.select(column).distinct().collect())


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, such as model parameters.

    Unlike a DataFrame backed by a Python list, it can be read without Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(constant(records, ArrayType(struct_type)))
    )
