"""Global ordering and limits that avoid moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
)

from docfolio.functions.values import constant
from docfolio.session import checkpoint

# ``monotonically_increasing_id`` stores the row offset in this many low bits, and the partition id in the upper bits.
ROW_OFFSET_BITS = 33

# Limits up to this size use Spark's built-in top-k, whose final step runs in a single task.
TOP_K_ROWS = 1_000


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], name: str = "row_no"
) -> DataFrame:
    """Sort the rows by a total order and number them from 1.

    An unpartitioned window would sort everything in one task. Instead, each range partition numbers its own rows and
    adds the row counts of the preceding partitions. Only those counts are collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_starts = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    row_offset = col(name).bitwiseAND(2**ROW_OFFSET_BITS - 1)
    return sorted_df.withColumn(
        name, constant(partition_starts, "array<bigint>")[partition_id] + row_offset
    )


def sort_order(ascending: Mapping[str, bool]) -> list[Column]:
    """Build an ascending or descending sort expression for each field, always with nulls first."""
    return [
        asc_nulls_first(field) if is_asc else desc_nulls_first(field)
        for field, is_asc in ascending.items()
    ]


def take_first(df: DataFrame, ascending: Mapping[str, bool], count: int) -> DataFrame:
    """Return the first ``count`` rows of a total ``sort_order``, for a ``count`` of any size.

    For a large ``count``, only the sort keys are sorted to find the cutoff row, which is then used to filter the input.
    """
    if count <= TOP_K_ROWS:
        return df.orderBy(*sort_order(ascending)).limit(count)
    aliases = {field: f"key_{i}" for i, field in enumerate(ascending)}
    keys_df = df.select(*aliases).toDF(*aliases.values())
    numbered_df = with_global_row_number(
        keys_df,
        sort_order({aliases[field]: is_asc for field, is_asc in ascending.items()}),
    )
    cutoff = (
        numbered_df.filter(col("row_no") == count)
        .select(struct(*keys_df.columns))
        .scalar()
    )
    is_within_limit = lit(True)
    for field, is_asc in reversed(ascending.items()):
        value = col(field)
        bound = cutoff[aliases[field]]
        is_before = value.isNull() | (value < bound if is_asc else value > bound)
        is_within_limit = when(value.eqNullSafe(bound), is_within_limit).otherwise(
            is_before
        )
    return df.filter(cutoff.isNull() | is_within_limit)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group with their rank. Each task applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= count)
