"""Fixed-size uniform sampling per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id

from docfolio.functions.values import deterministic_uniform
from docfolio.operators.ordering import top_per_group

# Per-partition samples are merged in this many salt buckets before the final merge, so no task receives them all.
HEATS = 256


def sample_per_group(
    df: DataFrame, group_col: str, id_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` rows from each group (all rows, if fewer) without replacement.

    The rows with the lowest pseudorandom values are selected. Each value depends only on the seed and ``id_cols``,
    so the sample is independent of the partitioning.
    """
    salted_df = df.withColumns(
        {
            "_draw": deterministic_uniform(seed, *id_cols),
            "_heat": pmod(spark_partition_id(), lit(HEATS)),
        }
    )
    order_by = ["_draw", *id_cols]
    candidates_df = top_per_group(
        salted_df, [group_col, "_heat"], order_by, sample_size, "_rank"
    ).drop("_rank")
    return top_per_group(
        candidates_df, [group_col], order_by, sample_size, "_rank"
    ).select(*df.columns)
