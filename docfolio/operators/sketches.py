"""Approximate aggregations using mergeable, bounded-size sketches."""

import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, hll_sketch_estimate, hll_union, lit

from docfolio.session import checkpoint

# Pickle the partition function by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the number of distinct values in a HyperLogLog sketch.

    A sketch built by a single task depends on insertion order. Unioning it with itself removes that dependency, so
    the estimate is the same under any partitioning.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def heavy_hitters(
    df: DataFrame,
    group_col: str,
    groups: Sequence[str],
    item_cols: Sequence[str],
    weight_col: str,
    share: float,
    error: float,
) -> DataFrame:
    """Find the items with at least ``share`` of the total positive weight in each of a few ``groups``, in one scan.

    Weights are never overestimated, and are underestimated by at most ``error`` times the group total. There are thus
    no false negatives, and no item below ``share - error`` is reported. Each task keeps ``1 / error`` counters per
    group (Misra and Gries, 1982), and only the counters are shuffled.
    """
    keys = [group_col, *item_cols]
    weighted_df = df.filter(col(group_col).isin(*groups)).select(
        *keys, col(weight_col).cast("bigint").alias("weight")
    )
    schema = weighted_df.withColumn("is_total", lit(False)).schema.toNullable()
    summaries_df = weighted_df.mapInArrow(
        partial(_summarise_partition, keys, ceil(1 / error)), schema
    )
    merged_df = checkpoint(
        summaries_df.groupBy(*keys, "is_total").agg(F.sum("weight").alias(weight_col))
    )
    totals_df = merged_df.filter("is_total").select(
        group_col, col(weight_col).alias("total")
    )
    estimates_df = merged_df.filter("NOT is_total").join(
        broadcast(totals_df), group_col
    )
    return estimates_df.filter(
        col(weight_col) >= (share - error) * col("total")
    ).select(*keys, weight_col)


def _summarise_partition(
    keys: list[str], counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def sum_weights(table: pa.Table, group_cols: list[str]) -> pa.Table:
        sums = table.group_by(group_cols, use_threads=False).aggregate(
            [("weight", "sum")]
        )
        return pa.table(
            [*(sums[name] for name in group_cols), sums["weight_sum"]],
            names=[*group_cols, "weight"],
        )

    summary, totals = None, Counter()
    for batch in batches:
        batch_sums = sum_weights(pa.table(batch), keys)
        totals.update(
            dict(zip(*sum_weights(batch_sums, keys[:1]).to_pydict().values()))
        )
        summary = (
            batch_sums
            if summary is None
            else sum_weights(pa.concat_tables([summary, batch_sums]), keys)
        )
        group_ids = (
            summary[keys[0]]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        weights = summary["weight"].to_numpy().copy()
        for oversized_group_id in np.flatnonzero(np.bincount(group_ids) > counters):
            group_mask = group_ids == oversized_group_id
            weights[group_mask] -= np.partition(weights[group_mask], -counters - 1)[
                -counters - 1
            ]
        summary = summary.set_column(len(keys), "weight", pa.array(weights)).filter(
            weights > 0
        )
    if summary is not None:
        summary = summary.append_column("is_total", pa.repeat(False, len(summary)))
        total_rows = [
            {keys[0]: group, "weight": total, "is_total": True}
            for group, total in totals.items()
        ]
        yield from summary.to_batches()
        yield pa.RecordBatch.from_pylist(total_rows, schema=summary.schema)
