"""Sharding by vector bin packing to balance bytes, tokens and rows simultaneously.

Groups of identical texts are assigned largest first, each to the shard that maximizes the dot product of the group's
load and the remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). The few heaviest groups
are assigned first, followed by the rest in tiers of similar load. Each tier is split into bounded-size partitions
("lanes"), and each lane fills its share of the remaining capacity in one subset of the shards (a "bank").
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    greatest,
    lit,
    md5,
    pmod,
    unhex,
    xxhash64,
)

from docfolio.functions.values import deterministic_uniform
from docfolio.llm.frames import byte_count, document_key, temp_column_name, word_count
from docfolio.operators.frames import union_all
from docfolio.operators.joins import salted_left_join
from docfolio.operators.ordering import with_global_row_number
from docfolio.session import checkpoint

LOAD_COLUMNS = ("bytes", "tokens", "rows")
PLACEMENT_SCHEMA = "group binary, bytes long, tokens long, rows long, shard int"

# Bytes added to each row's size to account for its id.
ID_BYTES = 8

# A group is promoted to a heavier tier if any load exceeds this multiple of the mean. Fewer than 3 in 8 can qualify.
HEAVY_FACTOR = 8

# Duplicates that would exceed shard capacity by more than this fraction are split into parts of about ``PART_SHARE``
# of a shard each.
OVERFILL = 0.05
PART_SHARE = 1 / 16

# Approximate maximum groups per lane, and target shards per bank. Banks are larger if there are too few lanes.
LANE_GROUPS = 20_000
BANK_SHARDS = 32

# Maximum number of largest-to-smallest passes per lane. Small groups balance the row counts, and the large groups of
# the next pass then rebalance the bytes.
SWEEPS = 16


def assign_shards(
    docs: DataFrame, shards: int, token_count: Column | None = None
) -> DataFrame:
    """Build a manifest of each input row's ``doc_id``, ``size``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus 8. ``token_count`` defaults to the row's word count. Size takes
    priority: a group is assigned to a shard where its bytes fit, falling back to the one with the most free bytes.
    Identical texts share a shard unless their duplicates alone would exceed its capacity by more than 5%. ``slot`` is
    the zero-based row number within the shard, ordered by id, and ``document`` is the join key for ``write_shards``.
    The result does not depend on input order or partitioning.

    Null texts have zero bytes and checksum 0, and are grouped separately from empty texts. Long texts are never split
    or truncated. Ties go to the lowest shard id. Null ids sort first, duplicate rows each get a slot, and empty input
    gives empty output. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    column_exprs = {
        "document": document_key(),
        "digest": unhex(coalesce(md5("text"), lit(""))),
        "size": byte_count() + ID_BYTES,
        "n_tokens": (
            word_count()
            if token_count is None
            else greatest(token_count.cast("long"), lit(0))
        ),
        "text_crc32": coalesce(crc32("text"), lit(0)),
    }
    rows = checkpoint(
        docs.select(*(column.alias(name) for name, column in column_exprs.items()))
    )
    totals = np.array(
        [total or 0 for total in rows.agg(*_load_aggregates()).first()], float
    )
    capacity = np.maximum(totals, 1) / shards
    rows = _with_placement_groups(rows, capacity[0])

    groups = checkpoint(rows.groupBy("group").agg(*_load_aggregates()))
    assigned_df = salted_left_join(
        rows, _place_groups(groups, capacity, shards), "group", spread_by="document"
    )
    numbered_df = with_global_row_number(
        assigned_df.drop("group"), [col("shard"), col("document")]
    )
    shard_offsets = numbered_df.groupBy("shard").agg(
        F.min("row_no").alias("first_row_no")
    )
    return numbered_df.join(broadcast(shard_offsets), "shard").selectExpr(
        "document.doc_id",
        "size",
        "n_tokens",
        "text_crc32",
        "shard",
        "row_no - first_row_no AS slot",
        "document",
    )


def write_shards(
    docs: DataFrame, manifest: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``, with a sorted range of slots in each file.

    Rows are deduplicated by id and text before the manifest join, so one row fills the slots of all its duplicates.
    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    join_key = temp_column_name()
    deduped_df = (
        docs.withColumn(join_key, document_key())
        .drop("shard", "slot")
        .repartition(join_key)
        .dropDuplicates([join_key])
    )
    assigned_df = deduped_df.join(
        manifest.select(col("document").alias(join_key), "shard", "slot"), join_key
    ).drop(join_key)
    sorted_df = assigned_df.repartition(
        "shard", expr(f"slot DIV {rows_per_file}")
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def pack_bins(
    loads: np.ndarray, free_capacity: np.ndarray, num_passes: int = 1
) -> np.ndarray:
    """Return the bin index for each row of ``loads``, subtracting the load from ``free_capacity`` in place.

    Column 0 is the primary constraint: an item goes to a bin where it fits, or else to one with the most free space.
    """
    bin_ids = np.zeros(len(loads), np.int32)
    descending_order = np.lexsort([-loads.sum(axis=1), -loads[:, 0]])
    for item in np.concatenate(
        [descending_order[offset::num_passes] for offset in range(num_passes)]
    ):
        fits = free_capacity[:, 0] >= min(loads[item, 0], free_capacity[:, 0].max())
        bin_ids[item] = np.where(fits, free_capacity @ loads[item], -np.inf).argmax()
        free_capacity[bin_ids[item]] -= loads[item]
    return bin_ids


def _load_aggregates() -> list[Column]:
    return [
        load.alias(name)
        for name, load in zip(
            LOAD_COLUMNS, (F.sum("size"), F.sum("n_tokens"), F.count("*"))
        )
    ]


def _with_placement_groups(rows: DataFrame, shard_bytes: float) -> DataFrame:
    """Add a ``group`` key: the text digest, salted for oversized groups. Fewer than one text per shard is salted."""
    text_sizes = rows.groupBy("digest").agg(
        F.sum("size").alias("bytes"), F.max("size").alias("one_copy")
    )
    oversized_df = text_sizes.filter(
        col("bytes") - col("one_copy") > (1 + OVERFILL) * shard_bytes
    )
    part_counts = checkpoint(
        oversized_df.select(
            "digest", ceil(col("bytes") / (PART_SHARE * shard_bytes)).alias("parts")
        )
    )
    salt = coalesce(pmod(xxhash64("document"), "parts").cast("string"), lit(""))
    group_key = concat("digest", salt.cast("binary"))
    return (
        rows.join(broadcast(part_counts), "digest", "left")
        .withColumn("group", group_key)
        .drop("digest", "parts")
    )


def _place_groups(groups: DataFrame, capacity: np.ndarray, shards: int) -> DataFrame:
    """Assign each group to a shard, packing each tier into the capacity left by the previous tiers.

    Loads and free capacity are expressed as fractions of one shard's capacity.
    """
    heaviest_groups, tiers = _split_into_tiers(groups)

    def pack_heaviest(lane: pa.Table) -> pa.Table:
        lane, loads = _sort_lane_groups(lane, capacity)
        return lane.append_column(
            "shard", pa.array(pack_bins(loads, np.ones((shards, len(LOAD_COLUMNS)))))
        )

    placements = [
        checkpoint(
            heaviest_groups.groupBy(lit("heaviest").alias("lane")).applyInArrow(
                pack_heaviest, PLACEMENT_SCHEMA
            )
        )
    ]
    shard_loads = np.zeros((shards, len(LOAD_COLUMNS)))
    for tier, num_lanes in tiers:
        for shard, *load in (
            placements[-1].groupBy("shard").sum(*LOAD_COLUMNS).collect()
        ):
            shard_loads[shard] += load
        placements.append(
            checkpoint(
                _pack_in_lanes(
                    tier, num_lanes, capacity, np.maximum(1 - shard_loads / capacity, 0)
                )
            )
        )
    return union_all(placements).select("group", "shard")


def _split_into_tiers(
    groups: DataFrame,
) -> tuple[DataFrame, list[tuple[DataFrame, int]]]:
    """Return the heaviest groups, which fit in one lane, and ``(tier, num_lanes)`` pairs for the rest, heaviest first.

    All lanes see the same free capacity, so they would all pick the same shard for a group that exceeds a lane's share
    of a shard. Tiering ensures that no group within a tier is that large.
    """
    tiers = []
    while True:
        count, *means = groups.agg(F.count("*"), *map(avg, LOAD_COLUMNS)).first()
        if count <= (LANE_GROUPS if tiers else 0):
            return groups, tiers
        is_heavy = (
            greatest(
                *(
                    col(name) - HEAVY_FACTOR * mean
                    for name, mean in zip(LOAD_COLUMNS, means)
                )
            )
            > 0
        )
        tiers.insert(0, (groups.filter(~is_heavy), count // LANE_GROUPS + 1))
        groups = groups.filter(is_heavy)


def _pack_in_lanes(
    groups: DataFrame, num_lanes: int, capacity: np.ndarray, free_capacity: np.ndarray
) -> DataFrame:
    """Distribute groups across banks in proportion to free bytes, then bin-pack each lane independently.

    Each lane gets a share of its bank's free capacity that matches the total load of its groups.
    """
    num_banks = min(num_lanes, -(-len(free_capacity) // BANK_SHARDS))
    free_per_bank = np.bincount(
        np.arange(len(free_capacity)) % num_banks, free_capacity[:, 0]
    )
    bank_bounds = np.cumsum(free_per_bank[:-1]) / free_per_bank.sum()
    lanes_per_bank = np.ceil(free_per_bank / free_per_bank.sum() * num_lanes).astype(
        np.int64
    )

    @arrow_udf("long")
    def assign_lane(uniform_samples: pa.Array, hashes: pa.Array) -> pa.Array:
        bank_ids = np.searchsorted(
            bank_bounds, uniform_samples.to_numpy(), side="right"
        )
        return pa.array(
            hashes.to_numpy() % lanes_per_bank[bank_ids] * num_banks + bank_ids
        )

    def pack_lane(lane: pa.Table) -> pa.Table:
        shard_ids = np.arange(
            lane["lane"][0].as_py() % num_banks, len(free_capacity), num_banks, np.int32
        )
        lane, loads = _sort_lane_groups(lane, capacity)
        share = loads.sum(axis=0) / np.maximum(
            free_capacity[shard_ids].sum(axis=0), np.finfo(float).eps
        )
        # Limit the number of passes so that the last one still has capacity for the tier's largest group.
        num_passes = np.clip(len(lane) // (HEAVY_FACTOR * len(shard_ids)), 1, SWEEPS)
        return lane.append_column(
            "shard",
            pa.array(
                shard_ids[
                    pack_bins(loads, free_capacity[shard_ids] * share, num_passes)
                ]
            ),
        )

    groups_with_lane = groups.withColumn(
        "lane", assign_lane(deterministic_uniform(0, "group"), xxhash64("group"))
    )
    return groups_with_lane.groupBy("lane").applyInArrow(pack_lane, PLACEMENT_SCHEMA)


def _sort_lane_groups(
    lane: pa.Table, capacity: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Sort a lane's groups by key for determinism, and return them with their loads as fractions of shard capacity."""
    lane = lane.select(["group", *LOAD_COLUMNS]).sort_by("group")
    return lane, np.column_stack([lane[name] for name in LOAD_COLUMNS]) / capacity
