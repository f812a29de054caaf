"""Join strategies that handle key skew or avoid shuffling a large table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod

from docfolio.session import checkpoint

MAX_SALT_BUCKETS = 1_024

# Maximum number of keys to broadcast, which is tens of megabytes for numeric keys.
BROADCAST_KEYS = 2_000_000

# A Bloom filter has at most 2^21 64-bit words, giving a false positive rate of about 1% at ten million keys.
FILTER_WORD_BITS = 21

# At this many keys the false positive rate is about 10%. Beyond that, the filter quickly becomes ineffective.
FILTER_KEYS = 12 * 2**FILTER_WORD_BITS

# On-disk bytes per partition on the build side of a hash join. At 16 bytes per row id, this is at most 262,144 rows.
HASHED_BYTES = 4 * 2**20


def hint_hash_join(df: DataFrame, key: str, stored_bytes: int) -> DataFrame:
    """Hint a shuffle hash join on the unique ``key`` with ``df`` as the build side.

    The other side is streamed, avoiding a sort that could spill. The hash table cannot spill, so the partition count
    is raised above the session default when ``stored_bytes`` requires it.
    """
    num_partitions = math.ceil(stored_bytes / HASHED_BYTES)
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(num_partitions, key)
    return df.hint("shuffle_hash")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, using salting to handle key skew in ``df``.

    Rows for each key, including null, are hashed on ``spread_by`` into up to ``MAX_SALT_BUCKETS`` buckets. Lookup rows
    are replicated only for the salts that occur with their key, so rare keys add no overhead. Finding those salts
    scans the keys of ``df`` a second time, so checkpoint it if it is expensive to compute.
    """
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(MAX_SALT_BUCKETS)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def flag_matching_keys(
    df: DataFrame, keys: DataFrame, name: str, spread_by: str
) -> DataFrame:
    """Add a boolean column ``name`` marking rows whose key is in ``keys``, a single column of distinct values.

    The keys are counted first. If there are few enough to broadcast, ``df`` is not shuffled.
    """
    [key] = keys.columns
    flags = checkpoint(keys).withColumn(name, lit(True))
    if flags.count() <= BROADCAST_KEYS:
        return df.join(broadcast(flags), key, "left").fillna({name: False})
    return salted_left_join(df, flags, key, spread_by).fillna({name: False})


def bloom_prefilter(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows whose key is in ``other``, plus some false positives, without shuffling ``df``.

    The keys of ``other`` are aggregated into a blocked Bloom filter, whose size is bounded regardless of key count.
    """
    return df.join(*_build_bloom_filter(df, other, key), "left_semi")


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see ``bloom_prefilter``) and definite non-matches, each a separate scan."""
    bloom_filter, may_match = _build_bloom_filter(df, other, key)
    return df.join(bloom_filter, may_match, "left_semi"), df.join(
        bloom_filter, may_match, "left_anti"
    )


def bloom_anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform an exact anti join against ``other``, shuffling only the rows that pass the Bloom filter."""
    candidates, unmatched = split_by_bloom_filter(df, other, key)
    return unmatched.unionByName(
        candidates.join(other.select(*key).distinct(), list(key), "left_anti")
    )


def _build_bloom_filter(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter over the keys of ``other`` and the join condition for probing it from ``df``."""
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - FILTER_WORD_BITS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    cast_keys = other.select(
        *(col(name).cast(df.schema[name].dataType) for name in key)
    )
    filter_words = cast_keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return broadcast(filter_words), expr(
        f"{word_index} = _word AND ({bit_mask} | _bits) = _bits"
    )
