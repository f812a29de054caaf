"""Group large numbers of tiny records by shard when Spark's per-row overhead would exceed the record size.

Records from the same shard are packed into a regular row (a parcel) with a ``shard`` column and one array column for
each other field. Spark partitions, compresses and sorts these packed rows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from docfolio.llm.texts import (
    Texts,
    iter_block_slices,
    to_binary_array,
    group_starts,
    lengths_to_offsets,
)


def apply_per_shard(
    texts: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    record_dtype: np.dtype,
    reduce_fn: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``reduce_fn`` once per non-empty shard with all of its records. Order is not guaranteed.

    ``map_fn`` converts a block of rows with a ``text`` column into structured arrays of records, each with a ``shard``
    field and payload fields.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped = (
            records
            for batch in batches
            for block in iter_block_slices(batch["text"])
            for records in map_fn(batch[block])
        )
        return (_pack_records(records) for records in mapped if len(records))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_unpack_records(batches, record_dtype), itemgetter(0)):
            buffer = b"".join(records.view(np.uint8) for _, records in runs)
            yield from reduce_fn(np.frombuffer(buffer, record_dtype)).to_batches()

    packed = texts.mapInArrow(
        map_partition,
        from_arrow_schema(_pack_records(np.zeros(1, record_dtype)).schema),
    )
    return (
        packed.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(reduce_partition, schema)
    )


def _pack_records(records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per shard."""
    records = records.take(np.argsort(records["shard"], kind="stable"))
    bounds = _run_bounds(records["shard"])
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, _to_spark_compatible_array(values))
        for name, values in _fields(records)
    }
    return pa.record_batch({"shard": records["shard"][bounds[:-1]], **list_columns})


def _unpack_records(
    batches: Iterator[pa.RecordBatch], record_dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(shard, records)`` for each run of packed rows with the same shard within a batch."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        sizes = batch.column(1).value_lengths().to_numpy()
        offsets = lengths_to_offsets(sizes)
        records = np.empty(offsets[-1], record_dtype)
        records["shard"] = np.repeat(shards, sizes)
        for name, values in _fields(records):
            elements = batch[name].flatten()
            data = elements.to_numpy() if values.ndim == 1 else Texts.of(elements).data
            values[:] = data.view(values.dtype).reshape(values.shape)
        for start, end in pairwise(_run_bounds(shards)):
            yield shards[start], records[offsets[start] : offsets[end]]


def _fields(records: np.ndarray, prefix: str = "") -> Iterator[tuple[str, np.ndarray]]:
    """Yield a column name and array view for each field except ``shard``. Nested fields are named by their path."""
    for name in records.dtype.names:
        if records.dtype[name].names:
            yield from _fields(records[name], f"{prefix}{name}_")
        elif prefix + name != "shard":
            yield prefix + name, records[name]


def _to_spark_compatible_array(values: np.ndarray) -> pa.Array:
    """Reinterpret a field as a type Spark supports: unsigned integers become signed and byte rows become binary."""
    values = np.ascontiguousarray(values)
    if values.ndim > 1:
        return to_binary_array(
            values.ravel(), np.arange(len(values) + 1) * values[0].nbytes
        )
    return pa.array(values.view(values.dtype.str.replace("u", "i")))


def _run_bounds(keys: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(group_starts(keys)), len(keys))
