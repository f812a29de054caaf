import numpy as np
import pyarrow as pa
import pytest

from docfolio.llm import parcels
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("shards", [1, 5, 1_000])
def test_processes_each_shard_once_with_all_its_records(spark, shards):
    record_dtype = np.dtype([("shard", "<i4"), ("id", "<i8")])

    def build_records(batch):
        records = np.zeros(len(batch), record_dtype)
        records["id"], records["shard"] = batch["id"], batch["id"].to_numpy() % shards
        return [records[:0], *np.array_split(records, 20)]

    def aggregate_shard(records):
        return pa.table(
            {
                "shard": [int(records["shard"][0])],
                "n": [len(records)],
                "total": [records["id"].sum()],
            }
        )

    input_df = spark.range(0, 50_000, numPartitions=3).selectExpr(
        "id", "'' AS text", f"id % {shards} AS shard"
    )
    result_df = parcels.apply_per_shard(
        input_df,
        build_records,
        record_dtype,
        aggregate_shard,
        "shard long, n long, total long",
    )
    ids_by_shard = [range(shard, 50_000, shards) for shard in range(shards)]
    assert_rows_equal(
        result_df,
        [(shard, len(ids), sum(ids)) for shard, ids in enumerate(ids_by_shard)],
    )


def test_records_are_shuffled_as_columns_partitioned_by_shard(spark):
    input_records = np.zeros(
        30_000,
        [
            ("digest", "<u4"),
            ("shard", "<i4"),
            ("context", [("lead", "<i2"), ("bytes", "u1", 400)]),
        ],
    )
    input_records.view(np.uint8)[:] = np.random.default_rng(1).integers(
        256, size=input_records.nbytes, dtype=np.uint8
    )
    input_records["shard"] %= 2

    def verify_shard(records):
        expected = input_records[input_records["shard"] == records["shard"][0]]
        return pa.table(
            {
                "is_whole": [
                    sorted(map(np.void.tobytes, records))
                    == sorted(map(np.void.tobytes, expected))
                ]
            }
        )

    input_df = spark.range(1, numPartitions=1).selectExpr("'' AS text")
    result_df = parcels.apply_per_shard(
        input_df,
        lambda _: np.array_split(input_records, 20),
        input_records.dtype,
        verify_shard,
        "is_whole boolean",
    )
    plan = get_physical_plan(result_df)
    assert (
        "hashpartitioning(shard" in plan
        and "context_bytes" in plan
        and plan.count("MapInArrow") == 2
    )
    assert_rows_equal(result_df, [(True,), (True,)])
