"""Test helpers for building small databases and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docfolio.files import HadoopDirectory
from docfolio.sources.schemas import SCHEMAS


def utc(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def trade(
    day: str | None = "2015-03-02",
    amount=10,
    code="buy",
    symbol="aaa",
    price="2",
    total="20",
) -> tuple:
    return (day and utc(day), amount, code, symbol, price, total)


def write_collection(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write tuples as a Parquet file with the declared schema of the collection ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_database(folder: Path, **collections: Iterable[Sequence]) -> str:
    for name, rows in collections.items():
        write_collection(folder / f"{name}.parquet", name, rows)
    return str(folder)


def run_sql(database: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the collections of a database."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(database, f"{name}.parquet").exists():
                connection.read_parquet(f"{database}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, using Arrow to keep timestamps independent of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    type_name="string",
) -> list:
    """Apply a column function to each value and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {type_name}")
    return [result for (result,) in collect_rows(df.select(function(df["value"])))]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_before_load(number: int) -> Iterator[None]:
    """Crash the enclosed job after the given load writes its files, just before it commits."""
    original_create_text = HadoopDirectory.create_text

    def crash_before_commit(folder: HadoopDirectory, name: str, text: str) -> None:
        if json.loads(text)["number"] == number:
            raise SimulatedCrash("stopped on purpose")
        original_create_text(folder, name, text)

    with patch.object(
        HadoopDirectory, "create_text", crash_before_commit
    ), pytest.raises(Exception, match="stopped on purpose"):
        yield


@contextmanager
def stopping_after_load(number: int) -> Iterator[None]:
    """Crash the enclosed job immediately after the given load commits."""
    original_create_text = HadoopDirectory.create_text

    def crash_after_commit(folder: HadoopDirectory, name: str, text: str) -> None:
        original_create_text(folder, name, text)
        if json.loads(text)["number"] == number:
            raise SimulatedCrash("stopped on purpose")

    with patch.object(
        HadoopDirectory, "create_text", crash_after_commit
    ), pytest.raises(Exception, match="stopped on purpose"):
        yield


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | pa.Table | Iterable[Sequence],
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-8."""
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(rows)
                if isinstance(rows, DataFrame | pa.Table)
                else map(tuple, rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written by all exchanges in its plan."""

    def sum_shuffle_records(node: Any) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def plans_of_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return left == right


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value if value is not None else 0)
        for value in row
        if not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats
