"""Normalization of nested documents into flat parent and child tables.

Struct fields become columns named by their path, as in ``address__geo__lat``. Each array becomes a child table
named ``<parent>__<path>`` with one row per element; non-struct elements are stored in the ``value`` column.
No shuffle is needed, and each table reads only its own fields.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, raise_error
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from docfolio.functions.text import column_name, quote_identifier
from docfolio.operators.versions import KEY, version_columns

SEPARATOR = "__"
ELEMENT_COLUMN = "value"
VERSION_MARK = "@"
ROW_ID = "_row_id"
PARENT_ID = "_parent_id"
ROOT_ID = "_root_id"
LIST_IDX = "_list_idx"
LOAD_ID = "_load_id"
LINK_COLUMNS = (ROW_ID, PARENT_ID, ROOT_ID, LIST_IDX, LOAD_ID)

# Optional suffix that distinguishes an array from a scalar field of the same name. Stripped from the table name.
LIST_MARK = "[]"


class Field(NamedTuple):
    """A scalar or array field of a document, with its SQL path."""

    flat_name: str
    path: str
    data_type: DataType


def with_root_ids(df: DataFrame, load_id: str, versioned: bool = False) -> DataFrame:
    """Add ``_load_id`` and ``_row_id`` columns to the documents without flattening them.

    The row id is a 128-bit hash of the key. If ``versioned``, the load id and version are appended, separated by
    ``@``. A null key fails the job, because child rows could not be attributed to the right document.
    """
    version_parts = [lit(load_id), *version_columns(df)] if versioned else []
    key_hash = coalesce(
        md5(col(KEY).cast("string")), raise_error(f"A document has no {KEY}.")
    )
    row_id = concat_ws(VERSION_MARK, key_hash, *version_parts)
    return df.withColumns({ROW_ID: row_id, LOAD_ID: lit(load_id)})


def normalize(
    df: DataFrame, root_table: str, load_id: str, versioned: bool = False
) -> dict[str, DataFrame]:
    """Split the documents into ``root_table`` and all its child tables, based on their schema.

    A child's ``_row_id`` is its parent's id followed by its array index, so ids are deterministic across runs and
    task retries. Raises ``ValueError`` if two fields flatten to the same name.
    """
    fields = _flatten(df.schema)
    _require_unique_names(
        root_table, [*LINK_COLUMNS, *{field.flat_name for field in fields}]
    )
    tables = list(
        _build_tables(
            root_table, with_root_ids(df, load_id, versioned), fields, (ROW_ID, LOAD_ID)
        )
    )
    _require_unique_names(root_table, (table for table, _ in tables))
    return dict(tables)


def _flatten(
    struct: StructType, name_prefix: str = "", path_prefix: str = ""
) -> list[Field]:
    """Flatten a struct recursively, listing its direct fields before those of nested structs."""
    direct_fields, nested_fields = [], []
    for field in struct:
        base_name = (
            field.name.removesuffix(LIST_MARK)
            if isinstance(field.dataType, ArrayType)
            else field.name
        )
        flat_name = name_prefix + column_name(base_name)
        path = path_prefix + quote_identifier(field.name)
        if isinstance(field.dataType, StructType):
            nested_fields += _flatten(field.dataType, flat_name + SEPARATOR, path + ".")
        else:
            direct_fields.append(Field(flat_name, path, field.dataType))
    return direct_fields + nested_fields


def _build_tables(
    table: str, df: DataFrame, fields: list[Field], link_cols: Sequence[str]
) -> Iterator[tuple[str, DataFrame]]:
    repeated_fields = [
        field for field in fields if isinstance(field.data_type, ArrayType | MapType)
    ]
    scalar_fields = [field for field in fields if field not in repeated_fields]
    _require_unique_names(
        table, [*link_cols, *(field.flat_name for field in scalar_fields)]
    )
    yield table, df.selectExpr(
        *(
            f"{path} AS {quote_identifier(flat_name)}"
            for flat_name, path, _ in scalar_fields
        ),
        *link_cols,
    )

    for flat_name, path, data_type in repeated_fields:
        array_expr = f"map_entries({path})" if isinstance(data_type, MapType) else path
        child_df = df.selectExpr(
            f"{ROW_ID} AS {PARENT_ID}",
            f"{ROOT_ID if ROOT_ID in link_cols else ROW_ID} AS {ROOT_ID}",
            LOAD_ID,
            f"posexplode({array_expr}) AS ({LIST_IDX}, element)",
        ).selectExpr("*", f"concat_ws('.', {PARENT_ID}, {LIST_IDX}) AS {ROW_ID}")
        element_type = child_df.schema["element"].dataType
        is_struct = isinstance(element_type, StructType)
        child_fields = (
            _flatten(element_type, "", "element.")
            if is_struct
            else [Field(ELEMENT_COLUMN, "element", element_type)]
        )
        yield from _build_tables(
            table + SEPARATOR + flat_name, child_df, child_fields, LINK_COLUMNS
        )


def _require_unique_names(table: str, names: Iterable[str]) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several fields of {table} flatten to the same name: {', '.join(duplicates)}"
        )
