"""Joins between the parent and child tables produced by ``normalize``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from docfolio.functions.text import column_name
from docfolio.operators.normalize import (
    ELEMENT_COLUMN,
    LINK_COLUMNS,
    LIST_IDX,
    PARENT_ID,
    ROOT_ID,
    ROW_ID,
    SEPARATOR,
)


def join_children(parent_df: DataFrame, child_df: DataFrame) -> DataFrame:
    """Join each child row to its parent, keeping its array index as ``list_idx`` and dropping the link columns."""
    join_key = _parent_join_key(parent_df)
    keyed_parent_df = parent_df.select(
        col(ROW_ID).alias(join_key), *parent_df.drop(*LINK_COLUMNS).columns
    )
    return keyed_parent_df.join(
        child_df.withColumnRenamed(LIST_IDX, "list_idx"), join_key
    ).drop(*LINK_COLUMNS)


def count_children(parent_df: DataFrame, **child_dfs: DataFrame) -> DataFrame:
    """Add one column per child table with the number of child rows for each parent."""
    join_key = _parent_join_key(parent_df)
    for count_col, child_df in child_dfs.items():
        counts_df = child_df.groupBy(join_key).count().toDF(ROW_ID, count_col)
        parent_df = parent_df.join(counts_df, ROW_ID, "left")
    return parent_df.fillna(0, subset=list(child_dfs))


def rebuild_documents(
    read_table: Callable[[str], DataFrame], collection: str, schema: StructType
) -> DataFrame:
    """Rebuild the nested documents of ``collection`` from its normalized tables, with the fields in ``schema``.

    Normalization is lossy: a null array is restored as an empty array, and a null struct as a struct of nulls. Arrays
    are collected per parent, so none is larger than it was in the source document.
    """

    def denormalize(
        table: str, df: DataFrame, data_type: DataType, *path: str
    ) -> tuple[DataFrame, Column]:
        if isinstance(data_type, StructType):
            fields = []
            for field in data_type:
                df, value = denormalize(
                    table, df, field.dataType, *path, column_name(field.name)
                )
                fields.append(value.alias(field.name))
            return df, struct(*fields)
        column = SEPARATOR.join(path) or ELEMENT_COLUMN
        if not isinstance(data_type, ArrayType):
            return df, col(column).cast(data_type)
        child_table = table + SEPARATOR + column
        child_df, element = denormalize(
            child_table, read_table(child_table), data_type.elementType
        )
        sorted_elements = sort_array(
            collect_list(struct(LIST_IDX, element.alias("element")))
        )
        arrays_df = (
            child_df.groupBy(_parent_join_key(df))
            .agg(sorted_elements["element"])
            .toDF(ROW_ID, column)
        )
        return df.join(arrays_df, ROW_ID, "left"), coalesce(column, array())

    root_df, document = denormalize(collection, read_table(collection), schema)
    return root_df.select(document.alias("document")).select("document.*")


def _parent_join_key(parent_df: DataFrame) -> str:
    """Return the child's foreign key column: ``_root_id`` for a root parent, otherwise ``_parent_id``.

    ``_root_id`` references the root from any depth. It is also the merge key, so the join and merge share one shuffle.
    """
    return PARENT_ID if ROOT_ID in parent_df.columns else ROOT_ID
