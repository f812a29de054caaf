"""Schema evolution for typed rows written to an existing table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from docfolio.functions.text import column_name, quote_identifier

# The stored types to which each incoming type can be widened losslessly.
WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}

# Type names used in variant column names, where they differ from the Spark type name.
VARIANT_TYPE_NAMES = {"string": "text", "boolean": "bool"}


def variant_column_name(column: str, type_name: str) -> str:
    """Return the name of the variant column for values whose type conflicts with the stored column's."""
    return f"{column}__v_{type_name}"


def evolve_schema(
    df: DataFrame, stored_schema: StructType
) -> tuple[DataFrame, StructType]:
    """Align ``df`` with the stored schema and return it together with the evolved table schema.

    New columns are added and read as null in existing rows. Narrower numeric types are widened. A column with a
    conflicting type is renamed to a variant column, so existing files stay valid.
    """
    for field in df.schema:
        incoming_type = field.dataType.simpleString()
        expected_type = (
            stored_schema[field.name].dataType.simpleString()
            if field.name in stored_schema.names
            else incoming_type
        )
        if expected_type in WIDER_TYPES.get(incoming_type, ()):
            df = df.withColumn(
                field.name, col(quote_identifier(field.name)).cast(expected_type)
            )
        elif expected_type != incoming_type:
            type_name = VARIANT_TYPE_NAMES.get(
                incoming_type, column_name(incoming_type)
            )
            df = df.withColumnRenamed(
                field.name, variant_column_name(field.name, type_name)
            )
    new_fields = [field for field in df.schema if field.name not in stored_schema.names]
    return df, StructType([*stored_schema, *new_fields]).toNullable()
