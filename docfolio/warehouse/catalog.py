"""Register reports under stable names as external catalog tables, repointed whenever a report is replaced."""

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from docfolio.files import HadoopDirectory
from docfolio.functions.text import quote_identifier
from docfolio.warehouse.formats import READ_OPTIONS


def default_namespace(warehouse_dir: HadoopDirectory) -> str:
    """Derive a namespace from a hash of the warehouse path, so that no two warehouses share one."""
    return f"docfolio_{hashlib.sha256(warehouse_dir.qualified().encode()).hexdigest()[:12]}"


def register_external_table(
    spark: SparkSession,
    namespace: str,
    name: str,
    warehouse_dir: HadoopDirectory,
    location: str,
    schema: StructType,
) -> None:
    """Point ``namespace.name`` at the CSV files in a warehouse subdirectory, atomically if the schema is unchanged."""
    qualified_name = f"{quote_identifier(namespace)}.{quote_identifier(name)}"
    path = warehouse_dir.qualified(location)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {_quote_sql_string(warehouse_dir.qualified('_catalog'))}"
    )
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is a managed table or a view, so a report cannot take its name."
            )
        if spark.table(qualified_name).schema.simpleString() == schema.simpleString():
            spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_sql_string(path)}"
            )
            return
        # Dropping an external table does not delete its data files.
        spark.sql(f"DROP TABLE {qualified_name}")
    spark.catalog.createTable(
        qualified_name, path, "csv", schema, **READ_OPTIONS["csv"]
    )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
