"""Adapter for using a warehouse as a job's data source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from docfolio.operators.links import rebuild_documents
from docfolio.sources.schemas import SCHEMAS
from docfolio.warehouse.store import Warehouse


@dataclass(frozen=True)
class Loaded:
    """A source that rebuilds nested documents from the latest warehouse snapshot using each collection's schema."""

    warehouse: Warehouse

    def names(self) -> list[str]:
        return sorted(SCHEMAS.keys() & self.warehouse.snapshot().tables.keys())

    def collection(self, name: str, schema: str | None = None) -> DataFrame:
        return rebuild_documents(
            self.warehouse.snapshot().table,
            name,
            StructType.fromDDL(schema or SCHEMAS[name]),
        )

    def fingerprint(self, name: str) -> tuple[str, ...]:
        """Return the root table's directories as a fingerprint, since every load of the collection adds one."""
        root_table = self.warehouse.snapshot().tables[name]
        return (*root_table.folders, *root_table.changes)
