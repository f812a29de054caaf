"""Load nested document collections into relational tables with Spark, and analyse the accounts and trades in them."""

from docfolio.sources.database import Connector, Database, Namespace
from docfolio.sources.selection import Cursor, Selection
from docfolio.warehouse.loaded import Loaded
from docfolio.warehouse.loading import Mode
from docfolio.warehouse.store import Warehouse

__all__ = [
    "Connector",
    "Cursor",
    "Database",
    "Loaded",
    "Mode",
    "Namespace",
    "Selection",
    "Warehouse",
]
