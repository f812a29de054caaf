"""Literals and deterministic random numbers."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import DataType


def constant(value: Any, data_type: DataType | str) -> Column:
    """Build a single literal from a list or dict. ``lit`` would create one expression per element."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns.

    Unlike ``rand``, it is unaffected by partitioning, row order and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / float(2**53)
