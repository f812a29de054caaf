"""String cleaning and column naming helpers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

# The lookbehind ensures each whitespace run is tried only once, which keeps matching linear in the string length.
SURROUNDING_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
WORD_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])"


def strip(text: Column) -> Column:
    """Remove surrounding Unicode whitespace. Spark's ``trim`` leaves tabs, line breaks and non-breaking spaces."""
    return regexp_replace(text, SURROUNDING_SPACE, "")


def snake_case(text: Column) -> Column:
    """Convert camelCase to snake_case, e.g. ``geoPoint`` to ``geo_point``."""
    return lower(regexp_replace(text, WORD_BOUNDARY, "_"))


def column_name(key: str) -> str:
    """Convert a document key to a snake_case column name. Punctuation and spaces become underscores."""
    return re.sub(r"\W", "_", re.sub(WORD_BOUNDARY, "_", key).lower()) or "_"


def quote_identifier(name: str) -> str:
    """Quote a name with backticks so that Spark does not treat dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Render a string as a SQL literal. Unless all its characters are known to be safe, hex-encode it to avoid escaping."""
    if re.fullmatch(r'[\w $"\[\]]*', text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS string)"
