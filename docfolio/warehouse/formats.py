"""Reader and writer options for lossless round trips."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from docfolio.functions.dates import UTC_TEXT_OPTIONS
from docfolio.session import PARQUET_OPTIONS

_CSV_OPTIONS = {
    **UTC_TEXT_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may span lines, so CSV files are not splittable. Cap the records per file to preserve read parallelism.
WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "maxRecordsPerFile": "1000000"},
    "json": UTC_TEXT_OPTIONS,
    "parquet": PARQUET_OPTIONS,
}

# CSV stores null as an empty field and an empty string as "". The reader distinguishes them only if nullValue is set
# to something else, so use a sentinel containing Unicode noncharacters that is never written to a file.
READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\ufdd0null\ufdef"},
    "json": UTC_TEXT_OPTIONS,
}


def writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer that fails if the output path already exists."""
    return (
        df.write.format(file_format)
        .mode("errorifexists")
        .options(**WRITE_OPTIONS.get(file_format, {}))
    )


def create_reader(
    spark: SparkSession, file_format: str, schema: StructType | str | None = None
) -> DataFrameReader:
    """Create a reader for ``writer`` output. If omitted, the schema is inferred at the cost of an extra scan."""
    reader = spark.read.format(file_format).options(**READ_OPTIONS.get(file_format, {}))
    return (
        reader.option("inferSchema", "true")
        if schema is None
        else reader.schema(schema)
    )
