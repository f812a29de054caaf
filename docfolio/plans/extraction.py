"""Jobs that extract documents from collections by cursor range, filter, projection or limit, or in chunks."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from docfolio.jobs import job
from docfolio.operators.frames import step_numbers, union_all
from docfolio.operators.links import count_children
from docfolio.operators.normalize import LINK_COLUMNS
from docfolio.operators.ordering import with_global_row_number
from docfolio.operators.projection import Projection
from docfolio.operators.versions import KEY, current
from docfolio.session import run_concurrently
from docfolio.sources.database import (
    Source,
    open_database,
    read_collection,
    read_documents,
)
from docfolio.sources.schemas import CURSOR_FIELDS
from docfolio.sources.selection import Cursor, Selection
from docfolio.warehouse.incremental import (
    CHUNK_NO,
    CURSOR_BEFORE,
    RUN_NO,
    extract_chunks,
    load_collection,
)
from docfolio.warehouse.loading import Mode, load_documents
from docfolio.warehouse.store import Warehouse

POPULAR_DRAMAS_BEFORE_2017 = "lastupdated < TIMESTAMP '2017-01-01 00:00:00Z' AND rating.votes >= 100 AND array_contains(genres, 'Drama')"
INCLUDED_FIELDS = ("year", "title", "rating.score")
EXCLUDED_FIELDS = ("released", "runtime", "rating.votes", "_id")


@job
def filter_source(
    spark: SparkSession,
    source: Source,
    where: Column | str = POPULAR_DRAMAS_BEFORE_2017,
    since: Any = "2016-01-01",
) -> DataFrame:
    """Extract movies updated at or after ``since`` that match a filter on top-level, nested or array fields."""
    movies = Selection(Cursor("lastupdated", since), where).apply(
        read_documents(spark, source, "movies")
    )
    return movies.select(
        "_id", "title", "lastupdated", col("rating.votes").alias("rating__votes")
    )


@job
def project_include(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    fields: Projection = INCLUDED_FIELDS,
) -> DataFrame:
    """Load movies with only the primary key and the given fields, which may be nested."""
    movies = Selection(projection=fields).apply(read_documents(spark, source, "movies"))
    with Warehouse(spark, target).load() as load:
        load_documents(load, "movies", movies, Mode.REPLACE)
    return load.table("movies").drop(*LINK_COLUMNS)


@job
def project_exclude(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    fields: Iterable[str] = EXCLUDED_FIELDS,
) -> DataFrame:
    """Load movies incrementally without the given fields, which may be nested. The primary key is always kept."""
    selection = Selection(
        Cursor("lastupdated"), projection=dict.fromkeys(fields, False)
    )
    with Warehouse(spark, target).load() as load:
        load_collection(
            load,
            "movies",
            read_documents(spark, source, "movies"),
            Mode.MERGE,
            selection,
        )
    movies = load.table("movies")
    if "movies__genres" in load.tables:
        movies = count_children(movies, genre_rows=load.table("movies__genres"))
    return movies.drop(CURSOR_BEFORE, *LINK_COLUMNS)


@job
def extract_ordered_backward(
    spark: SparkSession,
    source: Source,
    start: Any = "2005-06-01",
    end: Any = "2005-01-01",
    backward: bool = True,
    row_order: str = "asc",
) -> DataFrame:
    """Extract comments in a date range and assign global row numbers, newest first by default."""
    cursor = Cursor("date", start, end, backward)
    comments = Selection(cursor).apply(read_documents(spark, source, "movie_comments"))
    return with_global_row_number(
        comments.select("_id", "movie_id", "date"), cursor.order(row_order)
    )


@job
def limit_per_collection(
    spark: SparkSession,
    source: Source,
    limit: int | None = -25,
    since: Any = "2005-01-01",
    cursor_fields: Mapping[str, str | None] = CURSOR_FIELDS,
) -> DataFrame:
    """Extract the first documents of each collection in cursor order, for a trial load.

    A limit of 0 or None means no limit. A collection without a cursor field falls back to key order, with a warning.
    """
    database = open_database(spark, source)

    def extract_with_limit(name: str, field: str | None) -> DataFrame:
        cursor, cursor_value = (
            (Cursor(field, since), col(field)) if field else (None, lit(None))
        )
        documents = Selection(cursor, limit=limit).apply(database.collection(name))
        keys = documents.select(
            lit(name).alias("collection"), "_id", cursor_value.alias("cursor_value")
        )
        return with_global_row_number(keys, Cursor("cursor_value").order())

    extracts = run_concurrently(
        spark, *(partial(extract_with_limit, *item) for item in cursor_fields.items())
    )
    return union_all(extracts).withColumn("row_no", col("row_no").cast("int"))


@job
def backfill_comments_window(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: Any = "2005-01-01",
    end: Any = "2005-06-01",
) -> DataFrame:
    """Backfill comments in ``[start, end)`` into a new table without modifying other tables or saved cursors."""
    comments = Selection(Cursor("date", start, end)).apply(
        read_collection(spark, source, "movie_comments")
    )
    with Warehouse(spark, target).load() as load:
        table_name = f"movie_comments_backfill_{load.id}"
        load_documents(load, table_name, comments.drop("batch_no"), Mode.REPLACE)
    return load.table(table_name).drop(*LINK_COLUMNS)


@job
def extract_comments_chunked(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    chunk_size: int = 10_000,
    format: str = "json",
) -> DataFrame:
    """Extract all comments in parallel to ``json`` lines or ``parquet`` files of at most ``chunk_size`` records."""
    if chunk_size < 1:
        raise ValueError("A chunk holds at least one document.")
    comments = current(read_documents(spark, source, "movie_comments")).drop("batch_no")
    with Warehouse(spark, target).load() as load:
        return load.replace(
            "movie_comments_extract", comments, format, maxRecordsPerFile=chunk_size
        )


@job
def extract_trades_by_cursor(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    chunk_size: int = 10_000,
    format: str = "parquet",
) -> DataFrame:
    """Export trade documents that have an account in key-ordered chunks, omitting totals, and summarize each document.

    The first run reads the initial extract. Each later run reads one update batch and exports only the keys above
    the high-water mark of previous runs.
    """
    warehouse = Warehouse(spark, target)
    table_name = "trade_buckets_extract"
    selection = Selection(
        Cursor(KEY), "account_id IS NOT NULL", projection={"transactions.total": False}
    )
    updates = read_documents(spark, source, "trade_updates")
    batches = [read_documents(spark, source, "trade_buckets")]
    batches += [
        updates.filter(col("batch_no") == batch_no)
        for batch_no in step_numbers(updates, "batch_no")
    ]
    for run_no in warehouse.unfinished(table_name, range(len(batches))):
        with warehouse.load() as load:
            extract_chunks(
                load, table_name, batches[run_no], selection, chunk_size, format
            )
    return warehouse.table(table_name).selectExpr(
        KEY,
        "account_id",
        f"{RUN_NO} AS run_no",
        f"{CHUNK_NO} AS chunk_no",
        "bigint(array_size(transactions)) AS trades",
        "reduce(transactions.amount, bigint(NULL), (sum, n) -> coalesce(sum + n, sum, n)) AS total_volume",
        "array_max(transactions.date) AS last_trade",
    )
