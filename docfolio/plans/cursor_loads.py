"""Cursor-based incremental loads of comments, movies and listings. Each job resumes from its target's saved state."""

from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from docfolio.jobs import job
from docfolio.operators.frames import step_numbers, union_all
from docfolio.operators.links import count_children
from docfolio.operators.versions import KEY, current
from docfolio.plans.general import list_values, load_collections
from docfolio.session import cached, run_concurrently
from docfolio.sources.database import Batch, Source, open_database, read_documents
from docfolio.sources.selection import Cursor, Selection
from docfolio.warehouse.incremental import CURSOR_BEFORE, load_batches, load_collection
from docfolio.warehouse.loading import Mode, load_documents
from docfolio.warehouse.reconciliation import reconcile
from docfolio.warehouse.store import Warehouse

CATALOGUE_SELECTIONS = {
    "movies": {
        "cursor": "lastupdated",
        "start": "2016-01-01",
        "where": "year >= 1980",
        "exclude": ["released", "runtime"],
    },
    "listings": {"cursor": "last_scraped"},
}


@job
def load_comments_incremental(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally merge comments using a saved date cursor, and return the stored table.

    Late-arriving comments dated before the cursor are missed; ``recover_late_comments`` backfills them.
    """
    comments_df = read_documents(spark, source, "movie_comments")
    warehouse = Warehouse(spark, target)
    load_batches(
        warehouse, "movie_comments", comments_df, Mode.MERGE, Selection(Cursor("date"))
    )
    return warehouse.table("movie_comments").select(*comments_df.columns)


@job
def recover_late_comments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load comments incrementally, then backfill and return the missing or stale ones that have a date.

    The backfill does not change the saved cursor.
    """
    warehouse = Warehouse(spark, target)
    loaded_df = load_comments_incremental(spark, source, warehouse.folder.path)
    stored_df = loaded_df.selectExpr(KEY, "batch_no AS stored_batch_no")
    latest_df = current(
        read_documents(spark, source, "movie_comments"), col("date").isNotNull()
    )
    backfill_df = latest_df.join(stored_df, KEY, "left").filter(
        "stored_batch_no IS NULL OR stored_batch_no < batch_no"
    )
    reason = (
        when(col("stored_batch_no").isNull(), "missing")
        .otherwise("stale")
        .alias("reason")
    )
    with warehouse.load() as load, cached(backfill_df):
        repairs_df, _ = run_concurrently(
            spark,
            lambda: load.replace(
                "comment_repairs",
                backfill_df.select(KEY, "batch_no", "date", "stored_batch_no", reason),
            ),
            lambda: load_documents(
                load,
                "movie_comments",
                backfill_df.select(*latest_df.columns),
                Mode.MERGE,
            ),
        )
    return repairs_df


@job
def incremental_backward(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: Any = "2005-06-01",
) -> DataFrame:
    """Append progressively older comments using a backward cursor, and return them with their run's initial cursor."""
    comments_df = read_documents(spark, source, "movie_comments")
    warehouse = Warehouse(spark, target)
    load_batches(
        warehouse,
        "older_comments",
        comments_df,
        Mode.APPEND,
        Selection(Cursor("date", start, backward=True)),
    )
    stored_df = warehouse.table("older_comments")
    return stored_df.select(
        KEY, "batch_no", "movie_id", "date", col(CURSOR_BEFORE).alias("cursor_before")
    )


@job
def load_movies_since_2016(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    since: Any = "2016-01-01",
) -> DataFrame:
    """Incrementally merge the movies updated since a start date into parent and child tables."""
    movies_df = read_documents(spark, source, "movies")
    warehouse = Warehouse(spark, target)
    load_batches(
        warehouse,
        "movies",
        movies_df,
        Mode.MERGE,
        Selection(Cursor("lastupdated", since)),
    )
    snapshot = warehouse.snapshot()
    return count_children(
        snapshot.table("movies"), genre_rows=snapshot.table("movies__genres")
    ).select(
        KEY,
        "batch_no",
        "title",
        "year",
        "lastupdated",
        "rating__score",
        "rating__votes",
        "genre_rows",
    )


@job
def reconcile_movies(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load all movies incrementally, and return those whose stored rows do not match the current source."""
    movies_df = read_documents(spark, source, "movies")
    warehouse = Warehouse(spark, target)
    load_batches(
        warehouse, "movies", movies_df, Mode.MERGE, Selection(Cursor("lastupdated"))
    )
    return reconcile(warehouse.snapshot(), "movies", current(movies_df))


@job
def load_listings_append(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append newly scraped listings and their nested arrays to history tables, with separate child rows per version."""
    listings_df = read_documents(spark, source, "listings")
    warehouse = Warehouse(spark, target)
    load_batches(
        warehouse,
        "listings",
        listings_df,
        Mode.APPEND,
        Selection(Cursor("last_scraped")),
    )
    snapshot = warehouse.snapshot()
    versions_df = count_children(
        snapshot.table("listings"),
        amenity_rows=snapshot.table("listings__amenities"),
        review_rows=snapshot.table("listings__reviews"),
        tag_rows=snapshot.table("listings__reviews__tags"),
    )
    return versions_df.select(
        KEY,
        "batch_no",
        "last_scraped",
        "price",
        "amenity_rows",
        "review_rows",
        "tag_rows",
    )


@job
def load_movies_and_listings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge recent movies and all listings into the warehouse batch by batch, and return every stored value.

    Each collection has its own cursor and selection. A replayed batch is behind the cursors, so the load is idempotent.
    """
    database = open_database(spark, source)
    target = Warehouse(spark, target).folder.path
    collections = ["movies", "listings"]
    batch_numbers_df = union_all(
        database.collection(name, "batch_no int") for name in collections
    )
    for batch_no in step_numbers(batch_numbers_df, "batch_no") or [1]:
        load_collections(
            spark,
            Batch(database, batch_no),
            target,
            collections,
            overrides=CATALOGUE_SELECTIONS,
        )
    return list_values(spark, target, collections).drop("bool_value")


@job
def load_in_limited_runs(
    spark: SparkSession, source: Source, target: str | None = None, runs: int = 5
) -> DataFrame:
    """Backfill the listings in runs of equal size, and return each listing with the run that loaded it.

    Each run resumes from only the saved cursor and its boundary keys, even if the previous run ended partway through
    documents with the same cursor value.
    """
    warehouse = Warehouse(spark, target)
    scraped_df = current(
        read_documents(spark, source, "listings"), col("last_scraped").isNotNull()
    )
    with cached(scraped_df.drop("batch_no")) as listings_df:
        limit = max(ceil(listings_df.count() / runs), 1)
        selection, loaded_count = Selection(Cursor("last_scraped"), limit=limit), limit
        while loaded_count == limit:
            run_no = warehouse.snapshot().progress.get("limited_runs", 0) + 1
            with warehouse.load() as load:
                run_df = listings_df.withColumn("run_no", lit(run_no))
                loaded_count = load_collection(
                    load, "listings", run_df, Mode.APPEND, selection
                )
                if loaded_count:
                    load.progress["limited_runs"] = run_no
    return warehouse.table("listings").select(KEY, "last_scraped", "run_no")
