"""Jobs that load typed collections into parent and child tables by full refresh or incremental merge."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    struct,
)

from docfolio.jobs import job
from docfolio.operators.frames import step_numbers, union_all
from docfolio.operators.joins import bloom_prefilter
from docfolio.operators.links import count_children
from docfolio.operators.normalize import LIST_IDX, PARENT_ID, ROOT_ID, ROW_ID, normalize
from docfolio.operators.versions import KEY, current, deduplicate_by_key
from docfolio.plans.general import compact_warehouse
from docfolio.session import cached, run_concurrently
from docfolio.sources.database import (
    CollectionSource,
    Source,
    discover_collections,
    open_database,
    read_documents,
)
from docfolio.sources.schemas import TRADE_FIELDS, UPDATE_COLLECTIONS
from docfolio.warehouse.loading import Mode, load_current, load_documents
from docfolio.warehouse.profiles import table_sizes
from docfolio.warehouse.store import Load, Snapshot, Warehouse

# The array field of each collection that receives incremental updates.
LIST_FIELDS = {"accounts": "products", "trade_buckets": "transactions"}

ACCOUNT_PRODUCTS_QUERY = """
    SELECT account._id, product._list_idx AS list_idx, account.account_id, account.credit_limit, product.value
    FROM accounts AS account
    JOIN accounts__products AS product ON product._parent_id = account._row_id
"""

TRANSACTION_ITEMS_QUERY = """
    SELECT bucket._id, trade._list_idx AS list_idx, bucket.account_id,
           trade.date, trade.amount, trade.transaction_code, trade.symbol, trade.price, trade.total
    FROM trade_buckets AS bucket
    JOIN trade_buckets__transactions AS trade ON trade._parent_id = bucket._row_id
"""


def replace_collections(
    load: Load, database: CollectionSource, names: Iterable[str]
) -> None:
    """Overwrite each named collection in the warehouse with its current source documents."""
    tasks = (
        partial(load_current, load, name, database.collection(name), Mode.REPLACE)
        for name in names
    )
    run_concurrently(load.spark, *tasks)


def load_missing_collections(
    warehouse: Warehouse, database: CollectionSource, names: Iterable[str]
) -> None:
    """Run the initial load for any of the named collections not yet in the warehouse."""
    missing = sorted(set(names) - warehouse.snapshot().tables.keys())
    if missing:
        with warehouse.load() as load:
            replace_collections(load, database, missing)


def merge_updates(
    warehouse: Warehouse,
    database: CollectionSource,
    names: Sequence[str],
    last_batch: int | None = None,
) -> None:
    """Merge pending update batches up to and including ``last_batch``, using one load per batch."""
    updates = {name: database.collection(UPDATE_COLLECTIONS[name]) for name in names}
    progress = warehouse.snapshot().progress

    def merge_batch(load: Load, name: str, batch_no: int) -> None:
        load_current(
            load, name, updates[name].filter(col("batch_no") == batch_no), Mode.MERGE
        )
        load.progress[name] = batch_no

    batch_lookups = (
        partial(step_numbers, updates[name], "batch_no", progress.get(name))
        for name in names
    )
    pending = dict(zip(names, run_concurrently(warehouse.spark, *batch_lookups)))
    for batch_no in sorted(set().union(*pending.values())):
        if last_batch is None or batch_no <= last_batch:
            with warehouse.load() as load:
                tasks = (
                    partial(merge_batch, load, name, batch_no)
                    for name in pending
                    if batch_no in pending[name]
                )
                run_concurrently(load.spark, *tasks)


@job
def ingest_accounts_and_trades(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    collections: Sequence[str] = tuple(UPDATE_COLLECTIONS),
) -> DataFrame:
    """Load account and trade documents into parent and child tables, then merge their updates batch by batch.

    Resumes from the first batch not yet merged into the target. Returns each stored document with its child row count.
    """
    if not set(collections) <= UPDATE_COLLECTIONS.keys():
        raise ValueError(
            f"Only {' and '.join(UPDATE_COLLECTIONS)} have later extracts; load_collections loads any other."
        )
    database = open_database(spark, source)
    warehouse = Warehouse(spark, target)
    load_missing_collections(warehouse, database, collections)
    merge_updates(warehouse, database, collections)
    snapshot = warehouse.snapshot()
    return union_all(
        _summarize_stored_documents(snapshot, name) for name in collections
    )


def _summarize_stored_documents(snapshot: Snapshot, name: str) -> DataFrame:
    documents = count_children(
        snapshot.table(name), child_rows=snapshot.table(f"{name}__{LIST_FIELDS[name]}")
    )
    batch_no_expr = (
        "batch_no" if "batch_no" in documents.columns else "int(NULL) AS batch_no"
    )
    return documents.selectExpr(
        f"'{name}' AS collection", KEY, "account_id", batch_no_expr, "child_rows"
    )


@job
def ingest_and_compact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Ingest accounts and trades with all their updates, compact both, and return the rows of the compacted tables."""
    warehouse = Warehouse(spark, target)
    ingest_accounts_and_trades(spark, source, warehouse.folder.path)
    compact_warehouse(spark, warehouse.folder.path, list(UPDATE_COLLECTIONS))
    snapshot, tables = warehouse.snapshot(), []
    for name, list_field in LIST_FIELDS.items():
        roots = snapshot.table(name)
        child_name = f"{name}__{list_field}"
        children = snapshot.table(child_name).join(
            roots.select(col(ROW_ID).alias(PARENT_ID), KEY), PARENT_ID, "left"
        )
        tables.append(roots.withColumns({"table_name": lit(name), "list_idx": lit(-1)}))
        tables.append(
            children.withColumns(
                {"table_name": lit(child_name), "list_idx": col(LIST_IDX)}
            )
        )
    return union_all(tables).select(
        "table_name",
        KEY,
        "list_idx",
        "account_id",
        "credit_limit",
        "value",
        *TRADE_FIELDS,
    )


@job
def load_change_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the counts of inserted, changed and unchanged documents and replaced child rows for each merge."""
    database = open_database(spark, source)
    return union_all(
        compute_merge_outcomes(
            database.collection(name),
            database.collection(updates_name),
            LIST_FIELDS[name],
        ).select(lit(name).alias("collection"), "*")
        for name, updates_name in UPDATE_COLLECTIONS.items()
    )


def compute_merge_outcomes(
    documents: DataFrame, updates: DataFrame, list_field: str
) -> DataFrame:
    """Compare each document's latest version in a batch with its previous version, for all batches at once.

    A Bloom filter drops nearly all documents without updates before the shuffle, and the window processes one row
    per document and batch.
    """
    content = struct(*documents.drop(KEY).columns).alias("content")
    latest_updates = updates.groupBy(KEY, "batch_no").agg(
        count("*").alias("deliveries"), max_by(content, "change_id").alias("content")
    )
    originals = bloom_prefilter(documents, updates, [KEY]).select(KEY, content)
    prev_content = lag("content").over(
        Window.partitionBy(KEY).orderBy(asc_nulls_first("batch_no"))
    )
    changes = (
        union_all([latest_updates, originals])
        .withColumn("earlier", prev_content)
        .filter("batch_no IS NOT NULL")
    )
    return changes.groupBy("batch_no").agg(
        F.sum("deliveries").alias("rows_received"),
        expr("count_if(earlier IS NULL) AS inserted"),
        expr("count_if(earlier <> content) AS changed"),
        expr("count_if(earlier = content) AS unchanged"),
        expr(
            f"sum(coalesce(array_size(earlier.{list_field}), 0)) AS child_rows_before"
        ),
        expr(f"sum(coalesce(array_size(content.{list_field}), 0)) AS child_rows_after"),
    )


@job
def load_database_replace(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    collections: Sequence[str] | None = None,
) -> DataFrame:
    """Fully refresh the warehouse in a single load from the given collections, or from all of them by default.

    Entries without ``_id`` are skipped and recorded in the load state as ``skipped_entries``. All data and state from
    previous loads is cleared, including saved cursors. Returns the row and document counts per table.
    """
    database = open_database(spark, source)
    names, skipped = (
        (collections, []) if collections else discover_collections(database)
    )
    if not names:
        raise ValueError(
            "The source has no collections, so a refresh would only empty the warehouse."
        )
    with Warehouse(spark, target).load() as load:
        load.clear()
        load.state["skipped_entries"] = skipped
        replace_collections(load, database, names)
    return table_sizes(load)


@job
def join_account_products(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load accounts and join the parent and child tables in SQL, returning each product with its account."""
    return _load_and_query(spark, source, target, "accounts", ACCOUNT_PRODUCTS_QUERY)


@job
def join_transaction_items(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load trade documents and join the parent and child tables in SQL, returning each trade with its account."""
    return _load_and_query(
        spark, source, target, "trade_buckets", TRANSACTION_ITEMS_QUERY
    )


def _load_and_query(
    spark: SparkSession, source: Source, target: str | None, name: str, query: str
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    with warehouse.load() as load:
        replace_collections(load, open_database(spark, source), [name])
    return warehouse.sql(query)


@job
def normalize_root(
    spark: SparkSession, source: Source, load_id: str = "preview"
) -> DataFrame:
    """Flatten the listings into the root table that a load would write, with a row id and a load id."""
    listings = current(read_documents(spark, source, "listings")).drop("batch_no")
    return normalize(listings, "listings", load_id)["listings"]


@job
def unnest_nested_arrays(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load listings and join each review tag to its parent review and root listing."""
    with Warehouse(spark, target).load() as load:
        replace_collections(load, open_database(spark, source), ["listings"])
    listings = load.table("listings").select(ROW_ID, KEY).toDF(ROOT_ID, KEY)
    reviews = (
        load.table("listings__reviews")
        .select(ROW_ID, LIST_IDX)
        .toDF(PARENT_ID, "review_idx")
    )
    tags = (
        load.table("listings__reviews__tags")
        .join(reviews, PARENT_ID)
        .join(listings, ROOT_ID)
    )
    return tags.select(
        KEY,
        "review_idx",
        col(LIST_IDX).alias("tag_idx"),
        "value",
        ROW_ID,
        PARENT_ID,
        ROOT_ID,
    )


@job
def compact_listing_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate the listing history, keeping each listing's most recently scraped version and its child rows.

    The full history is preserved in ``listing_history``; the result is written to ``current_listings``.
    """
    warehouse = Warehouse(spark, target)
    versions = read_documents(spark, source, "listings").dropDuplicates(
        [KEY, "batch_no"]
    )
    with warehouse.load() as load, cached(versions):
        load.drop(*load.family("listing_history"))
        load_documents(load, "listing_history", versions, Mode.APPEND)
    with warehouse.load() as load:
        write_latest_versions(
            load, "listing_history", "current_listings", ["last_scraped", "batch_no"]
        )
    listings = count_children(
        load.table("current_listings"),
        review_rows=load.table("current_listings__reviews"),
    )
    return listings.select(
        KEY, "batch_no", "last_scraped", "price", "versions", "review_rows"
    )


def write_latest_versions(
    load: Load, history: str, name: str, order_by: Sequence[str]
) -> None:
    """Write each document's latest version in ``history`` to the collection ``name``, with a ``versions`` count."""
    versions = load.table(history)
    version_counts = versions.groupBy(KEY).agg(count("*").alias("versions"))
    load.drop(*load.family(name))
    load.append(
        name,
        deduplicate_by_key(versions, [KEY], order_by).join(version_counts, KEY),
        root=name,
    )
    root_ids = load.table(name).select(col(ROW_ID).alias(ROOT_ID))

    def copy_child_rows(child: str) -> None:
        load.append(
            name + child.removeprefix(history),
            load.table(child).join(root_ids, ROOT_ID, "left_semi"),
            root=name,
        )

    run_concurrently(
        load.spark,
        *(
            partial(copy_child_rows, child)
            for child in load.family(history)
            if child != history
        ),
    )
