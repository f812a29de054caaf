"""Schemas of the collections used by reports. Loaders read all available fields instead."""

from collections.abc import Iterable

TRADE_FIELDS = {
    "date": "timestamp",
    "amount": "bigint",
    "transaction_code": "string",
    "symbol": "string",
    "price": "string",
    "total": "string",
}

ACCOUNT_SCHEMA = (
    "_id string, account_id bigint, credit_limit bigint, products array<string>"
)
CHANGE_METADATA_SCHEMA = "change_id bigint, batch_no int"


def trade_document_schema(fields: Iterable[str] = TRADE_FIELDS) -> str:
    """Return the DDL schema of a trade document, with the trade struct pruned to the given fields.

    Spark reads every field of an exploded struct once two or more are used, so jobs prune the read schema explicitly.
    """
    fields_ddl = ", ".join(f"{name}: {TRADE_FIELDS[name]}" for name in fields)
    return f"_id string, account_id bigint, transactions array<struct<{fields_ddl}>>"


def trade_update_schema(fields: Iterable[str] = TRADE_FIELDS) -> str:
    return f"{CHANGE_METADATA_SCHEMA}, {trade_document_schema(fields)}"


SCHEMAS = {
    "accounts": ACCOUNT_SCHEMA,
    "account_updates": f"{CHANGE_METADATA_SCHEMA}, {ACCOUNT_SCHEMA}",
    "trade_buckets": trade_document_schema(),
    "trade_updates": trade_update_schema(),
    "customer_export": "line_id bigint, batch_no int, doc string",
    "movie_comments": """
        _id string, batch_no int, movie_id string, name string, email string, text string, date timestamp
    """,
    "movies": """
        _id string, batch_no int, title string, year int, released timestamp, runtime int, plot string,
        genres array<string>, rating struct<score: double, votes: bigint>, lastupdated timestamp
    """,
    "listings": """
        _id string, batch_no int, name string, price string, amenities array<string>,
        host struct<host_id: string, host_name: string, verifications: array<string>>,
        address struct<street: string, town: string, geo: struct<lat: double, lon: double>>,
        reviews array<struct<reviewer: string, date: timestamp, stars: int, remark: string, tags: array<string>>>,
        last_scraped timestamp
    """,
    "shipment_export": "line_id bigint, batch_no int, file_id bigint, doc string",
    "request_files": "filename string, poll_no int, modified_at timestamp, is_file boolean, body string",
}

# Maps each base collection to the collection that holds its updates.
UPDATE_COLLECTIONS = {"accounts": "account_updates", "trade_buckets": "trade_updates"}

# Cursor field used for incremental loads of each collection.
CURSOR_FIELDS = {
    "movie_comments": "date",
    "movies": "lastupdated",
    "listings": "last_scraped",
}
