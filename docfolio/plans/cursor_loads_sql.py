"""DuckDB reference queries for the expected results of the ``cursor_loads`` jobs."""

from docfolio.plans.ingestion_sql import REVIEW_TAG_COUNT_SQL, latest_versions_sql


def _extracted_versions_sql(
    collection: str, cursor_field: str, start: str = "NULL", backward: bool = False
) -> str:
    """Build a subquery for the versions extracted by the incremental runs.

    A run's cursor is the maximum (minimum if ``backward``) of ``start`` and the values in all earlier batches.
    """
    agg_func, scalar_func, comparison_op = (
        ("min", "least", "<") if backward else ("max", "greatest", ">")
    )
    return f"""(
        SELECT *, {scalar_func}(CAST({start} AS TIMESTAMPTZ), {agg_func}({cursor_field}) OVER earlier_batches) AS cursor_before
        FROM (SELECT DISTINCT * FROM {collection})
        WINDOW earlier_batches AS (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY cursor_before IS NULL OR {cursor_field} {comparison_op} cursor_before
             OR ({cursor_field} = cursor_before AND batch_no = min(batch_no) OVER (PARTITION BY _id, {cursor_field}))
    )"""


LOAD_COMMENTS_INCREMENTAL_SQL = f"""
    SELECT _id, batch_no, movie_id, name, email, text, date FROM {latest_versions_sql(_extracted_versions_sql("movie_comments", "date"))}
"""

RECOVER_LATE_COMMENTS_SQL = f"""
    SELECT _id, latest.batch_no, latest.date, loaded.batch_no AS stored_batch_no,
           CASE WHEN loaded.batch_no IS NULL THEN 'missing' ELSE 'stale' END AS reason
    FROM {latest_versions_sql("movie_comments")} AS latest LEFT JOIN ({LOAD_COMMENTS_INCREMENTAL_SQL}) AS loaded USING (_id)
    WHERE latest.date IS NOT NULL AND loaded.batch_no IS DISTINCT FROM latest.batch_no
"""

INCREMENTAL_BACKWARD_SQL = f"""
    SELECT _id, batch_no, movie_id, date, cursor_before
    FROM {_extracted_versions_sql("movie_comments", "date", "'2005-06-01 00:00:00+00'", backward=True)}
"""

LOAD_MOVIES_SINCE_2016_SQL = f"""
    SELECT _id, batch_no, title, year, lastupdated, rating.score AS rating__score, rating.votes AS rating__votes,
           coalesce(len(genres), 0) AS genre_rows
    FROM {latest_versions_sql(_extracted_versions_sql("movies", "lastupdated", "'2016-01-01 00:00:00+00'"))}
"""

_MOVIE_CONTENT = "(title, year, released, runtime, plot, coalesce(genres, []), rating.score, rating.votes, lastupdated)"

RECONCILE_MOVIES_SQL = f"""
    SELECT _id, CASE WHEN loaded._id IS NULL THEN 'missing' ELSE 'different' END AS finding
    FROM (SELECT _id, {_MOVIE_CONTENT} AS content FROM {latest_versions_sql("movies")}) AS latest
    LEFT JOIN (SELECT _id, {_MOVIE_CONTENT} AS content FROM {latest_versions_sql(_extracted_versions_sql("movies", "lastupdated"))})
        AS loaded USING (_id)
    WHERE latest.content IS DISTINCT FROM loaded.content
"""

LOAD_LISTINGS_APPEND_SQL = f"""
    SELECT _id, batch_no, last_scraped, price, coalesce(len(amenities), 0) AS amenity_rows,
           coalesce(len(reviews), 0) AS review_rows, coalesce({REVIEW_TAG_COUNT_SQL}, 0) AS tag_rows
    FROM {_extracted_versions_sql("listings", "last_scraped")}
"""

LOAD_IN_LIMITED_RUNS_SQL = f"""
    SELECT _id, last_scraped,
           CAST(ceil(row_number() OVER (ORDER BY last_scraped, _id) / ceil(count(*) OVER () / 5)) AS INTEGER) AS run_no
    FROM {latest_versions_sql("listings")} WHERE last_scraped IS NOT NULL
"""


def _values_sql(
    table: str, relation: str, list_path: str = "''", **fields_by_column: str
) -> str:
    """Build a query that unpivots a table's non-null values, given the space-separated fields for each value column."""
    return " UNION ALL BY NAME ".join(
        f"""SELECT '{table}' AS table_name, _id, CAST({list_path} AS VARCHAR) AS list_path,
                   '{field.replace(".", "__")}' AS column_name, {field} AS {column}
            FROM {relation} WHERE {field} IS NOT NULL"""
        for column, fields in fields_by_column.items()
        for field in fields.split()
    )


def _unnest_sql(relation: str, array_col: str, index_col: str = "place") -> str:
    return f"(SELECT *, generate_subscripts({array_col}, 1) - 1 AS {index_col}, unnest({array_col}) AS value FROM {relation})"


_STORED_VALUES = [
    _values_sql(
        "movies",
        "movie",
        text_value="title plot",
        long_value="batch_no year rating.votes",
    ),
    _values_sql(
        "movies", "movie", double_value="rating.score", time_value="lastupdated"
    ),
    _values_sql(
        "movies__genres", _unnest_sql("movie", "genres"), "place", text_value="value"
    ),
    _values_sql(
        "listings",
        "listing",
        text_value="name price host.host_id host.host_name address.street address.town",
    ),
    _values_sql(
        "listings",
        "listing",
        long_value="batch_no",
        double_value="address.geo.lat address.geo.lon",
    ),
    _values_sql("listings", "listing", time_value="last_scraped"),
    _values_sql(
        "listings__amenities",
        _unnest_sql("listing", "amenities"),
        "place",
        text_value="value",
    ),
    _values_sql(
        "listings__host__verifications",
        _unnest_sql("listing", "host.verifications"),
        "place",
        text_value="value",
    ),
    _values_sql("listings__reviews", "review", "place", text_value="reviewer remark"),
    _values_sql(
        "listings__reviews", "review", "place", long_value="stars", time_value="date"
    ),
    _values_sql(
        "listings__reviews__tags",
        _unnest_sql("review", "tags", "tag"),
        "place || '.' || tag",
        text_value="value",
    ),
]

LOAD_MOVIES_AND_LISTINGS_SQL = f"""
    WITH recent AS (SELECT * FROM movies WHERE year >= 1980),
         movie AS {latest_versions_sql(_extracted_versions_sql("recent", "lastupdated", "'2016-01-01 00:00:00+00'"))},
         listing AS {latest_versions_sql(_extracted_versions_sql("listings", "last_scraped"))},
         review AS (SELECT _id, place, value.* FROM {_unnest_sql("listing", "reviews")})
    {" UNION ALL BY NAME ".join(_STORED_VALUES)}
"""
