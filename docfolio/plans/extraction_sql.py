"""DuckDB SQL reference queries for the jobs in ``extraction``."""

from docfolio.plans.ingestion_sql import latest_versions_sql

FILTER_SOURCE_SQL = f"""
    SELECT _id, title, lastupdated, rating.votes AS rating__votes FROM {latest_versions_sql("movies")}
    WHERE lastupdated >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND lastupdated < TIMESTAMPTZ '2017-01-01 00:00:00+00'
      AND rating.votes >= 100 AND list_contains(genres, 'Drama')
"""

PROJECT_INCLUDE_SQL = f"SELECT _id, year, title, rating.score AS rating__score FROM {latest_versions_sql('movies')}"

PROJECT_EXCLUDE_SQL = f"""
    SELECT _id, batch_no, title, year, plot, lastupdated, rating.score AS rating__score,
           coalesce(len(genres), 0) AS genre_rows
    FROM {latest_versions_sql("movies")}
"""

EXTRACT_ORDERED_BACKWARD_SQL = f"""
    SELECT _id, movie_id, date, row_number() OVER (ORDER BY date DESC, _id) AS row_no
    FROM {latest_versions_sql("movie_comments")}
    WHERE date <= TIMESTAMPTZ '2005-06-01 00:00:00+00' AND date > TIMESTAMPTZ '2005-01-01 00:00:00+00'
"""

LIMIT_PER_COLLECTION_SQL = f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY collection ORDER BY cursor_value, _id) AS INTEGER) AS row_no
    FROM (
        SELECT 'movie_comments' AS collection, _id, date AS cursor_value FROM {latest_versions_sql("movie_comments")}
        UNION ALL SELECT 'movies', _id, lastupdated FROM {latest_versions_sql("movies")}
        UNION ALL SELECT 'listings', _id, last_scraped FROM {latest_versions_sql("listings")}
    )
    WHERE cursor_value >= TIMESTAMPTZ '2005-01-01 00:00:00+00'
    QUALIFY row_no <= 25
"""

EXTRACT_COMMENTS_CHUNKED_SQL = f"SELECT _id, movie_id, name, email, text, date FROM {latest_versions_sql('movie_comments')}"

BACKFILL_COMMENTS_WINDOW_SQL = f"""
    {EXTRACT_COMMENTS_CHUNKED_SQL}
    WHERE date >= TIMESTAMPTZ '2005-01-01 00:00:00+00' AND date < TIMESTAMPTZ '2005-06-01 00:00:00+00'
"""

EXTRACT_TRADES_BY_CURSOR_SQL = """
    WITH seen AS (
        SELECT 0 AS run_no, * FROM trade_buckets
        UNION ALL BY NAME
        SELECT CAST(dense_rank() OVER (ORDER BY batch_no) AS INTEGER) AS run_no, * FROM trade_updates
        QUALIFY row_number() OVER (PARTITION BY batch_no, _id ORDER BY change_id DESC) = 1
    ), taken AS (
        SELECT * FROM seen WHERE account_id IS NOT NULL
        QUALIFY coalesce(_id > max(_id) OVER (ORDER BY run_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
    )
    SELECT _id, account_id, run_no,
           CAST(ceil(row_number() OVER (PARTITION BY run_no ORDER BY _id) / 10000) AS INTEGER) AS chunk_no,
           len(transactions) AS trades,
           CAST(list_sum([trade.amount FOR trade IN transactions]) AS BIGINT) AS total_volume,
           list_max([trade.date FOR trade IN transactions]) AS last_trade
    FROM taken
"""
