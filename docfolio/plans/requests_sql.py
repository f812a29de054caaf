"""DuckDB SQL equivalents of the jobs in ``requests``."""

from docfolio.plans.customers_sql import json_object_sql, string_sql

_JSON_FILES_SQL = (
    "(SELECT * FROM request_files WHERE is_file AND ends_with(filename, '.json'))"
)

PARSE_REQUESTS_SQL = f"""
    WITH parsed AS (
        SELECT filename AS source_file, poll_no, {json_object_sql("body")} AS request FROM {_JSON_FILES_SQL}
    ), fields AS (
        SELECT *, {string_sql("request", "/sensor_data")} AS data,
               CASE WHEN json_exists(request, '/filename') THEN {string_sql("request", "/filename")}
                    ELSE source_file END AS name
        FROM parsed
    )
    SELECT source_file, poll_no,
           CASE WHEN request IS NULL THEN 'not_object' WHEN data IS NULL OR name IS NULL THEN 'bad_field'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN name END AS filename, CASE WHEN status = 'ok' THEN data END AS sensor_data
    FROM fields
"""

CHANGED_FILES_SQL = f"""
    WITH polls AS (
        SELECT poll_no, lead(poll_no) OVER (ORDER BY poll_no) AS next_poll
        FROM (SELECT DISTINCT poll_no FROM request_files)
    ), earlier AS (
        SELECT next_poll AS poll_no, filename, modified_at AS modified_before
        FROM {_JSON_FILES_SQL} JOIN polls USING (poll_no) WHERE next_poll IS NOT NULL
    )
    SELECT poll_no, filename,
           CASE WHEN modified_before IS NULL THEN 'new' WHEN modified_at IS NULL THEN 'deleted'
                ELSE 'modified' END AS change_type,
           modified_at
    FROM {_JSON_FILES_SQL} FULL JOIN earlier USING (poll_no, filename)
    WHERE modified_at IS DISTINCT FROM modified_before
"""
