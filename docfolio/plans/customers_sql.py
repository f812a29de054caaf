"""DuckDB SQL reference queries for the jobs in ``customers``. Fields are accessed by JSON pointer."""

from docfolio.plans.trades_sql import trades_sql


def json_object_sql(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def string_sql(value: str, pointer: str) -> str:
    return f"CASE WHEN json_type({value}, '{pointer}') = 'VARCHAR' THEN json_extract_string({value}, '{pointer}') END"


def _scalar_sql(value: str, pointer: str, json_types: str, sql_type: str) -> str:
    cast_expr = f"try_cast(json_extract_string({value}, '{pointer}') AS {sql_type})"
    return f"CASE WHEN json_type({value}, '{pointer}') IN ({json_types}) THEN {cast_expr} END"


def _boolean_sql(value: str, pointer: str) -> str:
    return _scalar_sql(value, pointer, "'BOOLEAN'", "BOOLEAN")


def _number_sql(value: str, pointer: str) -> str:
    return _scalar_sql(value, pointer, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def _digits_sql(value: str, pointer: str) -> str:
    return f"try_cast(regexp_extract({string_sql(value, pointer)}, '^-?[0-9]+$') AS BIGINT)"


def _integer_sql(value: str, pointer: str) -> str:
    literal = _scalar_sql(value, pointer, "'BIGINT', 'UBIGINT'", "BIGINT")
    return f"coalesce({literal}, {_digits_sql(value, pointer + '/$numberLong')})"


def _date_sql(value: str, pointer: str) -> str:
    iso_timestamp = rf"regexp_extract({string_sql(value, pointer + '/$date')}, '^\d+-\d+-\d+T.*(Z|[+-][\d:]+)$')"
    epoch_millis = _digits_sql(value, pointer + "/$date/$numberLong")
    return f"coalesce(try_cast({iso_timestamp} AS TIMESTAMPTZ), try(timezone('UTC', epoch_ms({epoch_millis}))))"


def _length_sql(value: str, pointer: str) -> str:
    return f"CAST(coalesce(json_array_length({value}, '{pointer}'), 0) AS BIGINT)"


_JSON_OBJECTS = f"""(
    SELECT line_id, batch_no, {json_object_sql("doc")} AS document FROM customer_export WHERE document IS NOT NULL
)"""
_VALID_LINES = f"(SELECT *, {string_sql('document', '/_id/$oid')} AS _id FROM {_JSON_OBJECTS} WHERE _id IS NOT NULL)"
_CUSTOMERS = f"""(
    SELECT * FROM {_VALID_LINES} QUALIFY row_number() OVER (PARTITION BY _id ORDER BY batch_no DESC, line_id DESC) = 1
)"""

SCAN_WITH_SCHEMA_SQL = f"""
    SELECT line_id, {string_sql("document", "/userName")} AS user_name, {_boolean_sql("document", "/active")} AS active,
           {_integer_sql("document", "/riskScore")} AS risk_score,
           {_number_sql("document", "/address/geoPoint/lat")} AS lat
    FROM {_JSON_OBJECTS}
"""

INGEST_CUSTOMER_EXPORT_SQL = f"""
    SELECT _id, line_id, {string_sql("document", "/userName")} AS user_name,
           {string_sql("document", "/email")} AS email,
           {string_sql("document", "/address/city")} AS address__city,
           {_date_sql("document", "/birthDate")} AS birth_date,
           {_length_sql("document", "/accounts")} AS account_rows, {_length_sql("document", "/tiers")} AS tier_rows
    FROM {_CUSTOMERS}
"""

LOAD_SCHEMA_EVOLUTION_SQL = f"""
    SELECT line_id, batch_no,
           coalesce({_integer_sql("document", "/riskScore")}, {_digits_sql("document", "/riskScore")}) AS risk_score,
           CASE WHEN risk_score IS NULL THEN {string_sql("document", "/riskScore")} END AS risk_score__v_text,
           CASE WHEN risk_score IS NULL THEN {_number_sql("document", "/riskScore")} END AS risk_score__v_double,
           {_boolean_sql("document", "/riskScore")} AS risk_score__v_bool,
           coalesce({_integer_sql("document", "/loyaltyPoints")}, {_digits_sql("document", "/loyaltyPoints")})
               AS loyalty_points,
           {_boolean_sql("document", "/contactPrefs/optIn")} AS contact_prefs__opt_in
    FROM {_VALID_LINES}
"""

CUSTOMER_TRADING_SUMMARY_SQL = f"""
    WITH customers AS {_CUSTOMERS}, listed AS (
        SELECT _id, json_array(unnest(json_extract(document, '$.accounts[*]'))) AS element FROM customers
    ), links AS (
        SELECT DISTINCT _id, {_integer_sql("element", "/0")} AS account_id FROM listed
    )
    SELECT _id, count(DISTINCT account_id) AS accounts, count(list_idx) AS num_transactions,
           CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_volume, max(date) AS last_trade
    FROM customers
    LEFT JOIN links USING (_id)
    LEFT JOIN (SELECT account_id, list_idx, amount, date FROM {trades_sql()}) USING (account_id)
    GROUP BY ALL
"""

CUSTOMER_TIERS_SQL = f"""
    SELECT line_id, list_idx, _id, {string_sql("tier", "/tierName")} AS tier_name,
           {_date_sql("tier", "/since")} AS since, {_length_sql("tier", "/benefits")} AS benefit_rows
    FROM (
        SELECT line_id, _id, CAST(generate_subscripts(tiers, 1) - 1 AS INTEGER) AS list_idx, unnest(tiers) AS tier
        FROM (SELECT *, json_extract(document, '$.tiers[*]') AS tiers FROM {_VALID_LINES})
    )
"""
