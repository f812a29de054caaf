"""Data quality checks for trades that the reports and models drop or cannot parse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    concat_ws,
    count_if,
    expr,
    inline,
    split,
    when,
)

from docfolio.jobs import job
from docfolio.operators.frames import with_columns_evaluated_once
from docfolio.operators.joins import flag_matching_keys
from docfolio.plans.trades import SIDES, explode_trades
from docfolio.sources.database import Source, open_database
from docfolio.sources.schemas import TRADE_FIELDS, trade_document_schema
from docfolio.warehouse.store import Warehouse

QUALITY_RULES = {
    "null_account": "account_id IS NULL",
    "unknown_account": "has_unknown_account",
    "null_date": "date IS NULL",
    "null_symbol": "symbol IS NULL",
    "amount_not_positive": "amount IS NULL OR amount <= 0",
    "other_side": f"type IS NULL OR type NOT IN {SIDES}",
    "bad_price": "unit_price IS NULL",
    "bad_total": "total_value IS NULL",
}


def find_invalid_trades(documents: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the raw trades that violate any of ``QUALITY_RULES``, with the violations listed in ``broken_rules``."""
    trade_account_ids, known_account_ids = (
        df.select("account_id").distinct() for df in (documents, accounts)
    )
    unknown_account_ids = trade_account_ids.join(
        known_account_ids, "account_id", "left_anti"
    )
    trades = explode_trades(
        flag_matching_keys(
            documents, unknown_account_ids, "has_unknown_account", spread_by="_id"
        )
    )
    violated_rules = concat_ws(
        ",", *(when(expr(condition), rule) for rule, condition in QUALITY_RULES.items())
    )
    invalid_trades = with_columns_evaluated_once(trades, broken=violated_rules).filter(
        "broken <> ''"
    )
    return invalid_trades.select(
        "_id",
        "list_idx",
        "account_id",
        *TRADE_FIELDS,
        split("broken", ",").alias("broken_rules"),
    )


@job
def trade_quality_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write invalid trades to ``trade_quarantine`` and count the trades and documents that violate each rule."""
    database = open_database(spark, source)
    with Warehouse(spark, target).load() as load:
        invalid_trades = find_invalid_trades(
            database.collection("trade_buckets"), database.collection("accounts")
        )
        quarantine = load.replace("trade_quarantine", invalid_trades)
    violations = quarantine.groupBy("_id").agg(
        *(
            count_if(array_contains("broken_rules", rule)).alias(rule)
            for rule in QUALITY_RULES
        )
    )
    documents = database.collection("trade_buckets", trade_document_schema(["amount"]))
    trade_counts = documents.select(array_size("transactions").alias("all_trades"))
    return _aggregate_rule_counts(trade_counts, ["all_trades"]).unionByName(
        _aggregate_rule_counts(violations, QUALITY_RULES)
    )


def _aggregate_rule_counts(
    counts_by_document: DataFrame, rules: Iterable[str]
) -> DataFrame:
    """Aggregate per-document trade counts (one column per rule) and unpivot them to one row per rule."""
    totals = [
        expr(
            f"struct('{rule}' AS rule, coalesce(sum({rule}), 0L) AS trades, count_if({rule} > 0) AS documents)"
        )
        for rule in rules
    ]
    return counts_by_document.agg(array(*totals).alias("rules")).select(inline("rules"))
