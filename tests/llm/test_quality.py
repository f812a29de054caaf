import re
from collections import Counter

import numpy as np

from docfolio.llm import quality
from docfolio.llm.quality import (
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
    select_trusted_texts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_rows_equal, count_shuffled_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
split_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def reference_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        eight_gram,
        eight_gram,
        f"{eight_gram} {eight_gram}",
        "x " * 9,
        "x " * 8,
        "l\n \nl\n \nl\r\n\nl",
        "<b>#1 & 100%</b> | $*",
    ]
    texts += [
        generate_prose(300, 1) + f" {generate_prose(40, 2)}\n" * 2,
        generate_prose(700_000, 3),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    docs_df = documents(spark, rows, clashing="score KEPT n_words")
    scored_df = evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df))
    assert_rows_equal(
        scored_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows],
    )


def test_classifies_held_out_documents_correctly(spark, sample_database):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_database}/{name}.parquet")
        for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        select_trusted_texts(docs_df, labels_df.filter("doc_id % 2 = 0")), docs_df
    )
    held_out_df = (
        evaluate_quality(docs_df, log_ratios)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_large_label_set_does_not_shuffle_unlabelled_texts(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(quality, "BROADCAST_KEYS", 0)
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "0 AS _word"
    )
    labels_df = spark.range(200).selectExpr("int(id) AS doc_id", "id % 2 AS quality")
    assert_rows_equal(
        select_trusted_texts(docs_df, labels_df), zip(map(str, range(1, 200, 2)))
    )
    assert count_shuffled_rows(select_trusted_texts(docs_df, labels_df)) < 500


def test_only_base_rules_apply_without_trusted_text(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_prose(50, 1)),
            (1, generate_prose(50, 1)),
            (None, generate_prose(50, 2)),
            *EDGE_CASE_ROWS,
        ],
        "score row",
    )
    filtered_df = filter_by_quality(
        docs_df, fit_log_ratios(docs_df.limit(0), docs_df), min_score=0.0
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(1, "extra"), (1, "extra"), (None, "extra")],
    )


def test_empty_input_returns_empty_result(spark):
    docs_df = documents(spark, [])
    log_ratios = fit_log_ratios(docs_df, docs_df)
    assert (
        np.allclose(log_ratios, 0) and evaluate_quality(docs_df, log_ratios).isEmpty()
    )
