"""Quality filtering based on a document's likelihood ratio between trusted text and the full corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). Each model is a fixed-size count vector, so fitting and scoring never shuffle text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from docfolio.llm.frames import with_block_results
from docfolio.llm.texts import WHITE_SPACE, Texts, iter_block_slices
from docfolio.operators.joins import BROADCAST_KEYS, bloom_prefilter
from docfolio.session import checkpoint, run_concurrently

NUM_BUCKETS = 2**14
MIN_SCORE = -0.3
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Window size, in words, for repetition detection. Must be a power of two because windows are built by doubling.
REPEAT_WINDOW_WORDS = 8

# Additive smoothing, applied after scaling both models to the same total. Keeps the ratio near 1 for sparse buckets.
PSEUDO_COUNT = 4

IN_WORD = bytes(byte not in WHITE_SPACE for byte in range(256))
IN_LINE = bytes(byte != ord("\n") for byte in range(256))
IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
STARTS_WORD_CHARACTER = bytes(
    IN_WORD[byte] and not 0x80 <= byte < 0xC0 for byte in range(256)
)

# A token is a run of letters, digits and non-ASCII characters (class 2), or a run of punctuation (class 1).
TOKEN_CLASSES = bytes(
    IN_WORD[byte] + (byte >= 0x80 or chr(byte).isalnum()) for byte in range(256)
)

METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def select_trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the text of each document that has at least one row with ``quality = 1`` in ``labels``.

    If there are too many trusted ids to broadcast, a Bloom filter drops most other documents before the shuffle.
    """
    docs = docs.select("doc_id", "text")
    trusted_ids = checkpoint(labels.where("quality = 1").select("doc_id").distinct())
    if trusted_ids.count() <= BROADCAST_KEYS:
        trusted_ids = broadcast(trusted_ids)
    else:
        docs = bloom_prefilter(docs, trusted_ids, ["doc_id"])
    return docs.join(trusted_ids, "doc_id", "left_semi").select("text")


def fit_log_ratios(
    trusted: DataFrame, corpus: DataFrame, buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Compute the smoothed log ratio of trusted-text probability to corpus probability for each hash bucket."""
    target, raw = run_concurrently(
        corpus.sparkSession,
        *(partial(_count_ngrams, df, buckets) for df in (trusted, corpus))
    )
    return np.log(
        (target + PSEUDO_COUNT)
        / (raw * target.sum() / max(raw.sum(), 1) + PSEUDO_COUNT)
    )


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_score: float = MIN_SCORE,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each row. Words are delimited by ASCII whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by an eight-word window that occurs more than once in the text.
    - ``score``: mean log ratio of the text's n-grams, or 0 if there was no trusted text.
    - ``base_failed``: true if the text has too few words or too many repeated words.
    - ``kept``: true if ``base_failed`` is false and ``score >= min_score``.

    Null or empty texts get zero for every metric and fail. Long texts are not truncated. Results depend only on each
    row's text, so null ids and duplicate rows pass through, and empty input gives empty output. Existing columns are
    preserved unless an added column has the same name.
    """
    metrics_df = with_block_results(
        docs, "text", partial(_compute_metrics, log_ratios), METRICS_SCHEMA
    )
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("score") >= min_score)}
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    evaluated_df = evaluate_quality(
        docs.select("text", struct("*").alias("row")), log_ratios, min_score
    )
    return evaluated_df.where("kept").select("row.*")


def _count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                counts += np.bincount(
                    _hash_ngrams(Texts.of(batch["text"][block]), buckets)[0],
                    minlength=buckets,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    bucket_ids, bucket_counts = (
        partial_counts.groupBy("bucket").sum("count").toArrow().columns
    )
    totals = np.zeros(buckets)
    totals[bucket_ids.to_numpy()] = bucket_counts.to_numpy()
    return totals


def _hash_ngrams(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram.

    All bigrams of two identical tokens share one bucket, since each is too rare on its own to signal repetitive text.
    """
    starts, ends = texts.runs(TOKEN_CLASSES)
    token_ids, vocabulary = texts.number(starts, ends)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )[token_ids]
    doc_indices = texts.owners(starts)
    is_bigram = doc_indices[1:] == doc_indices[:-1]
    bigram_hashes = ((hashes[:-1] - hashes[1:]) * np.uint64(0x9E3779B97F4A7C15))[
        is_bigram
    ]
    bucket_ids = (np.concatenate([hashes, bigram_hashes]) >> 32).astype(
        np.int64
    ) % buckets
    return bucket_ids, np.concatenate([doc_indices, doc_indices[1:][is_bigram]])


def _compute_metrics(log_ratios: np.ndarray, column: pa.Array) -> pa.StructArray:
    texts = Texts.of(column)
    starts, ends = texts.runs(IN_WORD)
    bucket_ids, doc_indices = _hash_ngrams(texts, len(log_ratios))
    ngram_counts = np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)
    metrics = {
        "n_words": texts.count(starts),
        "word_chars": texts.count(
            np.flatnonzero(texts.classify(STARTS_WORD_CHARACTER).view(bool))
        ),
        "n_symbols": texts.count(np.flatnonzero(texts.classify(IS_SYMBOL).view(bool))),
        "n_dup_lines": texts.count(_find_duplicate_lines(texts, starts)),
        "n_repeat_words": texts.count(_find_repeated_words(texts, starts, ends)),
        "score": np.bincount(doc_indices, log_ratios[bucket_ids], len(texts))
        / ngram_counts,
    }
    return pa.record_batch(metrics).to_struct_array()


def _find_duplicate_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    """Return the start offsets of non-blank lines that duplicate an earlier line in the same text."""
    starts, ends = texts.runs(IN_LINE)
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    line_ids, _ = texts.number(starts, ends)
    return starts[
        has_word & pd.Index(line_ids * len(texts) + texts.owners(starts)).duplicated()
    ]


def _find_repeated_words(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the start offsets of words in repeated windows. Windows are matched by exact ids rather than hashes."""
    doc_indices = texts.owners(starts)
    window_ids, _ = pd.factorize(
        texts.number(starts, ends)[0] * len(texts) + doc_indices
    )
    for half_width in 2 ** np.arange(REPEAT_WINDOW_WORDS.bit_length() - 1):
        window_ids, _ = pd.factorize(
            window_ids[:-half_width] * len(starts) + window_ids[half_width:]
        )
    window_starts = np.flatnonzero(
        doc_indices[: len(window_ids)] == doc_indices[REPEAT_WINDOW_WORDS - 1 :]
    )
    repeated_starts = window_starts[
        np.bincount(window_ids[window_starts])[window_ids[window_starts]] > 1
    ]
    is_covered = np.zeros(len(starts), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return starts[is_covered]
