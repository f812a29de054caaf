"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and encode.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one, and all but the last return the ``documents`` schema. Any
extra columns are dropped. Nulls in ``doc_id``, ``lang``, ``source`` and ``n_chars`` pass through, texts are never
truncated, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, when, xxhash64

from docfolio.llm.bpe import ByteBpe, decode_tokens, encode_texts
from docfolio.llm.frames import read_table
from docfolio.llm.mixing import mix_sources
from docfolio.llm.quality import fit_log_ratios, filter_by_quality, select_trusted_texts
from docfolio.llm.reports import ENCODING_VOCABULARY, SOURCE_WEIGHTS
from docfolio.llm.secret_scan import redact_secrets
from docfolio.llm.simhash import drop_near_duplicates
from docfolio.session import new_scratch_path, session_builder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to those marked as good in ``labels``.

    Null and empty texts are dropped. The score threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    docs = docs.select(*COLUMNS)
    return filter_by_quality(
        docs,
        fit_log_ratios(
            select_trusted_texts(docs, read_table(spark, sf_dir, "labels")), docs
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked when their SimHash fingerprints over three-word shingles are within Hamming distance 3. Null,
    empty and blank texts form a single cluster. Only one row is kept among exact duplicates or rows tied on id.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[SECRET]`` and recompute ``n_chars`` for texts that changed.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    redacted = redact_secrets(
        docs.select(*COLUMNS, xxhash64("text").alias("hash_before"))
    )
    n_chars = when(xxhash64("text") == col("hash_before"), col("n_chars")).otherwise(
        length("text")
    )
    return redacted.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that per-source word counts match the weights 1 : 2 : 3, assigned round-robin.

    Each document appears at most three times, and copies keep their id. The null source is ordered last, texts without
    words are dropped, and duplicate rows share their allocation of copies.
    """
    return mix_sources(docs.select(*COLUMNS), SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``token_ids``, ``n_tokens`` and ``round_trips`` (the ids decode back to the text).

    Null and empty texts produce no tokens, and duplicate rows are encoded identically.
    """
    bpe = ByteBpe.read(ENCODING_VOCABULARY)
    docs_with_digest = docs.select(*COLUMNS, expr("md5(coalesce(text, '')) AS digest"))
    return decode_tokens(encode_texts(docs_with_digest, bpe), bpe).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "md5(decoded) = digest AS round_trips",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mix", mix),
    ("encode", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run_pipeline(
        session_builder("corpus pipeline").getOrCreate(), corpus
    ).write.parquet(output)
