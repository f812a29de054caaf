"""Compact reports that run each operator over a corpus folder with production settings.

The folder must contain ``documents.parquet``. Two reports read ``labels.parquet`` or ``embeddings.parquet``. Large
outputs are reduced to SHA-256 digests so that runs can be compared without storing them in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    expr,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from docfolio.llm.bpe import ByteBpe, decode_tokens, encode_texts
from docfolio.llm.frames import read_table
from docfolio.llm.licenses import scan_licenses
from docfolio.llm.mixing import plan_mix
from docfolio.llm.neighbours import ProjectionIndex
from docfolio.llm.quality import fit_log_ratios, evaluate_quality, select_trusted_texts
from docfolio.llm.repeats import remove_duplicate_substrings
from docfolio.llm.secret_scan import NOVEL, scan_secrets
from docfolio.llm.sharding import assign_shards
from docfolio.llm.simhash import near_duplicate_groups
from docfolio.llm.token_counts import count_tokens, read_tokenizer

SOURCE_WEIGHTS = (1, 2, 3)
ENCODING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    plan = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and pass/fail flags, using documents labelled good as trusted text."""
    docs = read_table(spark, folder, "documents")
    log_ratios = fit_log_ratios(
        select_trusted_texts(docs, read_table(spark, folder, "labels")), docs
    )
    return evaluate_quality(docs, log_ratios).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def nearest_neighbours(
    spark: SparkSession, folder: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Search all embeddings for the top ``k`` cosine neighbours of each vector whose id is a multiple of ``every``."""
    embeddings = read_table(spark, folder, "embeddings")
    return ProjectionIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % every == 0), k
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact licence matches, all detected licences, and best match score."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        _format_labels(col("phrases.label")).alias("base_labels"),
        _format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        expr(
            "if(size(phrases) > 0, 1D, coalesce(array_max(notices.similarity), 0D)) AS score"
        ),
        _format_spans(col("notices"), "label").alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, vocabulary: str = ENCODING_VOCABULARY
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded text."""
    bpe = ByteBpe.read(vocabulary)
    encoded_df = encode_texts(read_table(spark, folder, "documents"), bpe, packed=True)
    return decode_tokens(encoded_df, bpe).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shard_manifest(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Report each document's shard and slot.

    ``law`` names the sharding guarantee: shards are roughly equal in ``bytes``. Shards are not derived from ids, so
    ``grown_shard`` (the assignment under key-based sharding with one extra shard) is null.
    """
    return assign_shards(read_table(spark, folder, "documents"), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret count per pattern, a digest of the pattern-matched spans, and all spans."""
    secrets = col("secrets")
    pattern_matches = F.filter(secrets, lambda secret: secret["kind"] != NOVEL)
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            _count_secrets_of_kind(secrets, kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(_format_spans(pattern_matches, "kind"), 256).alias("base_sha256"),
        _format_spans(secrets, "kind").alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier substrings of 100+ bytes, and a digest of the remainder."""
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    vocabulary: str = COUNTING_VOCABULARY,
    limit: int = 4_096,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), read_tokenizer(vocabulary)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the smallest id among itself and its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _format_spans(findings: Column, name: str) -> Column:
    formatted_spans = transform(
        findings, lambda span: concat_ws(":", span[name], span["start"], span["end"])
    )
    return array_join(formatted_spans, ",")


def _count_secrets_of_kind(secrets: Column, kind: str) -> Column:
    return size(F.filter(secrets, lambda secret: secret["kind"] == kind)).cast("long")
