"""Token counting without encoding full texts.

Tokens never cross pre-token boundaries, so a text's token count is the sum of frequency times piece count over its
distinct pre-tokens. Each distinct pre-token in the corpus is tokenised once. Common pre-tokens would be hot join keys,
so they go into a size-limited broadcast lookup table. Only rare pre-tokens are shuffled and joined to their counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from docfolio.llm.bpe import ByteBpe, resolve_tokenizer_path
from docfolio.llm.frames import byte_count
from docfolio.llm.texts import (
    Texts,
    iter_block_slices,
    to_binary_array,
    group_starts,
    lengths_to_offsets,
)
from docfolio.session import checkpoint

# Maximum size of the broadcast table of common pre-tokens and their piece counts.
COMMON_BYTES = 16 * 2**20
BYTES_PER_ENTRY = 12

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

FREQUENCIES_SCHEMA = "doc_id long, n_bytes long, common_tokens long, rare array<struct<pre_token string, frequency int>>"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. Each pre-token starts at a run of spaces or a newline and extends to the next one."""

    proto: bytes

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a model file and validate that no piece can cross a pre-token boundary."""
        proto = resolve_tokenizer_path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=proto)
        pieces = model.id_to_piece(list(range(len(model))))
        sample_text = "  ﬁ\tA\n "
        if (
            any(
                "\n" in piece or SPACE_MARK in piece.lstrip(SPACE_MARK)
                for piece in pieces
            )
            or model.normalize(sample_text)
            != f" {sample_text}".replace(" ", SPACE_MARK)
            or not model.is_byte(model.piece_to_id("<0x0A>"))
        ):
            raise ValueError(
                "The model must keep texts as they are, split at white space and fall back to bytes."
            )
        return cls(proto)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    def pre_tokens(self, column: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens, after adding the model's dummy prefix space to non-empty texts."""
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(column, SPACE_MARK, " "), 0, 0, " "
        )
        texts = Texts.of(pc.if_else(pc.equal(column, ""), column, prefixed))
        is_space = texts.data == ord(" ")
        is_start = np.append(
            (texts.data == ord("\n")) | (is_space & group_starts(is_space)), True
        )
        is_start[texts.bounds] = True
        offsets = np.flatnonzero(is_start)
        pre_tokens = to_binary_array(texts.data, offsets).view(pa.large_string())
        return pa.ListArray.from_arrays(
            np.searchsorted(offsets, texts.bounds), pre_tokens
        )

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the pieces in each pre-token. A leading newline stops the dummy prefix from merging with it."""
        encode = partial(self._processor.encode, num_threads=1)
        lengths = [
            len(ids)
            for ids in encode(
                [f"\n{pre_token}" for pre_token in pre_tokens.to_pylist()]
            )
        ]
        return np.array(lengths, np.int64) - len(encode("\n"))


Tokenizer = ByteBpe | PieceModel


def read_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a SentencePiece ``.model`` file or a byte-level BPE ``.json`` file."""
    return ByteBpe.read(path) if str(path).endswith(".json") else PieceModel.read(path)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, max_broadcast_bytes: int = COMMON_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding added tokens) for each input row.

    ``max_broadcast_bytes`` only controls which counts are broadcast and does not affect the result. Null and empty
    texts have zero bytes and tokens, and texts are never truncated. Rows with null or duplicate ids are counted
    independently. Duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"), byte_count().alias("n_bytes"), "text"
    )
    common_counts = _with_piece_counts(
        _common_pre_tokens(texts, tokenizer, max_broadcast_bytes), tokenizer
    ).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        common_counts.combine_chunks()
    )
    frequencies = texts.mapInArrow(
        partial(_count_pre_tokens, tokenizer, broadcast_counts), FREQUENCIES_SCHEMA
    )
    frequencies = checkpoint(
        frequencies.withColumn("row_no", monotonically_increasing_id())
    )

    rare = frequencies.select("row_no", inline("rare"))
    rare_counts = rare.join(
        _with_piece_counts(rare.select("pre_token").distinct(), tokenizer), "pre_token"
    )
    rare_totals = rare_counts.groupBy("row_no").agg(
        expr("sum(bigint(frequency) * pieces) AS rare_tokens")
    )
    totals = frequencies.join(rare_totals, "row_no", "left")
    return totals.selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _with_piece_counts(pre_tokens: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    @arrow_udf("int")
    def count_pieces(column: pa.Array) -> pa.Array:
        return pa.array(tokenizer.count(column), pa.int32())

    return pre_tokens.select("pre_token", count_pieces("pre_token").alias("pieces"))


def _common_pre_tokens(
    texts: DataFrame, tokenizer: Tokenizer, max_bytes: int
) -> DataFrame:
    """Return the most frequent pre-tokens that fit in ``max_bytes``. Only those repeated within a block qualify."""

    def count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                values, counts = pc.value_counts(
                    tokenizer.pre_tokens(batch["text"][block]).values
                ).flatten()
                yield pa.record_batch(
                    {"pre_token": values.cast(pa.string()), "n": counts}
                ).filter(pc.greater(counts, 1))

    block_counts = texts.select("text").mapInArrow(
        count_repeated, "pre_token string, n long"
    )
    bucketed = checkpoint(
        block_counts.groupBy("pre_token").agg(
            floor(4 * log2(F.sum("n"))).alias("grade")
        )
    )
    sizes = (
        bucketed.groupBy("grade")
        .agg(F.sum(octet_length("pre_token") + BYTES_PER_ENTRY))
        .collect()
    )
    sizes.sort(reverse=True)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(sizes, accumulate(size for _, size in sizes))
        if total <= max_bytes
    ]
    return bucketed.filter(col("grade").isin(top_buckets))


def _count_pre_tokens(
    tokenizer: Tokenizer, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each text, compute the token total of its common pre-tokens and the frequency of each rare pre-token."""
    common_pre_tokens = common.value["pre_token"].combine_chunks()
    common_piece_counts = common.value["pieces"].combine_chunks()
    for batch in batches:
        for rows in (batch[block] for block in iter_block_slices(batch["text"])):
            pre_token_lists = tokenizer.pre_tokens(rows["text"])
            encoded = pre_token_lists.values.dictionary_encode()
            dictionary = encoded.dictionary.cast(pa.string())
            packed_keys = (
                pre_token_lists.value_parent_indices().to_numpy() << 32
                | encoded.indices.to_numpy()
            )
            packed_keys, frequency = np.unique(packed_keys, return_counts=True)
            row_indices = packed_keys >> 32
            pre_token_ids = packed_keys & 0xFFFFFFFF

            piece_counts = (
                common_piece_counts.take(pc.index_in(dictionary, common_pre_tokens))
                .fill_null(0)
                .to_numpy()[pre_token_ids]
            )
            is_rare = piece_counts == 0
            rare = {
                "pre_token": dictionary.take(pre_token_ids[is_rare]),
                "frequency": frequency[is_rare].astype(np.int32),
            }
            rare_offsets = lengths_to_offsets(
                np.bincount(row_indices[is_rare], minlength=len(rows))
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": rows["n_bytes"],
                    "common_tokens": np.bincount(
                        row_indices, frequency * piece_counts, len(rows)
                    ).astype(np.int64),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, pa.record_batch(rare).to_struct_array()
                    ),
                }
            )
