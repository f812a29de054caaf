"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

import random
import string
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docfolio.llm.bpe import (
    ByteBpe,
    decode_tokens,
    encode_texts,
    resolve_tokenizer_path,
)
from docfolio.llm.reports import COUNTING_VOCABULARY, ENCODING_VOCABULARY
from docfolio.llm.token_counts import count_tokens, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_rows_equal

BPE = read_tokenizer(ENCODING_VOCABULARY)
PIECES = read_tokenizer(COUNTING_VOCABULARY)
REFERENCE_BYTE_TOKENIZER = Tokenizer.from_file(
    str(resolve_tokenizer_path(ENCODING_VOCABULARY))
)
REFERENCE_SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(
    model_file=str(resolve_tokenizer_path(COUNTING_VOCABULARY))
)

FRAGMENTS = [
    *" \n\r\t'a.=1é▁\x00\x1c\x85՘",
    "  ",
    "'s",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<s>",
    "漢",
    "🙂",
    " the",
]
TEXT_STRATEGY = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=3)), max_size=30
).map("".join)
SYNTHETIC_TEXTS = [
    "a<|endoftext|> b",
    "a" * 5_001,
    " " * 100,
    "\n\n a\n",
    generate_prose(200_000, 1),
    *(generate_prose(90, n) for n in range(30)),
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(SYNTHETIC_TEXTS)]


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_BYTE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_tokenizing_arbitrary_text_matches_reference(texts):
    assert BPE.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))
    counts = [
        PIECES.count(pre_tokens.values).sum()
        for pre_tokens in PIECES.pre_tokens(pa.array(texts))
    ]
    assert counts == [
        len(REFERENCE_SENTENCEPIECE_TOKENIZER.encode(text)) for text in texts
    ]


def test_encoding_very_long_word_matches_reference():
    word = "".join(random.Random(1).choices(string.ascii_lowercase + "é漢", k=300_000))
    assert BPE.encode(pa.array([word])).to_pylist() == [library_ids(word)]


@pytest.mark.parametrize(
    "pieces",
    [["in", "the", "re", "ation", "s", "e", "o", "a", "l"], [*"-=.*_", "--", "=-"]],
)
def test_merges_in_distant_word_segments_match_sequential_bpe(pieces):
    rng = random.Random(1)
    repeat_counts = [1] * 12 + [2, 3, 127, 128, 300, 701]
    words = [
        "".join(rng.choice(pieces) * rng.choice(repeat_counts) for _ in range(40))
        for _ in range(200)
    ]
    assert BPE.encode(pa.array(words)).to_pylist() == list(map(library_ids, words))


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, packed):
    rows = decode_tokens(
        encode_texts(documents(spark, ROWS, "token_ids decoded"), BPE, packed), BPE
    ).collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        expected_ids = library_ids(row.text)
        assert row.token_ids == (
            struct.pack(f"<{len(expected_ids)}I", *expected_ids)
            if packed
            else expected_ids
        )
        assert row.decoded == (row.text or "")


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(1)
    id_sequences = [
        rng.choices([*range(300), 50_256, 60_000], k=20) for _ in range(100)
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, [], None, [None, 64]]],
        "token_ids array<int>",
    )
    for ids, text in decode_tokens(tokens_df, BPE).collect():
        assert text == REFERENCE_BYTE_TOKENIZER.decode(
            [i for i in ids or [] if i is not None], skip_special_tokens=False
        )


@pytest.mark.parametrize("common_bytes", [0, 2_000, 2**24])
def test_token_counts_are_independent_of_broadcast_size(spark, common_bytes):
    counts_df = count_tokens(
        documents(spark, ROWS, clashing="n_tokens document rare"), PIECES, common_bytes
    )
    assert_rows_equal(
        counts_df,
        [
            (
                i,
                len((text or "").encode()),
                len(REFERENCE_SENTENCEPIECE_TOKENIZER.encode(text or "")),
            )
            for i, text in ROWS
        ],
    )


def test_count_tokens_supports_byte_level_bpe(spark):
    counts_df = count_tokens(documents(spark, ROWS), BPE).drop("n_bytes")
    assert_rows_equal(
        counts_df, [(doc_id, len(library_ids(text))) for doc_id, text in ROWS]
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.read("word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        decode_tokens(encode_texts(docs_df, BPE), BPE).isEmpty()
        and count_tokens(docs_df, PIECES).isEmpty()
    )
