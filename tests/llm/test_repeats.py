import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docfolio.llm import repeats
from docfolio.llm.prefix_free import PrefixFreeParser, suffix_ranks
from docfolio.llm.repeats import remove_duplicate_substrings
from docfolio.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_rows_equal


def find_repeat_offsets(texts: list[bytes], length: int) -> list[list[int]]:
    seen, offsets = set(), []
    for text in texts:
        offsets.append([])
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                offsets[-1].append(start)
            seen.add(text[start : start + length])
    return offsets


def brute_force_repeats(texts: list[str], length: int) -> list[tuple]:
    encoded = [text.encode() for text in texts]
    rows = []
    for doc_id, (text, starts) in enumerate(
        zip(encoded, find_repeat_offsets(encoded, length))
    ):
        is_removed = np.zeros(len(text), bool)
        for start in starts:
            is_removed[start : start + length] = True
        num_spans = np.count_nonzero(np.diff(is_removed, prepend=False) & is_removed)
        rows.append(
            (
                doc_id,
                len(text),
                num_spans,
                np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
            )
        )
    return rows


def summarize_result(result_df):
    return result_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")


def test_suffix_ranks_match_sorted_suffixes():
    table = np.random.default_rng(1).choice(
        np.array([1, 200], np.uint8), (40, 21), p=[0.9, 0.1]
    )
    rows, columns = np.divmod(np.arange(table.size), 21)
    suffixes = [table[row, column:].tobytes() for row, column in zip(rows, columns)]
    assert suffix_ranks(table, rows, columns).tolist() == list(
        map(sorted(suffixes).index, suffixes)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\0", b"ab" * 5, b"cdefghi"])).map(b"".join)
    ),
    st.integers(8, 21),
)
def test_parser_repeat_offsets_match_brute_force(texts, length):
    parser = PrefixFreeParser(length)
    flat_texts = Texts.of(pa.array(texts, pa.binary()))
    starts, counts, triggers = parser.parse(flat_texts)
    phrases, offsets = parser.repeats(
        parser.contexts(flat_texts.data, starts, counts, triggers)
    )
    expected = [
        bound + start
        for bound, doc_offsets in zip(
            flat_texts.bounds, find_repeat_offsets(texts, length)
        )
        for start in doc_offsets
    ]
    assert (starts[phrases] + offsets).tolist() == expected


@pytest.mark.parametrize(
    "limits",
    [{}, {"SHARD_BYTES": 100_000, "CROWDED_PHRASES": 1, "CONTEXT_BYTES": 50_000}],
)
def test_removal_matches_brute_force(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(repeats, name, limit)
    rng = random.Random(1)
    passage = generate_prose(60, 0)
    excerpts = [passage[rng.randrange(40) : rng.randrange(90, 300)] for _ in range(90)]
    texts = [
        generate_prose(30, seed) + excerpt + generate_prose(9, 200 + seed)
        for seed, excerpt in enumerate(excerpts, 1)
    ]
    texts += [
        texts[3],
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "y" * 100,
        "z" * 101,
        "\0" * 500,
        "é🙂" * 300,
        passage * 5,
        "",
    ]
    texts += [generate_prose(100_000, 100) + passage, generate_prose(2_000, 100)]
    docs_df = documents(
        spark,
        rng.sample(list(enumerate(texts)), len(texts)),
        clashing="kept marks variant",
    )
    assert_rows_equal(
        summarize_result(remove_duplicate_substrings(docs_df)),
        brute_force_repeats(texts, 100),
    )


def test_handles_edge_case_rows(spark):
    text = generate_prose(50, 1)
    other_text = generate_prose(50, 2)
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        (None, text),
        (1, text),
        (1, text),
        (2, other_text),
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, [*unchanged_rows, (2, text)])
    ).select("doc_id", "kept")
    assert_rows_equal(
        result_df,
        [
            *((doc_id, (text or "").encode()) for doc_id, text in unchanged_rows),
            (2, b""),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
