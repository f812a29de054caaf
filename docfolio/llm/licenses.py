"""Detect licence notices with fuzzy matching that tolerates typos, rewrapped lines and corrupted text.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one seed exactly
(Navarro, "A Guided Tour to Approximate String Matching", 2001). An Aho-Corasick automaton finds all seeds in a single
pass, and fuzzy matching runs only on a small window around each hit.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from docfolio.llm.frames import with_block_results

# Licence names mapped to their labels. These must match exactly after normalization.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard wording of short notices, keyed by label.
LICENSE_NOTICES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": [
        "Licensed under the Apache License",
        "Apache License, Version 2.0",
        "apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
    ],
    "cc-by": ["Creative Commons Attribution", "CC BY 3.0", "CC BY 4.0"],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial",
        "Licensed under CC BY-NC",
        "CC BY-NC",
    ],
    "cc-by-nd": [
        "Creative Commons Attribution-NoDerivatives",
        "Licensed under CC BY-ND",
        "CC BY-ND",
    ],
    "cc-by-sa": [
        "Creative Commons Attribution-ShareAlike",
        "Licensed under CC BY-SA",
        "CC BY-SA",
    ],
    "cc0": ["CC0 1.0 Universal", "Creative Commons Zero"],
    "epl": ["Eclipse Public License"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": ["GNU General Public License"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose"
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "mit": ["under the MIT License", "Permission is hereby granted, free of charge"],
    "mpl": ["Mozilla Public License"],
    "proprietary": ["All rights reserved"],
    "unlicense": ["free and unencumbered software released into the public domain"],
}

# Allow one edit (insertion, deletion or substitution) per this many characters of a notice.
CHARACTERS_PER_ERROR = 12

# Lowercases A to Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

FINDINGS_SCHEMA = """
    n_words long,
    phrases array<struct<label string, word long>>,
    notices array<struct<label string, start long, end long, edits int, similarity double>>
"""


class Notice(NamedTuple):
    label: str
    wording: str
    errors: int
    pattern: "regex.Pattern"


class NoticeMatch(NamedTuple):
    """A matched notice with its span in the normalized text."""

    notice: Notice
    start: int
    end: int
    edits: int


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    characters_per_error: int = CHARACTERS_PER_ERROR,
) -> DataFrame:
    """Add columns listing the licence names and notices found in each row's text.

    Text is normalized before matching: A to Z is lowercased and words are joined by single spaces. A word is a run of
    digits, letters and non-ASCII characters, so line breaks, punctuation and comment markers do not count as edits.

    - ``n_words``: the word count.
    - ``phrases``: each exact match of ``phrases``, as its label and the zero-based index of its first word.
    - ``notices``: each notice matched within its maximum edit distance, in text order. Spans are end-exclusive code
      point offsets into the original text and cover whole words. When matches overlap, the one with the most
      matching characters is kept, with ties broken by position and then label.

    Null or empty text yields zero words and empty lists. Long texts are never truncated. Rows are scanned
    independently, so null ids and duplicate rows pass through, and empty input gives empty output. Existing columns
    are preserved unless an output column has the same name.
    """
    compiled = [
        _compile_notice(label, text, characters_per_error)
        for label, texts in notices.items()
        for text in texts
    ]
    if (
        not compiled
        or not all(notice.wording for notice in compiled)
        or characters_per_error < 2
    ):
        raise ValueError(
            "Give at least one notice, a word in each, and two or more characters per error."
        )
    phrase_labels = {
        b" %s " % b" ".join(_normalize_text(phrase.encode()).split()): label
        for phrase, label in phrases.items()
    }
    return with_block_results(
        docs,
        "text",
        partial(_scan_block, _build_seed_automaton(compiled), phrase_labels),
        FINDINGS_SCHEMA,
    )


def _normalize_text(text: bytes) -> bytes:
    return text.translate(NORMALIZATION_TABLE)


def _compile_notice(label: str, text: str, characters_per_error: int) -> Notice:
    wording = b" ".join(_normalize_text(text.encode()).split()).decode()
    max_edits = len(wording) // characters_per_error
    return Notice(
        label,
        wording,
        max_edits,
        regex.compile(
            f"(?:{regex.escape(wording)}){{e<={max_edits}}}", regex.BESTMATCH
        ),
    )


def _build_seed_automaton(notices: Sequence[Notice]) -> ahocorasick.Automaton:
    """Build an automaton mapping each seed to its notices and the offset of its last character in each."""
    seeds = defaultdict(list)
    for notice in notices:
        num_seeds = notice.errors + 1
        for start, end in pairwise(
            len(notice.wording) * i // num_seeds for i in range(num_seeds + 1)
        ):
            seeds[notice.wording[start:end]].append((notice, end - 1))
    automaton = ahocorasick.Automaton()
    for seed, postings in seeds.items():
        automaton.add_word(seed, postings)
    automaton.make_automaton()
    return automaton


def _scan_block(
    seeds: ahocorasick.Automaton, phrases: Mapping[bytes, str], column: pa.Array
) -> list[tuple]:
    findings = []
    for text in column.cast(pa.large_binary()).fill_null(b"").to_pylist():
        normalized = _normalize_text(text)
        words = normalized.split()
        joined = b" %s " % b" ".join(words)
        decoded = joined.decode(errors="replace")
        matches = _drop_overlapping_matches(list(_find_notice_matches(seeds, decoded)))
        findings.append(
            (
                len(words),
                _find_exact_phrases(joined, phrases),
                _map_to_original_spans(matches, decoded, normalized),
            )
        )
    return findings


def _find_exact_phrases(
    text: bytes, phrases: Mapping[bytes, str]
) -> list[tuple[str, int]]:
    hits = []
    for phrase, label in phrases.items():
        offset = -1
        while (offset := text.find(phrase, offset + 1)) >= 0:
            hits.append((offset, label))
    matches, word_index, prev_offset = [], 0, 0
    for offset, label in sorted(hits):
        word_index = word_index + text.count(b" ", prev_offset, offset)
        prev_offset = offset
        matches.append((label, word_index))
    return matches


def _find_notice_matches(
    seeds: ahocorasick.Automaton, text: str
) -> Iterator[NoticeMatch]:
    # Cache the searches, since repetitive text produces many identical windows.
    search = cache(lambda notice, window: notice.pattern.search(window))
    candidates = {
        (notice, seed_end - offset)
        for seed_end, postings in seeds.iter(text)
        for notice, offset in postings
    }
    for notice, start in candidates:
        window_start = max(start - notice.errors, 0)
        end = start + len(notice.wording)
        if text[max(start - 1, 0) : end + 1] == f" {notice.wording} ":
            yield NoticeMatch(notice, start, end, 0)
        elif notice.errors and (
            match := search(notice, text[window_start : end + notice.errors])
        ):
            yield NoticeMatch(
                notice,
                window_start + match.start(),
                window_start + match.end(),
                sum(match.fuzzy_counts),
            )


def _drop_overlapping_matches(matches: list[NoticeMatch]) -> list[NoticeMatch]:
    selected, covered_offsets = [], set()
    for match in sorted(
        matches,
        key=lambda m: (m.edits - len(m.notice.wording), m.start, m.notice.label, m.end),
    ):
        if covered_offsets.isdisjoint(range(match.start, match.end)):
            covered_offsets.update(range(match.start, match.end))
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


def _map_to_original_spans(
    matches: list[NoticeMatch], joined: str, normalized: bytes
) -> list[tuple]:
    """Map match spans from the space-joined text to word boundaries in the original text."""
    if not matches:
        return []
    joined_starts, joined_ends = _word_spans(joined)
    original_starts, original_ends = _word_spans(normalized.decode(errors="replace"))
    return [
        (
            notice.label,
            original_starts[np.searchsorted(joined_ends, start, side="right")],
            original_ends[np.searchsorted(joined_starts, end) - 1],
            edits,
            1 - edits / len(notice.wording),
        )
        for notice, start, end, edits in matches
    ]


def _word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4") != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word))
    return boundaries[::2], boundaries[1::2]
