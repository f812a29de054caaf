"""Prefix-free parsing and suffix sorting for duplicate substring detection.

A rolling hash selects windows of text as triggers, and a phrase runs from one trigger through the next (Boucher
et al., "Prefix-Free Parsing for Building Big BWTs", 2019). No phrase suffix longer than a trigger is a prefix of
another. Text suffixes can therefore be ordered by the rank of their phrase suffix in the dictionary's suffix array,
with ties broken by the rank of the remaining parse in the parse's suffix array. Duplicate phrases are sorted only once.

A window is a trigger if its minimum hash is at either end (Edgar, "Syncmers Are More Sensitive Than Minimizers",
2021). This bounds the phrase length, so every substring of the target length contains its phrase's closing trigger.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from docfolio.llm.texts import Texts, to_binary_array, group_starts, concat_ranges

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Chunk size for the trigger scan, small enough to stay in the CPU cache.
SCAN_BYTES = 2**16


@dataclass(frozen=True)
class PrefixFreeParser:
    """A prefix-free parser for comparing substrings of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length < 2**15:
            raise ValueError("Repeats must be from 8 to 32,767 bytes long.")

    @property
    def hashed(self) -> int:
        """The rolling hash width in bytes."""
        return min(self.length // 4, 8)

    @property
    def window(self) -> int:
        """The trigger window size in bytes."""
        return (self.length + self.hashed) // 2

    @property
    def max_gap(self) -> int:
        """The maximum distance in bytes between the starts of consecutive triggers."""
        return self.window - self.hashed

    @property
    def context(self) -> np.dtype:
        """The record dtype for a phrase occurrence and its context.

        ``count`` substrings start in the phrase, the first ``lead`` bytes before its closing trigger. In ``bytes``,
        that trigger is at offset ``max_gap`` and is followed by the subsequent text. Bytes outside those substrings
        are zeroed.
        """
        return np.dtype(
            [
                ("lead", "<i2"),
                ("count", "<i4"),
                ("bytes", "u1", self.max_gap + self.length - 1),
            ]
        )

    def parse(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each phrase's first substring offset, substring count and closing trigger offset.

        Phrases in which no full-length substring starts are omitted.
        """
        triggers = self._triggers(texts.data)
        text_idx = texts.owners(triggers)
        starts = np.maximum(
            np.append(0, triggers[:-1])[: len(triggers)], texts.bounds[text_idx]
        )
        counts = (
            np.minimum(triggers, texts.bounds[text_idx + 1] - self.length + 1) - starts
        )
        return starts[counts > 0], counts[counts > 0], triggers[counts > 0]

    def contexts(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        triggers: np.ndarray,
    ) -> np.ndarray:
        records = np.zeros(len(starts), self.context)
        records["lead"], records["count"] = triggers - starts, counts
        columns = np.arange(records["bytes"].shape[1], dtype=np.int32)
        first_column = (self.max_gap - records["lead"].astype(np.int32))[:, None]
        in_span = (columns >= first_column) & (
            columns < first_column + records["count"][:, None] + (self.length - 1)
        )
        padded = np.pad(data, (self.max_gap, self.length))
        records["bytes"] = sliding_window_view(padded, len(columns))[triggers] * in_span
        return records

    def repeats(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context index and offset of each substring that duplicates an earlier one.

        Offsets are relative to the context's first substring. The contexts must be in corpus order.
        """
        context_idx = np.repeat(np.arange(len(contexts)), contexts["count"])
        offsets = concat_ranges(np.zeros(len(contexts), np.int64), contexts["count"])
        columns = self.max_gap - contexts["lead"][context_idx] + offsets
        phrases, trailing_bytes = np.split(
            contexts["bytes"], [self.max_gap + self.window], axis=1
        )

        first_rows, phrase_ids = factorize_rows(phrases)
        suffixes, suffix_idx = np.unique(
            phrase_ids[context_idx] * self.max_gap + columns, return_inverse=True
        )
        dictionary_ranks = suffix_ranks(
            phrases[first_rows], *np.divmod(suffixes, self.max_gap)
        )[suffix_idx]

        # Phrases are prefix-free, so parse suffixes sort in byte order. No substring extends past the trailing bytes.
        parse_ranks = suffix_ranks(
            trailing_bytes, np.arange(len(contexts)), np.zeros(len(contexts), np.int64)
        )
        suffix_array = np.argsort(
            dictionary_ranks * len(contexts) + parse_ranks[context_idx]
        )

        is_group_start = group_starts(dictionary_ranks[suffix_array])
        current = suffix_array[~is_group_start]
        previous = suffix_array[np.flatnonzero(~is_group_start) - 1]
        mismatches = (
            trailing_bytes[context_idx[current]]
            != trailing_bytes[context_idx[previous]]
        )
        remaining_lengths = self.length - (
            self.max_gap + self.window - columns[current]
        )
        is_group_start[~is_group_start] = mismatches.any(axis=1) & (
            mismatches.argmax(axis=1) < remaining_lengths
        )

        is_duplicate = np.ones(len(context_idx), bool)
        is_duplicate[
            np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))
        ] = False
        return context_idx[is_duplicate], offsets[is_duplicate]

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        triggers = [np.zeros(0, np.int64)]
        for start in range(0, len(data) - self.window + 1, SCAN_BYTES):
            chunk = data[start : start + SCAN_BYTES + self.window - 1]
            ngrams = uint64_windows(chunk)[: len(chunk) - self.hashed + 1] << np.uint64(
                64 - 8 * self.hashed
            )
            hashes = (ngrams * HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
            min_hashes, span = hashes, 1
            while span <= self.max_gap:
                step = min(span, self.max_gap + 1 - span)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                span = span + step
            is_trigger = (min_hashes == hashes[: -self.max_gap]) | (
                min_hashes == hashes[self.max_gap :]
            )
            triggers.append(start + np.flatnonzero(is_trigger))
        return np.concatenate(triggers)


def suffix_ranks(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the lexicographic ranks of the given row suffixes. Equal suffixes share the minimum rank.

    Suffixes are sorted eight bytes at a time, and only ties advance to the next pass. Rows are implicitly zero-padded.
    """
    width = table.shape[1]
    words = uint64_windows(np.pad(table, ((0, 0), (0, 8))).ravel())
    ranks = np.zeros(len(rows), np.int64)
    tied = np.arange(len(rows))
    for depth in range(0, width, 8):
        keys = words[
            rows[tied] * (width + 8) + np.minimum(columns[tied] + depth, width)
        ].byteswap()
        order = np.argsort(keys)
        order = order[np.argsort(ranks[tied[order]], kind="stable")]
        tied, positions = tied[order], np.arange(len(tied))
        is_group_start = group_starts(ranks[tied])
        is_subgroup_start = is_group_start | group_starts(keys[order])
        ranks[tied] += np.maximum.accumulate(
            positions * is_subgroup_start
        ) - np.maximum.accumulate(positions * is_group_start)
        tied = tied[~(is_subgroup_start & np.roll(is_subgroup_start, -1))]
    return ranks


def factorize_rows(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows, returning the first index of each distinct row and the code for every row."""
    table = np.ascontiguousarray(table)
    offsets = np.arange(len(table) + 1) * (table.nbytes // max(len(table), 1))
    codes = (
        to_binary_array(table.reshape(-1), offsets)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    return np.flatnonzero(group_starts(np.maximum.accumulate(codes))), codes


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each start offset."""
    words = uint64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = (
            hashes
            ^ (words[starts + offset] << np.uint64(8 * max(offset + 8 - length, 0)))
        ) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
