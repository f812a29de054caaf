"""Byte-level BPE encoding and decoding in batched merge rounds.

The distinct words in a block of texts are stored in one flat symbol array. Each round merges the lowest-ranked pair
in every word, looking up ranks with a vectorized binary search over the sorted merge rule keys. Windows of a word
that are too far apart to share a token merge their own lowest-ranked pairs in the same round.
"""

import json
import os
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from docfolio.llm.frames import with_block_results
from docfolio.llm.texts import (
    Texts,
    to_binary_array,
    group_starts,
    lengths_to_offsets,
    concat_ranges,
)

# The standard pre-tokenization pattern that byte-level tokenizers use to split text into words.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ByteBpe:
    """An array-backed byte-level BPE tokenizer. Each merge rule key packs the left and right symbol ids."""

    byte_ids: np.ndarray
    sorted_keys: np.ndarray
    key_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: Texts
    special_ids: dict[str, int]

    @classmethod
    def read(cls, path: str) -> "ByteBpe":
        """Load a byte-level BPE tokenizer from a JSON file in the ``tokenizers`` library format."""
        config = json.loads(resolve_tokenizer_path(path).read_bytes())
        _validate_byte_level_config(config)
        ids = config["model"]["vocab"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        left, right, merged = (
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in rules], np.int64)
            .reshape(-1, 3)
            .T
        )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        char_to_byte = _byte_alphabet()
        token_bytes = [b""] * (max([*ids.values(), *special_ids.values()]) + 1)
        for token, token_id in (ids | special_ids).items():
            token_bytes[token_id] = (
                token.encode()
                if token in special_ids
                else bytes(map(char_to_byte.get, token))
            )

        merge_ranks = np.full(len(token_bytes), -1)
        merge_ranks[merged] = np.arange(len(rules))
        if (
            np.maximum(merge_ranks[left], merge_ranks[right]) >= np.arange(len(rules))
        ).any():
            raise ValueError("A merge rule uses a symbol that a later rule makes.")

        # Append a sentinel larger than any pair key so that binary search always returns a valid index.
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        ranks = np.argsort(keys).astype(np.int32)
        byte_ids = np.array(
            [
                ids[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            np.int32,
        )
        return cls(
            byte_ids,
            keys[ranks],
            ranks,
            merged.astype(np.int32),
            Texts.of(pa.array(token_bytes)),
            special_ids,
        )

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words. Merges never cross word boundaries, and each special token is its own word."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        def split(text: str) -> list[str]:
            words = []
            for i, part in enumerate(special_pattern.split(text)):
                words += [part] if i % 2 else _pre_tokenize(part)
            return words

        return pa.array(
            [split(text or "") for text in texts.to_pylist()],
            pa.list_(pa.large_string()),
        )

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word."""
        return self._tokens(words)[1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self.pre_tokens(texts)
        dict_encoded = words.values.dictionary_encode()
        symbols, lengths = self._tokens(dict_encoded.dictionary)
        word_ids = dict_encoded.indices.to_numpy()
        tokens = symbols[
            concat_ranges(lengths_to_offsets(lengths)[word_ids], lengths[word_ids])
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths[word_ids])[words.offsets.to_numpy()], tokens
        )

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each slice ``tokens[offsets[i]:offsets[i + 1]]`` to a string."""
        is_known = (tokens >= 0) & (tokens < len(self.spellings))
        tokens = np.where(is_known, tokens, 0)
        lengths = np.diff(self.spellings.bounds)[tokens] * is_known
        data = self.spellings.data[
            concat_ranges(self.spellings.bounds[tokens], lengths)
        ]
        return [
            text.decode(errors="replace")
            for text in to_binary_array(
                data, lengths_to_offsets(lengths)[offsets]
            ).to_pylist()
        ]

    @cached_property
    def _longest_token(self) -> int:
        return np.diff(self.spellings.bounds).max()

    @cached_property
    def _may_join(self) -> np.ndarray:
        """Boolean lookup table of the byte pairs that are adjacent in at least one token."""
        table = np.zeros((256, 256), bool)
        pair_starts = concat_ranges(
            self.spellings.bounds[:-1],
            np.maximum(np.diff(self.spellings.bounds) - 1, 0),
        )
        table[
            self.spellings.data[pair_starts], self.spellings.data[pair_starts + 1]
        ] = True
        return table

    def _tokens(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words, returning a flat token array and the token count of each word.

        Words are first split between bytes that no token spans, so even very long words need few merge rounds.
        """
        utf8 = Texts.of(words)
        symbols = self.byte_ids[utf8.data]
        word_ids = np.repeat(np.arange(len(words)), np.diff(utf8.bounds))
        special = (
            pc.index_in(words, pa.array(list(self.special_ids), words.type))
            .fill_null(-1)
            .to_numpy()[word_ids]
        )
        symbols[special >= 0] = np.array(list(self.special_ids.values()), np.int32)[
            special[special >= 0]
        ]

        is_start = group_starts(word_ids)
        keep_mask = is_start | (special < 0)
        is_start[1:] |= ~self._may_join[utf8.data[:-1], utf8.data[1:]]
        tokens, segment_ids = self._merge(
            symbols[keep_mask], np.cumsum(is_start, dtype=np.int32)[keep_mask] - 1
        )
        return tokens[np.argsort(segment_ids, kind="stable")], np.bincount(
            word_ids[is_start][segment_ids], minlength=len(words)
        )

    def _merge(
        self, symbols: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word segment until no rule applies. Return the final symbols and their segment ids."""
        final_symbols = [symbols[:0]]
        final_segment_ids = [segment_ids[:0]]

        # ranks[i] is the merge rank of symbol i paired with the next symbol in the same segment.
        ranks = self._ranks(symbols, segment_ids, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(group_starts(segment_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks != NO_MERGE
            final_symbols.append(symbols[~is_active])
            final_segment_ids.append(segment_ids[~is_active])

            is_candidate = (ranks == self._lowest_nearby(ranks, segment_ids)) & (
                ranks != NO_MERGE
            )
            merge_indices = _select_non_overlapping_merges(
                np.flatnonzero(is_candidate), ranks
            )
            symbols[merge_indices] = self.merged_ids[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            ranks[merge_indices] = -1
            symbols = symbols[is_active]
            segment_ids = segment_ids[is_active]
            ranks = ranks[is_active]
            changed = np.flatnonzero((ranks < 0) | np.append(ranks[1:] < 0, False))
            ranks[changed] = self._ranks(symbols, segment_ids, changed)
        return np.concatenate(final_symbols), np.concatenate(final_segment_ids)

    def _lowest_nearby(self, ranks: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        """Return the minimum rank over each symbol's window and the two adjacent windows in the same segment.

        An earlier rule could only consume one of a pair's symbols through a token built from a lower-ranked pair, and
        no token exceeds the window size. A pair with this minimum rank is therefore guaranteed to merge.
        """
        is_window_start = group_starts(segment_ids)
        is_window_start[:: self._longest_token] = True
        starts = np.flatnonzero(is_window_start)
        window_min = np.minimum.reduceat(ranks, starts)
        is_segment_start = group_starts(segment_ids[starts])
        prev_min = np.where(is_segment_start, NO_MERGE, np.roll(window_min, 1))
        next_min = np.roll(np.where(is_segment_start, NO_MERGE, window_min), -1)
        return np.repeat(
            np.minimum.reduce([prev_min, window_min, next_min]),
            np.diff(starts, append=len(ranks)),
        )

    def _ranks(
        self, symbols: np.ndarray, segment_ids: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        next_idx = np.minimum(idx + 1, len(symbols) - 1)
        keys = symbols[idx].astype(np.int64) << 32 | symbols[next_idx]
        key_idx = np.searchsorted(self.sorted_keys, keys)
        has_rule = (
            (self.sorted_keys[key_idx] == keys)
            & (segment_ids[idx] == segment_ids[next_idx])
            & (next_idx > idx)
        )
        return np.where(has_rule, self.key_ranks[key_idx], NO_MERGE)


def resolve_tokenizer_path(path: str) -> Path:
    """Resolve a tokenizer file on the submitting machine. Relative paths resolve against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path)


def encode_texts(docs: DataFrame, bpe: ByteBpe, packed: bool = False) -> DataFrame:
    """Add a ``token_ids`` column: an array, or a binary of little-endian uint32 values if ``packed``.

    No special tokens are inserted, but a special token's text within a document is encoded as that token. Null and
    empty texts produce no tokens. Texts are never truncated, and identical pairs merge left to right. Rows are encoded
    independently, so null ids and duplicates pass through, and empty input produces empty output. An existing
    ``token_ids`` column is replaced and all other columns are preserved.
    """

    def encode_block(texts: pa.Array) -> pa.StructArray:
        ids = bpe.encode(texts)
        if packed:
            ids = to_binary_array(
                ids.values.to_numpy().astype("<u4"),
                4 * ids.offsets.to_numpy().astype(np.int64),
            )
        return pa.StructArray.from_arrays([ids], ["token_ids"])

    return with_block_results(
        docs,
        "text",
        encode_block,
        "token_ids binary" if packed else "token_ids array<int>",
    )


def decode_tokens(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` (array or packed binary) into a ``decoded`` string column.

    A null ``token_ids`` decodes to an empty string. Unknown and null tokens are skipped, and invalid UTF-8 becomes
    U+FFFD. An existing ``decoded`` column is replaced and all other columns are preserved.
    """

    def decode_block(ids: pa.Array) -> list[tuple]:
        if pa.types.is_nested(ids.type):
            tokens = ids.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(ids).fill_null(0).to_numpy()
            )
        else:
            packed = Texts.of(ids)
            tokens, offsets = packed.data.view("<u4"), packed.bounds // 4
        return [(text,) for text in bpe.decode(tokens, offsets)]

    return with_block_results(df, "token_ids", decode_block, "decoded string")


def _pre_tokenize(text: str) -> list[str]:
    """Split text into words.

    Regex engines disagree on the newest Unicode characters, so text containing any falls back to the ``tokenizers``
    pre-tokenizer.
    """
    if text.isascii() or all(
        unicodedata.category(character) != "Cn" for character in set(text)
    ):
        return PRE_TOKEN_PATTERN.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _select_non_overlapping_merges(
    positions: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Select every other position in each consecutive run, so that "aaa" merges to "aa" and "a".

    A run is deferred if its identical pairs start further left, since those determine which of its positions merge.
    """
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(group_starts(positions - indices), indices, 0)
    )
    return positions[
        ((indices - run_starts) % 2 == 0)
        & (ranks[positions[run_starts] - 1] != ranks[positions])
    ]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest are assigned from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "Only byte-level BPE with the standard word pattern is supported."
        )
    if any(unsupported_options):
        raise ValueError(
            "Normalisers, prefix spaces, word affixes, dropout and stripping tokens are not supported."
        )
