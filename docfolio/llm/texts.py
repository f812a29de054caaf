"""Vectorised text processing over a contiguous buffer of UTF-8 bytes."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text that a task processes at a time. Longer texts are never split.
BLOCK_BYTES = 4 * 2**20

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def classify(self, class_table: bytes) -> np.ndarray:
        """Map each byte to its class using a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(class_table), np.uint8)

    def runs(self, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of one nonzero byte class, split at text boundaries."""
        byte_classes = self.classify(class_table)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_nonzero_class = byte_classes[boundaries[:-1]] != 0
        return boundaries[:-1][is_nonzero_class], boundaries[1:][is_nonzero_class]

    def number(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode byte spans given in ascending order, returning the indices and the dictionary."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        encoded = (
            to_binary_array(self.data, offsets)
            .take(np.arange(0, 2 * len(starts), 2))
            .dictionary_encode()
        )
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the sorted byte positions fall within each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the sorted byte positions."""
        return np.repeat(np.arange(len(self)), self.count(positions))


def iter_block_slices(values: pa.Array) -> Iterator[slice]:
    """Split a text or list column into consecutive slices of about ``BLOCK_BYTES`` bytes or elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    lengths = lengths.fill_null(0).to_numpy().astype(np.int64)
    _, block_starts = np.unique(
        (np.cumsum(lengths) - lengths) // BLOCK_BYTES, return_index=True
    )
    return (
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(values)])
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return is_first
