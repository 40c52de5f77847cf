"""Splitting a batch of texts into hashed words inside a task, without a loop over the words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
"""How much text is worked on at once. Memory follows this, or the longest single text."""

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole rows that hold about `size` bytes each."""
    if len(texts):
        lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
        yield from (slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(texts)]))


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of non-null values end to end, and the offsets that separate them."""
    values = texts.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of integers with these starts and lengths, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(lists: list[np.ndarray]) -> pa.ListArray:
    """One or more arrays of 64-bit hashes as a column of type array<bigint>."""
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(lists).view(np.int64))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of `width` consecutive words."""
    count = max(len(hashes) - width + 1, 0)
    windows = np.zeros(count, dtype=np.uint64)
    for step in range(width):
        windows *= _HASH_BASE
        windows += hashes[step : step + count]
    return mix64(windows)


class Words:
    """The words of several texts, end to end. Text `i` has those from `bounds[i]` on."""

    def __init__(self, texts: pa.Array, word_bytes: bytes):
        data, offsets = concat_bytes(texts)
        inside = np.frombuffer(data.translate(word_bytes), dtype=bool)
        continued = np.zeros(len(data) + 1, dtype=bool)
        continued[1:-1] = inside[:-1] & inside[1:]
        continued[offsets] = False
        self._starts = np.flatnonzero(inside & ~continued[:-1])
        self._lengths = np.flatnonzero(inside & ~continued[1:]) + 1 - self._starts
        self._eight_bytes_at = np.ndarray(
            len(data) + 1, "<u8", data + bytes(8), strides=(1,)
        )
        self.bounds = np.searchsorted(self._starts, offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Runs of anything but ASCII white space, with A-Z lower-cased."""
        return cls(pc.ascii_lower(texts), _NOT_SPACE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Runs of letters, marks and digits of any script, lower-cased."""
        plain = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
        return cls(pc.utf8_lower(plain), _ALPHANUMERIC)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each whole word, or of its first bytes."""
        lengths = (
            self._lengths
            if first_bytes is None
            else np.minimum(self._lengths, first_bytes)
        )
        hashes = self._hash_chunks(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        further = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, further)
        skipped = 8 * concat_ranges(np.ones_like(further), further)
        tails = self._hash_chunks(self._starts[word] + skipped, lengths[word] - skipped)
        np.add.at(hashes, word, tails)
        return hashes

    def _hash_chunks(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = (
            self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return mix64(chunks + remaining.astype(np.uint64) * _HASH_BASE)
