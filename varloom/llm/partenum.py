"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Within a band of set sizes, a Jaccard threshold allows two sets to differ in at most `k` shingles.
The hashed shingle domain is partitioned into more than `k / 2` groups, so some group contains at
most one difference. Each group is split into three parts, and every subset of two parts yields a
signature: a hash of the set's shingles in those parts. Both sets have the same signature for the
subset that excludes the difference.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from varloom.llm.words import Words, mix64, rolling_hashes

PARTS = 3
SKETCH_WORDS = 16

_SUBSETS = np.array(list(combinations(range(PARTS), PARTS - 1)))
_BAND_LIMITS = [math.ceil(1.5**band) for band in range(60)]


class PartEnum:
    """The signature scheme for a given shingle width and Jaccard threshold."""

    def __init__(self, shingle_words: int, threshold: Fraction):
        if shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        self.shingle_words = shingle_words
        self.share = threshold
        self._slot_seeds: dict[int, np.ndarray] = {}

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = Words.between_spaces(texts)
        word_hashes = words.hashes()
        shingle_hashes = rolling_hashes(word_hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(shingle_hashes[start : end - self.shingle_words + 1])
                sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
            else:
                sets.append(rolling_hashes(word_hashes[start:end], max(end - start, 1)))
        return sets

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return (
            overlap * self.share.denominator
            >= (len(a) + len(b) - overlap) * self.share.numerator
        )

    def reaches(self, size: int) -> dict[int, int]:
        """Return the maximum Hamming distance per band where a set can have non-identical matches.

        A pair is compared in the band of its smaller set.
        """
        num = self.share.numerator
        denom = self.share.denominator
        size_band = bisect_left(_BAND_LIMITS, size)
        lower_bands = range(
            bisect_left(_BAND_LIMITS, -(-size * num // denom)), size_band
        )
        max_distances = {
            b: (size + _BAND_LIMITS[b]) * (denom - num) // (denom + num)
            for b in lower_bands
        }
        max_distances[size_band] = size * (denom - num) // num
        return {band: distance for band, distance in max_distances.items() if distance}

    def groups(self, band: int) -> int:
        """Return a band's group count, set above the minimum so matches share many signatures."""
        num = self.share.numerator
        denom = self.share.denominator
        return math.ceil(0.65 * _BAND_LIMITS[band] * (denom - num) / num) + 4

    def must_share(self, size: int) -> int | None:
        """Return the minimum signature overlap with a non-identical match, if one is possible."""
        min_overlaps = (
            2 * self.groups(band) - distance
            for band, distance in self.reaches(size).items()
        )
        return min(min_overlaps, default=None)

    def signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Compute a set's signatures for a band, ordered by group."""
        num_slots = self.groups(band) * PARTS
        if band not in self._slot_seeds:
            self._slot_seeds[band] = mix64(
                np.arange(num_slots, dtype=np.uint64) + (band + 1 << 40)
            )
        part_hashes = np.zeros(num_slots, dtype=np.uint64)
        np.add.at(
            part_hashes, (shingles % np.uint64(num_slots)).view(np.int64), shingles
        )
        subset_hashes = sum(
            part_hashes.reshape(-1, PARTS)[:, members] for members in _SUBSETS.T
        )
        return subset_hashes.ravel() + self._slot_seeds[band]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a 1,024-bit parity sketch. Sketch Hamming distance is a lower bound on the sets'."""
    num_bits = 64 * SKETCH_WORDS
    counts = np.bincount(
        (shingles % np.uint64(num_bits)).view(np.int64), minlength=num_bits
    )
    return np.packbits(counts % 2).view(np.uint64)
