"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np

from varloom.llm.words import rolling_hashes

_FIRST_SEARCH_LENGTH = 32

Match = tuple[int, int, int]


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Match]:
    """Return the (pattern start, text start, length) tiles shared by two arrays of token hashes.

    Repeatedly marks the longest common run of unmarked tokens in both arrays until no run of at
    least `min_match` tokens remains. Ties are broken by earliest pattern start, then text start.
    Long runs are searched first, and the search length is halved once they are exhausted.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = 2 * max(_FIRST_SEARCH_LENGTH, min_match)
    while search_length > min_match and pattern_unmarked.sum() >= min_match:
        search_length = max(search_length // 2, min_match)
        queue = _find_maximal_matches(
            pattern, pattern_unmarked, text, text_unmarked, search_length
        )
        while queue:
            neg_length, p, t = heapq.heappop(queue)
            unmarked = (
                pattern_unmarked[p : p - neg_length] & text_unmarked[t : t - neg_length]
            )
            if unmarked.all():
                pattern_unmarked[p : p - neg_length] = text_unmarked[
                    t : t - neg_length
                ] = False
                tiles.append((p, t, -neg_length))
                continue
            edges = np.flatnonzero(
                np.diff(unmarked, prepend=False, append=False)
            ).tolist()
            for start, end in zip(edges[::2], edges[1::2]):
                if end - start >= search_length:
                    heapq.heappush(queue, (start - end, p + start, t + start))
    return tiles


def _find_maximal_matches(
    pattern: np.ndarray,
    pattern_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    min_length: int,
) -> list[Match]:
    """Return a heap of the unmarked common runs with at least `min_length` tokens.

    Each entry is (-length, pattern start, text start).
    """
    starts_by_hash = defaultdict(list)
    for p, window_hash in _hash_unmarked_windows(pattern, pattern_unmarked, min_length):
        starts_by_hash[window_hash].append(p)
    matches = []
    for t, window_hash in _hash_unmarked_windows(text, text_unmarked, min_length):
        for p in starts_by_hash.get(window_hash, ()):
            prev_unmarked = p and t and pattern_unmarked[p - 1] and text_unmarked[t - 1]
            if prev_unmarked and pattern[p - 1] == text[t - 1]:
                continue
            max_length = min(len(pattern) - p, len(text) - t)
            p_slice = slice(p, p + max_length)
            t_slice = slice(t, t + max_length)
            is_match = (
                (pattern[p_slice] == text[t_slice])
                & pattern_unmarked[p_slice]
                & text_unmarked[t_slice]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= min_length:
                matches.append((-length, p, t))
    heapq.heapify(matches)
    return matches


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, width: int
) -> list[tuple[int, int]]:
    marked_cumsum = np.concatenate([[0], np.cumsum(~unmarked)])
    starts = np.flatnonzero(marked_cumsum[width:] == marked_cumsum[:-width])
    return list(zip(starts.tolist(), rolling_hashes(tokens, width)[starts].tolist()))
