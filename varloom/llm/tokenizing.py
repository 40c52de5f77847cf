"""Batch tokenization that caches token ids so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from varloom.llm.words import concat_bytes

MAX_CACHED_WORDS = 600_000
"""A task clears its cache once it exceeds this many words."""

_WORD_BATCH_SIZE = 500

# A byte-level BPE never merges across the start of a space that precedes a word, or across the end
# of a letter that precedes a delimiter. The UTF-8 lead bytes C2 and E1 to E3 may begin whitespace.
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_DELIMITER = bytes(chr(byte) in "\n.,;:!?" for byte in range(256))
_IS_WORD_START = bytes(
    bytes([byte]).isalnum() or (byte > 0xC2 and not 0xE1 <= byte <= 0xE3)
    for byte in range(256)
)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Vocabulary:
    """A tokenizer definition and the precomputed metadata that tasks need."""

    def __init__(self, path: str, largest_id: int = 0):
        self.definition = Path(path).read_bytes()
        self.by_words = _is_plain_byte_level_bpe(json.loads(self.definition))
        token_to_id = Tokenizer.from_buffer(self.definition).get_vocab()
        self.token_bytes = np.zeros(max(token_to_id.values()) + 1, dtype=np.int32)
        self.token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self.dtype = np.dtype(
            "<u2" if max(largest_id, *token_to_id.values()) < 1 << 16 else "<u4"
        )


class BatchEncoder:
    """Produces the same ids as running `tokenizers` on whole texts, several times faster."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs a task on every core; a thread pool in each would only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_buffer(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = _to_binary_array([])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's ids, without special tokens, as bytes in the vocabulary's `dtype`."""
        if not self._vocabulary.by_words:
            return [ids.tobytes() for ids in self._encode_each(texts.to_pylist())]
        data, offsets = concat_bytes(texts)
        is_boundary = _find_token_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _split_at_offsets(data, boundaries).dictionary_encode()
        ids, word_offsets = concat_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return [
            ids[start:end]
            for start, end in pairwise(
                word_offsets[np.searchsorted(boundaries, offsets)]
            )
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_CACHED_WORDS:
            self._words = self._ids = _to_binary_array([])
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        at_boundary = _starts_at_token_boundary(words)
        for mask, encode in (
            (at_boundary, self._encode_joined),
            (~at_boundary, self._encode_apart),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = np.arange(len(misses)) + len(self._words)
            batches = map(
                words.take,
                np.split(
                    misses, range(_WORD_BATCH_SIZE, len(misses), _WORD_BATCH_SIZE)
                ),
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays([self._ids, *map(encode, batches)])
        return self._ids.take(cache_indices)

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_pylist()
        return _to_binary_array([ids.tobytes() for ids in self._encode_each(texts)])

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode words that start at a token boundary as one string to reduce tokenizer calls."""
        data, offsets = concat_bytes(words)
        (ids,) = self._encode_each([data.decode()])
        token_ends = np.cumsum(self._vocabulary.token_bytes[ids])
        return _split_at_offsets(
            ids.tobytes(), ids.itemsize * np.searchsorted(token_ends, offsets, "right")
        )

    def _encode_each(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, self._vocabulary.dtype) for encoding in encodings
        ]


def _to_binary_array(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary())


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _starts_at_token_boundary(words: pa.Array) -> np.ndarray:
    """Return a mask of the words that start at a token boundary regardless of preceding text."""
    data, offsets = concat_bytes(words)
    return _find_spaces_before_words(data)[offsets[:-1]] & (np.diff(offsets) > 1)


def _find_spaces_before_words(data: bytes) -> np.ndarray:
    mask = np.zeros(len(data) + 1, dtype=bool)
    is_word_start = np.frombuffer(data.translate(_IS_WORD_START), dtype=bool)
    mask[:-2] = (np.frombuffer(data, np.uint8)[:-1] == 0x20) & is_word_start[1:]
    return mask


def _find_token_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets, from 0 through `len(data)`, that no token can span."""
    is_letter, is_delimiter = (
        np.frombuffer(data.translate(table), dtype=bool)
        for table in (_IS_LETTER, _IS_DELIMITER)
    )
    is_boundary = _find_spaces_before_words(data)
    is_boundary[1:-1] |= is_letter[:-1] & is_delimiter[1:]
    return is_boundary


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check whether a tokenizer is a plain byte-level BPE, as `_find_token_boundaries` assumes."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_unsplittable_token, definition.get("added_tokens", ())))
    )


def _is_unsplittable_token(token: dict) -> bool:
    content = token["content"]
    is_bracketed = (
        content.isascii() and content.startswith("<") and content.endswith(">")
    )
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        is_bracketed
        and not is_context_sensitive
        and not _find_token_boundaries(content.encode()).any()
    )
