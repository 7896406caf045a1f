"""Vectorized word hashing, lookup and caching for batches of texts."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.tasks import BATCH_BYTES, SLICE_BYTES, sizes_to_offsets

# Unicode blocks of scripts written without spaces: Thai and Lao, kana, and Han.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x323B0),
)
_CODE_POINT_LIMIT = 0x323B0
_HASH_BASE = 0x9E3779B97F4A7C15
# Each lookup scans the whole word cache, so use large slices to amortize the cost.
CACHE_SLICE_BYTES = BATCH_BYTES + 2 * SLICE_BYTES


def mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than ``np.unique`` on high-cardinality input."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and element offsets of a string or binary array."""
    _, offsets_buffer, data_buffer = (
        values := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and element offsets. Inverse of ``to_raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


@dataclass(frozen=True)
class HashedWords:
    """64-bit word hashes for a batch of texts. Text i spans ``hashes[offsets[i]:offsets[i + 1]]``.

    A word is a case-insensitive run of letters, marks and digits. In scripts without spaces, each
    character is a word. For each length in ``stem_lengths``, ``stems`` holds the indices of the words
    that exceed it and the hashes of those words truncated to that length.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    stems: Sequence[tuple[np.ndarray, np.ndarray]] = ()

    @classmethod
    def of(cls, texts: pa.Array, stem_lengths: Sequence[int] = ()) -> HashedWords:
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        letters = _letter_table().take(code_points)
        in_word = letters != 0
        in_spaced_script = letters > 0
        continues_word = in_spaced_script[1:] & in_spaced_script[:-1]
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        # Polynomial rolling hash: each word's hash is derived from the difference of two prefix hashes.
        powers, inverse_powers = _get_powers(len(code_points))
        prefix_hashes = np.cumsum(letters.view(np.uint32) * powers)

        def hash_spans(span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
            return mix(
                (prefix_hashes[span_ends] - prefix_hashes[span_starts])
                * inverse_powers[span_starts]
            )

        def hash_stems(length: int) -> tuple[np.ndarray, np.ndarray]:
            stem_starts = starts[word_indices := np.flatnonzero(ends - starts > length)]
            return word_indices, hash_spans(stem_starts, stem_starts + length)

        offsets = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in strings])
        )
        return cls(
            hash_spans(starts, ends), offsets, list(map(hash_stems, stem_lengths))
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def grams(self, *steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-word index and hash of each n-gram that lies within a single text.

        ``steps`` are the offsets of the remaining words from the first. No steps gives unigrams,
        ``1, 2`` gives trigrams, and ``2`` gives skip-grams with a one-word gap.
        """
        max_step = max(steps, default=0)
        count = max(len(self.hashes) - max_step, 0)
        hashes = self.hashes[:count]
        for step in steps:
            hashes = (
                hashes * np.uint64(_HASH_BASE + 2 * step)
                + self.hashes[step : step + count]
            )
        starts = np.flatnonzero(
            self.owners[:count] == self.owners[max_step : max_step + count]
        )
        return starts, hashes[starts]


class HashIndex:
    """A binary search index over ascending ``keys``. A prefilter on the leading bits rejects most misses."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        prefix_bits = min(len(keys).bit_length() + 6, 25)
        self._shift = 8 * keys.itemsize - prefix_bits
        self._leads = np.zeros(1 << prefix_bits, bool)
        self._leads[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes`` and the first position of each in ``keys``."""
        candidates = np.flatnonzero(self._leads[hashes >> self._shift])
        positions = np.searchsorted(self.keys, hashes[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]


@cache
def _letter_table() -> np.ndarray:
    """Map each code point to its lowercase form, negated for unspaced scripts, or to 0 for non-word characters."""
    table = np.zeros(sys.maxunicode + 1, np.int32)
    table[:_CODE_POINT_LIMIT] = [
        (
            ord(char.casefold()[0] if len(char.casefold()) == 1 else char.lower()[0])
            if unicodedata.category(char)[0] in "LMN"
            else 0
        )
        for char in map(chr, range(_CODE_POINT_LIMIT))
    ]
    for start, end in _UNSPACED_SCRIPT_RANGES:
        table[start:end] *= -1
    return table


def _get_powers(count: int) -> np.ndarray:
    return (
        _slice_powers()[:, :count]
        if count <= 2 * SLICE_BYTES
        else _compute_powers(count)
    )


@cache
def _slice_powers() -> np.ndarray:
    return _compute_powers(2 * SLICE_BYTES)


def _compute_powers(count: int) -> np.ndarray:
    bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64)
    return np.cumprod(np.broadcast_to(bases, (2, count)), axis=1)


class WordCache:
    """An LRU cache from words to byte strings that calls ``encode`` only on distinct cache misses.

    Entries are stored in Arrow arrays. Once these exceed ``budget_bytes``, the least recently used
    words are evicted. Eviction affects performance but never the result.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], budget_bytes: int = 40 << 20
    ) -> None:
        self._translate = encode
        self._budget_bytes = budget_bytes
        self._words = pa.array([], pa.large_string())
        self._codes = pa.array([], pa.large_binary())
        self._ages = np.zeros(0, np.int32)

    def look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.cast(pa.large_string()).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        cache_to_distinct = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cache_to_distinct >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[cache_to_distinct[hits]] = hits
        self._ages += 1
        self._ages[hits] = 0
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(distinct_words.take(misses))
        codes = self._codes.take(cache_indices).take(dict_encoded.indices)
        if self._words.nbytes + self._codes.nbytes > self._budget_bytes:
            self._forget_a_quarter()
        return codes

    def _learn(self, words: pa.Array) -> None:
        codes = self._translate(words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, words])
        self._codes = pa.concat_arrays([self._codes, codes.cast(pa.large_binary())])
        self._ages = np.concatenate([self._ages, np.zeros(len(words), np.int32)])

    def _forget_a_quarter(self) -> None:
        keep_fraction = (
            0.75 * self._budget_bytes / (self._words.nbytes + self._codes.nbytes)
        )
        keep_indices = np.sort(
            np.argsort(self._ages, kind="stable")[
                : int(keep_fraction * len(self._ages))
            ]
        )
        self._words, self._codes = self._words.take(keep_indices), self._codes.take(
            keep_indices
        )
        self._ages = self._ages[keep_indices]
