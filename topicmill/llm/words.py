"""Hashing the words of many texts at once, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on about this much text at a time, which bounds their memory and suits the processor's caches.
CHUNK_BYTES = 1 << 18

_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)
# A character of a script that is written without spaces, or a non-ASCII one that belongs to no word.
_CJK_OR_SYMBOL_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = values + GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into consecutive runs whose ``sizes``, but for each run's last, add up to under ``limit``."""
    run_numbers = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(run_numbers, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def chunk_texts(
    texts: pa.Array, limit: int = CHUNK_BYTES, overhead: int = 64
) -> Iterator[slice]:
    """Runs of whole texts of about ``limit`` bytes, where each text counts ``overhead`` bytes more than it has."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + overhead, limit)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive items of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, k) with k below ``counts[i]``, in order."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - sizes_to_offsets(counts)[owners]


def eight_byte_windows(data: bytes) -> np.ndarray:
    """For every position, the eight bytes from there as one number; zeros follow the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


@dataclass(frozen=True)
class HashSequences:
    """A sequence of 64-bit hashes per text: those of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def from_each_position(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For every position, a hash of the next ``n`` values of its text, and whether there are that many."""
        remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.values)
        )
        combined = self.values.copy()
        for step in range(1, n):
            combined *= GOLDEN_RATIO
            combined[:-step] += self.values[step:] * (remaining[:-step] > step)
        return mix64(combined), remaining >= n

    def select(self, values: np.ndarray, keep: np.ndarray) -> HashSequences:
        """Other ``values`` for the same positions, of which only those marked in ``keep`` stay."""
        return HashSequences(values[keep], sizes_to_offsets(keep)[self.offsets])

    def ngrams(self, n: int) -> HashSequences:
        return self.select(*self.from_each_position(n))

    def shingles(self, n: int) -> HashSequences:
        """Like :meth:`ngrams`, but a text of 1 to ``n - 1`` values has one shingle, which holds them all."""
        values, keep = self.from_each_position(n)
        keep[self.offsets[:-1][self.counts > 0]] = True
        return self.select(values, keep)

    def earlier_copies(self) -> np.ndarray:
        """For every value, how often it has occurred before in its text."""
        keys = self.values + np.repeat(
            mix64(np.arange(len(self.offsets) - 1, dtype=np.uint64)), self.counts
        )
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        repeated = np.zeros(len(keys), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        places = np.flatnonzero(repeated)
        places = places[np.argsort(keys[places], kind="stable")]
        copies = np.zeros(len(keys), np.int64)
        copies[places] = np.arange(len(places)) - np.searchsorted(
            keys[places], keys[places]
        )
        return copies


def hash_whitespace_words(texts: pa.Array) -> HashSequences:
    """The runs of characters between ASCII white space."""
    return _hash_words(texts, _NON_SPACE_TABLE)


def hash_normalized_words(texts: pa.Array) -> HashSequences:
    """The lower-cased runs of letters and digits. Each Chinese or Japanese character counts as a word."""
    return _hash_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _CJK_OR_SYMBOL_PATTERN, r" \1 "
        ),
        _ALPHANUMERIC_TABLE,
    )


def _hash_words(texts: pa.Array, in_word: bytes) -> HashSequences:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b""])
    inside = np.frombuffer(data.translate(in_word), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in encoded])
    )

    windows = eight_byte_windows(data)

    def eight_bytes(first: np.ndarray, available: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(available, 8)).view(np.uint64)
        return mix64(
            (windows[first] << unused_bits) + available.view(np.uint64) * GOLDEN_RATIO
        )

    values = eight_bytes(starts, lengths)
    word, part = expand_counts((lengths - 1) // 8)
    np.add.at(
        values,
        word,
        eight_bytes(starts[word] + 8 * (part + 1), lengths[word] - 8 * (part + 1)),
    )
    return HashSequences(values, offsets)
