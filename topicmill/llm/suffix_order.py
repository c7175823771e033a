"""Suffix sorting by prefix-free parsing (Boucher et al. 2019), within a single task.

A *trigger* is a fixed-length string whose minimum rolling hash is at its start or end. Unlike triggers selected
by a hash modulus, these have a bounded gap in any text. A *phrase* spans from one trigger to the end of the next.
Phrase suffixes that contain only the closing trigger form a prefix-free set, so the suffixes of the corpus are
ordered first by that phrase suffix and then by the sequence of phrases that follows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmill.llm.words import (
    GOLDEN_RATIO,
    eight_byte_windows,
    expand_counts,
    sizes_to_offsets,
)

HASHED_BYTES = 8


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser that guarantees a complete trigger in every string of ``min_length`` bytes."""

    min_length: int

    def __post_init__(self):
        if self.min_length <= HASHED_BYTES:
            raise ValueError(f"min_length must be above {HASHED_BYTES}")

    @property
    def longest_gap(self) -> int:
        return (self.min_length - HASHED_BYTES + 1) // 2

    @property
    def trigger_length(self) -> int:
        return self.longest_gap + HASHED_BYTES

    def triggers(
        self, data: bytes, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trigger's text index and start position in ``data``, which ``boundaries`` splits into texts."""
        gap = self.longest_gap
        hashes = ((eight_byte_windows(data) * GOLDEN_RATIO) >> 32).astype(np.uint32)
        window_min, span = hashes, 0
        while span < gap:
            step = min(span + 1, gap - span)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            span = span + step
        positions = np.flatnonzero(
            (hashes[:-gap] == window_min) | (hashes[gap:] == window_min)
        )
        text_ids = np.searchsorted(boundaries, positions, "right") - 1
        in_bounds = positions + self.trigger_length <= boundaries[text_ids + 1]
        return text_ids[in_bounds], positions[in_bounds]

    def repeated_suffixes(
        self, excerpts: list[bytes], trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (excerpt index, offset) pairs whose next ``min_length`` bytes match another pair's.

        An excerpt is a phrase plus the text after it; ``trigger_offsets`` gives the start of each phrase's closing
        trigger. Only suffixes that start at or before that trigger and are long enough are considered.
        """
        data = b"".join(excerpts)
        boundaries = sizes_to_offsets([len(excerpt) for excerpt in excerpts])
        trigger_starts = boundaries[:-1] + trigger_offsets
        continuations = slices(data, trigger_starts, boundaries[1:])
        parse_order = self._parse_order(continuations)
        parse_rank = np.argsort(parse_order)
        lcp = self._common_prefixes([continuations[i] for i in parse_order])

        # Prune suffixes that cannot match ``min_length`` bytes even with the best-matching continuation.
        max_lcp = np.maximum(lcp, np.append(lcp[1:], 0))[parse_rank]
        excerpt_ids, offsets = expand_counts(
            np.maximum(trigger_offsets + max_lcp - self.min_length + 1, 0)
        )
        before_trigger = trigger_offsets[excerpt_ids] - offsets
        phrases = slices(data, boundaries[:-1], trigger_starts + self.trigger_length)
        dictionary_rank = _dictionary_suffix_ranks(phrases, excerpt_ids, offsets)

        corpus_order = np.argsort(
            dictionary_rank * len(excerpts) + parse_rank[excerpt_ids]
        )
        left, right = corpus_order[:-1], corpus_order[1:]
        same_phrase_suffix = dictionary_rank[left] == dictionary_rank[right]
        left = left[same_phrase_suffix]
        right = right[same_phrase_suffix]
        after_trigger = _range_minima(
            lcp, parse_rank[excerpt_ids[left]] + 1, parse_rank[excerpt_ids[right]] + 1
        )
        long_enough = before_trigger[left] + after_trigger >= self.min_length
        is_repeated = np.zeros(len(excerpt_ids), bool)
        is_repeated[left[long_enough]] = is_repeated[right[long_enough]] = True
        return excerpt_ids[is_repeated], offsets[is_repeated]

    def border_suffixes(
        self, excerpts: list[bytes], trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return representative (excerpt index, offset) pairs for all suffixes that could repeat outside this range.

        The input is a contiguous range of excerpts sorted by continuation, the text from the trigger onward. A
        continuation's common prefix with one outside the range is never longer than with the range's first or last.
        Each dictionary suffix therefore has at most one string of ``min_length`` bytes that can match across the
        lower boundary, and one across the upper.
        """
        phrases = [
            excerpt[: offset + self.trigger_length]
            for excerpt, offset in zip(excerpts, trigger_offsets.tolist())
        ]
        continuations = [
            excerpt[offset:]
            for excerpt, offset in zip(excerpts, trigger_offsets.tolist())
        ]
        lcp = self._common_prefixes(continuations)[1:]
        candidates = []
        lcp_with_first = np.minimum.accumulate(np.append(len(continuations[0]), lcp))
        lcp_with_last = np.minimum.accumulate(
            np.append(len(continuations[-1]), lcp[::-1])
        )[::-1]
        for boundary_lcp in lcp_with_first, lcp_with_last:
            suffixes = np.stack(
                expand_counts(
                    np.maximum(trigger_offsets + boundary_lcp - self.min_length + 1, 0)
                )
            )
            candidates.append(
                suffixes[
                    :,
                    np.unique(
                        _dictionary_suffix_ranks(phrases, *suffixes), return_index=True
                    )[1],
                ]
            )
        return tuple(np.unique(np.hstack(candidates), axis=1))

    def _parse_order(self, continuations: list[bytes]) -> np.ndarray:
        """Return the suffix array of the parse, sorting texts that start with a trigger by their phrase ranks."""
        data = b"".join(continuations)
        boundaries = sizes_to_offsets([len(text) for text in continuations])
        text_ids, starts = self.triggers(data, boundaries)
        stops = np.minimum(
            np.append(starts[1:], len(data)) + self.trigger_length,
            boundaries[text_ids + 1],
        )
        parse = _lexicographic_ranks(slices(data, starts, stops)).astype(">u4")
        parse_offsets = 4 * np.searchsorted(text_ids, np.arange(len(continuations) + 1))
        return np.argsort(
            _lexicographic_ranks(
                slices(parse.tobytes(), parse_offsets[:-1], parse_offsets[1:])
            )
        )

    def _common_prefixes(self, sorted_strings: list[bytes]) -> np.ndarray:
        """Return the longest common prefix (LCP) array. Strings must be at most ``min_length`` bytes long."""
        width = self.min_length + 1
        lengths = np.array([len(string) for string in sorted_strings])
        byte_matrix = (
            np.array(sorted_strings, f"S{width}").view(np.uint8).reshape(-1, width)
        )
        mismatches = byte_matrix[1:] != byte_matrix[:-1]
        mismatches[:, -1] = True
        return np.append(
            0, np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
        )


def slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]


def _lexicographic_ranks(strings: list[bytes]) -> np.ndarray:
    """Return zero-based dense ranks in lexicographic order."""
    return (
        pc.rank(pa.array(strings, pa.binary()), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
        - 1
    )


def _dictionary_suffix_ranks(
    phrases: list[bytes], phrase_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return ranks in the dictionary's suffix array, deduplicating suffixes of repeated phrases before sorting."""
    width = offsets.max(initial=0) + 1
    _, first, inverse = np.unique(
        _lexicographic_ranks(phrases)[phrase_ids] * width + offsets,
        return_index=True,
        return_inverse=True,
    )
    return _lexicographic_ranks(
        [
            phrases[i][start:]
            for i, start in zip(phrase_ids[first].tolist(), offsets[first].tolist())
        ]
    )[inverse]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return ``min(values[start:stop])`` for each non-empty range, using sparse-table doubling."""
    minima, width = values[starts], 1
    while (pending := np.flatnonzero(stops - starts > width)).size:
        minima[pending] = np.minimum(
            values[starts[pending]], values[stops[pending] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
