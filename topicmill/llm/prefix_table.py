"""Byte-pair encoding (BPE) by dynamic programming over prefixes, run locally within a task.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is compatible: running BPE
on the pair's characters reproduces the same two pieces. Each prefix therefore has a unique last piece. An
Aho-Corasick automaton finds the candidates ending at that position, and the one compatible with the preceding
piece is stored in a table. Backtracking through the table yields the ids, in linear time for any word length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from topicmill.llm.words import GOLDEN_RATIO, sizes_to_offsets

SPACE_MARK = "▁"

# Words are processed as a vectorized batch, one character per step, until fewer than this many remain.
_MIN_WORDS_TO_VECTORIZE = 32
_NO_MERGE = float("-inf")


class PrefixEncoder:
    """SentencePiece-compatible BPE encoder that uses the library's vocabulary, scores and normalization.

    The unknown-piece id is the "no piece" sentinel, used at the start of a word and for byte-fallback characters.
    """

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        all_ids = range(processor.get_piece_size())
        self._none = processor.unk_id()
        self._pieces = [
            (
                ""
                if any(check(i) for check in special_checks)
                else processor.id_to_piece(i)
            )
            for i in all_ids
        ]
        self._ids = {piece: i for i, piece in enumerate(self._pieces) if piece}
        self._scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._lengths = np.array([len(piece) or 1 for piece in self._pieces])
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._ids
        )

        # Each automaton state is a prefix of a piece. Its matches are linked from longest suffix to shortest.
        self._prefixes = sorted(
            {piece[:stop] for piece in self._ids for stop in range(len(piece) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self._longest_match = np.array(
            [
                _longest_suffix(prefix, self._ids, self._none)
                for prefix in self._prefixes
            ]
        )
        self._next_match = np.array(
            [
                _longest_suffix(piece[1:], self._ids, self._none)
                for piece in self._pieces
            ]
        )
        self._advance = _MemoCache(
            lambda state, code: _longest_suffix(
                self._prefixes[state] + chr(code), self._states, 0
            )
        )
        self._compatible = _MemoCache(self._stay_apart)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids for each text, encoding each distinct word in the batch only once."""
        words, text_offsets = self._split(texts)
        distinct = words.dictionary_encode()
        ids = self._encode_words(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def check_model(self) -> None:
        """Validate the encoder against SentencePiece on concatenated vocabulary pieces and unknown characters."""
        probe = [
            "".join(self._pieces[:1000] + self._pieces[::20]) + "\U000e0041\U000e0042"
        ]
        if self.encode(probe).to_pylist() != self.library.encode(probe, num_threads=1):
            raise ValueError(
                "only BPE models with byte fallback and without user-defined pieces are supported"
            )

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the normalized words and each text's offset into them.

        Texts are split before each run of spaces, unless the vocabulary has a piece that spans words.
        """
        encoded = [self.library.normalize(text).encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in encoded])
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            first, second, third = SPACE_MARK.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[space_offsets[np.diff(space_offsets, prepend=-4) > 3]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.int32
        )
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        last_ids = self._last_pieces(code_points, offsets[:-1], offsets[1:])

        is_piece_end = np.zeros(len(code_points), bool)
        starts = offsets[:-1]
        pos = offsets[1:] - 1
        while len(pos):
            is_piece_end[pos] = True
            pos = pos - self._lengths[last_ids[pos]]
            starts, pos = starts[pos >= starts], pos[pos >= starts]

        fallback_pos = np.flatnonzero(is_piece_end & (last_ids == self._none))
        n_ids = is_piece_end.astype(np.int64)
        n_ids[fallback_pos] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[fallback_pos], "right"
        )
        ids = np.repeat(last_ids, n_ids).astype(np.int32)
        ids[ids == self._none] = self._byte_ids[
            list(code_points[fallback_pos].tobytes().decode("utf-32-le").encode())
        ]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(n_ids)[offsets].astype(np.int32), ids
        )

    def _last_pieces(
        self, code_points: np.ndarray, pos: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Build the prefix table: for each character, the last piece id of the word prefix ending there."""
        last_ids = np.full(len(code_points), self._none)
        states = np.zeros(len(pos), np.int64)
        depth = 0
        while len(pos) >= _MIN_WORDS_TO_VECTORIZE:
            states = self._advance.of_arrays(states, code_points[pos])
            pending = pos
            candidates = self._longest_match[states]
            while len(pending):
                last_ids[pending], lengths = candidates, self._lengths[candidates]
                prev_ids = np.where(
                    lengths > depth, self._none, last_ids[pending - lengths]
                )
                incompatible = np.flatnonzero(
                    self._compatible.of_arrays(prev_ids, candidates) == 0
                )
                pending = pending[incompatible]
                candidates = self._next_match[candidates[incompatible]]
            active = np.flatnonzero(pos + 1 < stops)
            pos = pos[active] + 1
            stops = stops[active]
            states = states[active]
            depth = depth + 1
        for start, end in zip(pos - depth, stops):
            last_ids[start:end] = self._last_pieces_of_word(
                code_points[start:end].tolist()
            )
        return last_ids

    def _last_pieces_of_word(self, code_points: list[int]) -> list[int]:
        last_ids, state = [self._none], 0
        for code in code_points:
            state = self._advance.of_numbers(state, code)
            candidate = self._longest_match.item(state)
            while not self._compatible.of_numbers(
                last_ids[-self._lengths.item(candidate)], candidate
            ):
                candidate = self._next_match.item(candidate)
            last_ids.append(candidate)
        return last_ids[1:]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE on the pair's characters (highest score first, leftmost on ties) reproduces the pair."""
        if right == self._none:
            return True
        expected = [
            piece for piece in (self._pieces[left], self._pieces[right]) if piece
        ]
        get_score = self._scores.get
        symbols = list("".join(expected))
        merge_scores = [get_score(a + b, _NO_MERGE) for a, b in pairwise(symbols)]
        while (best_score := max(merge_scores, default=_NO_MERGE)) > _NO_MERGE:
            pos = merge_scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del merge_scores[pos]
            if pos > 0:
                merge_scores[pos - 1] = get_score(
                    symbols[pos - 1] + symbols[pos], _NO_MERGE
                )
            if pos < len(merge_scores):
                merge_scores[pos] = get_score(
                    symbols[pos] + symbols[pos + 1], _NO_MERGE
                )
        return symbols == expected


def _longest_suffix(text: str, ids: dict[str, int], default: int) -> int:
    while text and text not in ids:
        text = text[1:]
    return ids.get(text, default)


class _MemoCache:
    """Fixed-size memoization cache for a function of two integers. Arguments and result must each fit in 21 bits."""

    _BITS = 21

    def __init__(self, function: Callable[[int, int], int]):
        self.of_numbers = lru_cache(1 << 16)(function)
        self._entries = np.full(1 << self._BITS, -1)

    def of_arrays(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << self._BITS | second
        slots = (keys.view(np.uint64) * GOLDEN_RATIO >> (64 - self._BITS)).view(
            np.int64
        )
        entries = self._entries.take(slots)
        if (misses := np.flatnonzero(entries >> self._BITS != keys)).size:
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = np.array(
                [
                    self.of_numbers(*divmod(key, 1 << self._BITS))
                    for key in new_keys.tolist()
                ],
                np.int64,
            )
            self._entries[slots[misses]] = entries[misses] = (
                new_keys << self._BITS | results
            )[inverse]
        return entries & ((1 << self._BITS) - 1)
