"""Batched Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

import numpy as np

from topicmill.llm.words import expand_counts, sizes_to_offsets

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high bits and its alignment's start position in the corpus into the low bits.
_SCORE_SCALE = 1 << 31


def align(
    items: np.ndarray,
    item_spans: np.ndarray,
    corpus: np.ndarray,
    passage_spans: np.ndarray,
    match_scores: np.ndarray | int = MATCH,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best alignment score for each item-passage pair, with its start and stop offsets in ``corpus``.

    Spans are non-empty (start, stop) rows that index into ``items`` and ``corpus``. All passages are concatenated
    into one row of the dynamic programming matrix, and each step processes one word of every item.
    ``match_scores`` optionally sets a separate match score, from 0 to ``MATCH``, for each word in ``items``.
    """
    scaled_scores = np.broadcast_to(match_scores * _SCORE_SCALE, items.shape)
    order = np.argsort(item_spans[:, 0] - item_spans[:, 1], kind="stable")
    item_spans = item_spans[order]
    passage_spans = passage_spans[order]
    item_lengths = np.diff(item_spans).ravel()
    passage_lengths = np.diff(passage_spans).ravel()
    pair_idx, col_idx = expand_counts(passage_lengths)
    offsets = sizes_to_offsets(passage_lengths)
    positions = passage_spans[pair_idx, 0] + col_idx
    words = corpus[positions]
    # This bias reduces horizontal gap scoring to a cumulative maximum. It jumps at each passage boundary so that
    # scores cannot leak between passages.
    gap_bias = (
        -GAP * np.arange(len(pair_idx))
        + sizes_to_offsets(MATCH * item_lengths)[pair_idx]
    ) * _SCORE_SCALE

    row, col_max = positions + 1, positions + 1
    for step in range(item_lengths[0]):
        num_pairs = np.count_nonzero(item_lengths > step)
        num_cells = offsets[num_pairs]
        first_cells = offsets[:num_pairs]
        diagonal = np.roll(row[:num_cells], 1)
        diagonal[first_cells] = positions[first_cells]
        word_idx = item_spans[:num_pairs, 0] + step
        is_match = words[:num_cells] == np.repeat(
            items[word_idx], passage_lengths[:num_pairs]
        )
        diagonal += np.where(
            is_match,
            np.repeat(scaled_scores[word_idx], passage_lengths[:num_pairs]),
            MISMATCH * _SCORE_SCALE,
        )
        row = np.maximum(
            np.maximum(diagonal, row[:num_cells] + GAP * _SCORE_SCALE),
            positions[:num_cells] + 1,
        )
        row = np.maximum.accumulate(row + gap_bias[:num_cells]) - gap_bias[:num_cells]
        np.maximum(col_max[:num_cells], row, out=col_max[:num_cells])

    pair_max = np.maximum.reduceat(col_max, offsets[:-1])
    stops = np.minimum.reduceat(
        np.where(col_max == pair_max[pair_idx], positions + 1, _SCORE_SCALE),
        offsets[:-1],
    )
    inverse_order = np.argsort(order)
    return (
        (pair_max // _SCORE_SCALE)[inverse_order],
        (pair_max % _SCORE_SCALE)[inverse_order],
        stops[inverse_order],
    )
