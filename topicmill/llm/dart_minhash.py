"""Weighted MinHash signatures using DartMinHash (Christiani 2020), computed within a single task.

Each element has a plane with a weight axis and a rank axis, containing points ("darts") generated by hashing.
A dart hits a weighted set if it falls below its element's weight. Two sets share their minimum-rank hit with
a probability equal to their weighted Jaccard similarity. Each dart is also assigned to one signature coordinate,
so a single stream of about k log k darts fills all k coordinates, regardless of the number of elements.
"""

from __future__ import annotations

import math

import numpy as np

from topicmill.llm.words import GOLDEN_RATIO, HashSequences, expand_counts, mix64

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# Maps 16 random bits to the Poisson-distributed number of darts in a unit-area cell.
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def compute_signatures(
    elements: HashSequences, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the minimum hit rank for each set and signature coordinate, or infinity for empty sets.

    Elements must be distinct within a set and have positive weights. Weights of about 1 or more avoid wasting darts.
    """
    signatures = np.full((len(elements.counts), num_hashes), np.inf)
    element_set_idx = elements.owners
    total_weights = np.bincount(element_set_idx, weights, len(signatures))

    # Split the weight axis into strips of doubling width, and each strip along the rank axis into unit-area cells.
    element_idx, strip_idx = expand_counts(
        np.ceil(np.log2(weights + 1)).astype(np.int64)
    )
    set_idx, width, seed = (
        element_set_idx[element_idx],
        (1 << strip_idx).astype(float),
        _nth_random(elements.values[element_idx], strip_idx),
    )
    coverage = (weights[element_idx] + 1) / width - 1

    expected_hits = num_hashes * (math.log(num_hashes) + 2)
    while len(set_idx):
        rank_limit = expected_hits / total_weights[set_idx]
        region_idx, cell_idx = expand_counts(
            np.ceil(rank_limit * width).astype(np.int64)
        )
        cell_seed = _nth_random(seed[region_idx], cell_idx)
        dart_cell, dart_idx = expand_counts(
            _DART_COUNT_LOOKUP.take((cell_seed >> 48).view(np.int64))
        )
        bits = _nth_random(cell_seed[dart_cell], dart_idx).view(np.int64)
        region_idx = region_idx[dart_cell]
        rank = (cell_idx[dart_cell] + (bits & 0xFFFFFFFF) / (1 << 32)) / width[
            region_idx
        ]
        rank[
            (rank >= rank_limit[region_idx])
            | ((bits >> 32 & 0xFFFF) >= coverage[region_idx] * (1 << 16))
        ] = np.inf
        coordinate = (bits >> 48 & 0xFFFF) * num_hashes >> 16
        np.minimum.at(
            signatures.reshape(-1), set_idx[region_idx] * num_hashes + coordinate, rank
        )

        is_incomplete = np.isinf(signatures).any(axis=1)[set_idx]
        set_idx, width, seed, coverage = (
            values[is_incomplete] for values in (set_idx, width, seed, coverage)
        )
        expected_hits *= 2
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per set and band. Two sets share a key if they agree on all of the band's coordinates."""
    num_sets, num_hashes = signatures.shape
    coordinate_hashes = _nth_random(signatures.view(np.uint64), np.arange(num_hashes))
    return (
        coordinate_hashes.reshape(num_sets, num_bands, num_hashes // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def _nth_random(seeds: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the n-th pseudorandom number in each seed's stream."""
    return mix64(seeds + n.view(np.uint64) * GOLDEN_RATIO)
