"""A size-bounded Bloom filter, built with Spark from a table of 64-bit hashes and probed within tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter uses about four 64-bit words per hash, up to this cap. Past the cap, only the false positive rate grows.
MAX_WORDS = 1 << 22

# Each hash sets three bits in one word, selected by the 6-bit fields of the hash at these offsets.
_HASH_BIT_OFFSETS = 40, 46, 52


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hash_col: str) -> BloomFilter:
        """Build a filter from ``hash_col``. ``rows`` is read twice, so it should be cheap to scan."""
        words = np.zeros(min(4 << rows.count().bit_length(), MAX_WORDS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        word_masks = (
            rows.groupBy(F.expr(f"{hash_col} & {len(words) - 1}"))
            .agg(F.expr(f"bit_or({mask_sql})"))
            .toArrow()
        )
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(words)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed ``hashes`` that the filter might contain."""
        words = self.words.take(hashes & (len(self.words) - 1))
        indices = np.flatnonzero(words)
        for offset in _HASH_BIT_OFFSETS:
            indices = indices[
                (words[indices] >> (hashes[indices] >> offset & 63)) & 1 == 1
            ]
        return indices
