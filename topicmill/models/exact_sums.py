"""Floating-point sums across tasks that are independent of Spark's aggregation order.

Each task encodes its values as a few base 2 ** 30 digits, which Spark sums as integers.
Infinities and NaN propagate as they do in ordinary floating-point addition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Arrays = list[np.ndarray]

DIGITS_SCHEMA = "place bigint, digit bigint"

_BITS = 30
_PLACES_PER_NUMBER = 128
_LOWEST_BIT = -1170

# Reserved digit places that no finite value reaches. They count +inf and -inf; a NaN counts as one of each.
_INFINITE_PLACES = {126: np.inf, 127: -np.inf}


def total(
    df: DataFrame, stats_fn: Callable[[pa.RecordBatch], Arrays], shapes: Sequence[tuple]
) -> Arrays:
    """Apply ``stats_fn`` to each Arrow batch of ``df`` and sum the resulting arrays across batches."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(shape) for shape in shapes]
        for batch in batches:
            for acc, batch_stats in zip(sums, stats_fn(batch)):
                acc += batch_stats
        yield to_digits(sums)

    digits_df = (
        df.mapInArrow(sum_partition, DIGITS_SCHEMA)
        .groupBy("place")
        .agg(F.expr("sum(digit) AS digit"))
    )
    return from_digits(digits_df.toArrow(), shapes)


def to_digits(arrays: Arrays) -> pa.RecordBatch:
    values = np.concatenate([np.zeros(0), *map(np.ravel, arrays)])
    indices = np.flatnonzero(np.isfinite(values) & (values != 0))
    remainder = values[indices]
    places = []
    digits = []
    highest_place = (np.frexp(remainder)[1] - _LOWEST_BIT) // _BITS
    for place in highest_place, highest_place - 1, highest_place - 2:
        exponent = place * _BITS + _LOWEST_BIT
        digits.append(np.trunc(np.ldexp(remainder, -exponent)))
        places.append(indices * _PLACES_PER_NUMBER + place)
        remainder = remainder - np.ldexp(digits[-1], exponent)
    for place, infinity in _INFINITE_PLACES.items():
        places.append(
            np.flatnonzero((values == infinity) | np.isnan(values)) * _PLACES_PER_NUMBER
            + place
        )
        digits.append(np.ones(len(places[-1])))
    digits = np.concatenate(digits).astype(np.int64)
    return pa.record_batch({"place": np.concatenate(places), "digit": digits}).filter(
        digits != 0
    )


def from_digits(digits: pa.Table, shapes: Sequence[tuple]) -> Arrays:
    digits = digits.sort_by("place")
    sizes = [math.prod(shape) for shape in shapes]
    indices, places = np.divmod(digits["place"].to_numpy(), _PLACES_PER_NUMBER)
    values = digits["digit"].to_numpy().astype(float)
    for reserved_place, infinity in _INFINITE_PLACES.items():
        values[places == reserved_place] = infinity
    values = np.ldexp(values, places * _BITS + _LOWEST_BIT)
    flat_sums = np.bincount(indices, values, sum(sizes)).astype(float)
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(flat_sums, np.cumsum(sizes, dtype=int)), shapes)
    ]
