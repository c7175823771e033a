"""Exact nearest entries of a small codebook by Orchard's method (1991), for code that runs inside tasks.

Every entry lists all entries by their distance from it. A point walks down the list of its best entry so far and
jumps to the list of any better one. By the triangle inequality, nothing that lies more than twice the point's
distance from its entry can be as good, so the walk stops there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# All points walk together. The first step on a list takes so many places, and the next goes GROWTH times as far.
STRIDE, GROWTH = 8, 4

_POINT_BATCH_SIZE = 2048

# The differences of so many pairs fit the processor's cache.
_PAIR_BATCH_SIZE = 8192


class OrchardIndex:
    """The neighbour lists of integer ``entries``. Distances are squared Euclidean.

    ``distances[e]`` are those along the list of entry ``e``, and ``places[e]`` tell where each entry stands in it.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = widen_to_avoid_overflow(entries)
        apart = np.stack(
            [_squared_norms(self.entries - entry) for entry in self.entries]
        )
        neighbours = np.argsort(apart, axis=1)
        self.distances = np.take_along_axis(apart, neighbours, axis=1)
        self.places = np.empty(apart.shape, np.min_scalar_type(len(apart)))
        np.put_along_axis(self.places, neighbours, np.arange(len(apart)), axis=1)
        self.evaluations = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, with ties going to the lower index, and its distance."""
        runs = np.split(
            points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE)
        )
        best, distance = zip(
            *(self._walk(widen_to_avoid_overflow(run)) for run in runs)
        )
        return np.concatenate(best), np.concatenate(distance)

    def _walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.entries)
        walking = np.arange(len(points))
        measure = _make_pair_distance_fn(points, self.entries)
        best = self._first_guesses(points)
        distance = _squared_norms(points - self.entries[best])
        stop = np.full(len(points), STRIDE)
        visited = best[:, None] == np.arange(size)
        while len(walking):
            current = best[walking]
            reach = self._places_within(current, 4 * distance[walking])
            offered = (
                self.places[current]
                < np.minimum(stop, reach).astype(self.places.dtype)[:, None]
            ) & ~visited
            visited |= offered
            pairs = np.flatnonzero(offered)
            counts = np.diff(np.searchsorted(pairs, np.arange(len(walking) + 1) * size))
            asked = np.flatnonzero(counts)
            counts = counts[counts > 0]
            point = walking[asked]
            entry = pairs - np.repeat(asked * size, counts)
            firsts = np.cumsum(counts) - counts
            found = measure(np.repeat(point, counts), entry)
            self.evaluations += len(found)

            # A point's entries come in the order of their indexes, so the first of the nearest wins a tie.
            least = np.minimum.reduceat(found, firsts)
            nearest = np.flatnonzero(found == np.repeat(least, counts))
            rival = entry[nearest[np.searchsorted(nearest, firsts)]]
            wins = (least < distance[point]) | (
                (least == distance[point]) & (rival < best[point])
            )
            best[point[wins]], distance[point[wins]] = rival[wins], least[wins]
            jumped = best[walking] != current
            goes_on = jumped | (stop < reach)
            stop = np.where(jumped, STRIDE, stop * GROWTH)
            walking = walking[goes_on]
            visited = visited[goes_on]
            stop = stop[goes_on]
        return best, distance

    def _places_within(self, lists: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """How many places of each list lie within its limit, by bisection."""
        size = len(self.entries)
        count = np.zeros(len(lists), np.int64)
        for bit in reversed(range(size.bit_length())):
            further = np.minimum(count + (1 << bit), size)
            count = np.where(
                self.distances.take(lists * size + further - 1) <= limits,
                further,
                count,
            )
        return count

    def _first_guesses(self, points: np.ndarray) -> np.ndarray:
        """An entry that is close along the codebook's widest axis."""
        axis = np.ptp(self.entries, axis=0).argmax()
        order = np.argsort(self.entries[:, axis], kind="stable")
        return order[np.searchsorted(self.entries[order[:-1], axis], points[:, axis])]


def widen_to_avoid_overflow(rows: np.ndarray) -> np.ndarray:
    """The rows as Python integers, if four times a distance between such rows might not fit 64 bits."""
    largest = max(int(rows.max(initial=0)), -int(rows.min(initial=0)))
    return rows if 16 * rows.shape[1] * largest**2 < 2**63 else rows.astype(object)


def _make_pair_distance_fn(
    points: np.ndarray, entries: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Measures pairs of a point and an entry, given by their indexes, in narrow numbers wherever those are exact."""
    stored = summed = np.result_type(points, entries)
    if all(
        4 * _squared_norms(rows).max(initial=0) <= 2**24 for rows in (points, entries)
    ):
        stored, summed = np.int16, np.float32
    points, entries = points.astype(stored, order="C"), entries.astype(
        stored, order="C"
    )

    def measure(point: np.ndarray, entry: np.ndarray) -> np.ndarray:
        found = np.empty(len(point), summed)
        for start in range(0, len(point), _PAIR_BATCH_SIZE):
            run = slice(start, start + _PAIR_BATCH_SIZE)
            differences = points.take(point[run], axis=0) - entries.take(
                entry[run], axis=0
            )
            found[run] = _squared_norms(differences.astype(summed, copy=False))
        return found

    return measure


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", rows, rows)
