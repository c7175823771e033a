"""Single-machine reference implementations, written for clarity and used to verify the Spark results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from functools import cache

import numpy as np
import regex

from tests.support import Dataset, group_by_key
from topicmill.functions.stemming import STEMMERS
from topicmill.functions.text import stop_words

Vector = dict[object, float]


def words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}{2,}", (text or "").lower())


def filter_stop_words(
    tokens: list[str], lang: str | None, languages: Iterable[str] = STEMMERS
) -> list[str]:
    stop_word_set = set(stop_words(lang)) if lang in languages else set()
    return [token for token in tokens if token not in stop_word_set]


@cache
def stem(word: str, lang: str | None) -> str:
    return STEMMERS[lang](word) if lang in STEMMERS else word


def stems(tokens: list[str], lang: str | None) -> list[str]:
    return [stem(token, lang) for token in filter_stop_words(tokens, lang)]


@cache
def bucket(term: str, width: int = 1 << 18) -> int:
    """Return the term's 32-bit MurmurHash3 (seed 42) modulo ``width``, a power of two."""
    mask = 0xFFFFFFFF

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & mask

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        chunk = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(chunk, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(chunk) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    return (state ^ state >> 16) % width


def dot(left: Vector, right: Vector) -> float:
    shorter, longer = sorted((left, right), key=len)
    return math.fsum(value * longer.get(term, 0.0) for term, value in shorter.items())


def l2_normalize(vector: Vector) -> Vector:
    norm = math.sqrt(dot(vector, vector)) or 1.0
    return {term: value / norm for term, value in vector.items()}


def mean(vectors: list[Vector]) -> Vector:
    total = Counter()
    for vector in vectors:
        total.update(vector)
    return {term: value / len(vectors) for term, value in total.items()}


def tfidf(documents: dict[object, list]) -> dict[object, Vector]:
    doc_freq = Counter(term for terms in documents.values() for term in set(terms))
    return {
        key: {
            term: count * math.log((len(documents) + 1) / (doc_freq[term] + 1))
            for term, count in Counter(terms).items()
        }
        for key, terms in documents.items()
    }


def normalize_nonzero_vectors(vectors: dict[object, Vector]) -> dict[object, Vector]:
    nonzero = {
        key: {term: value for term, value in vector.items() if value}
        for key, vector in vectors.items()
    }
    return {key: l2_normalize(vector) for key, vector in nonzero.items() if vector}


def rank_top_k(scores: dict, k: int) -> list[tuple]:
    """Return (rank, key, score) for the top ``k`` keys, comparing scores to nine decimal places."""
    top_keys = sorted(scores, key=lambda key: (-round(scores[key], 9), key))[:k]
    return [(rank, key, scores[key]) for rank, key in enumerate(top_keys, 1)]


@cache
def post_terms(data: Dataset) -> dict[str, list[str]]:
    bodies = {
        row.file_path: ("\n" + row.raw_text.replace("\r\n", "\n")).partition("\n\n")[2]
        for row in data.table("post_files")
    }
    return {path: filter_stop_words(words(body), "en") for path, body in bodies.items()}


def get_post_folders(data: Dataset) -> dict[str, str]:
    return {row.file_path: row.folder for row in data.table("post_files")}


@cache
def post_stems(data: Dataset) -> dict[str, list[str]]:
    """Return each post's stems, keeping those that occur in at least two posts and at most half of all posts."""
    stemmed = {
        path: [stem(term, "en") for term in terms]
        for path, terms in post_terms(data).items()
    }
    doc_freq = Counter(term for terms in stemmed.values() for term in set(terms))
    return {
        path: [term for term in terms if 2 <= doc_freq[term] <= len(stemmed) / 2]
        for path, terms in stemmed.items()
    }


@cache
def post_vectors(data: Dataset) -> dict[str, Vector]:
    return normalize_nonzero_vectors(tfidf(post_stems(data)))


@cache
def paper_weights(data: Dataset) -> dict[tuple[str, str], Vector]:
    weights = {}
    for papers in group_by_key(
        data.table("papers"), lambda paper: paper.project_id
    ).values():
        weights |= tfidf(
            {
                (paper.project_id, paper.doc_id): stems(words(paper.body), paper.lang)
                for paper in papers
            }
        )
    return weights


@cache
def document_tokens(data: Dataset) -> dict[int, list[str]]:
    return {
        row.doc_id: filter_stop_words(
            regex.findall(r"[^ \t\n\v\f\r]+", (row.text or "").lower()),
            row.lang,
            ("en", "es", "fr", "de"),
        )
        for row in data.table("documents")
    }


def hashed_tfidf(documents: dict[object, list[str]]) -> dict[object, Vector]:
    return tfidf(
        {key: [bucket(term) for term in terms] for key, terms in documents.items()}
    )


def load_usable_vectors(data: Dataset) -> tuple[list[tuple], np.ndarray]:
    rows = [
        row for row in data.table("feature_vectors") if len(row.features or ()) == 32
    ]
    rows = [
        row
        for row in rows
        if all(x is not None and math.isfinite(x) for x in row.features)
    ]
    return rows, np.array([row.features for row in rows])


def compute_label_centroids(data: Dataset) -> tuple[list[int], np.ndarray]:
    rows, matrix = load_usable_vectors(data)
    labels = sorted({row.label for row in rows} - {None})
    return labels, np.array(
        [matrix[[row.label == label for row in rows]].mean(axis=0) for label in labels]
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    ).T


def dct_basis(
    length: int, num_coefficients: int, positions: Iterable[int]
) -> np.ndarray:
    k = np.arange(num_coefficients)
    return np.sqrt(np.where(k, 2, 1) / length) * np.cos(
        np.pi * (np.array(list(positions))[:, None] + 0.5) * k / length
    )


def distances_to_centroids(
    vectors: dict[object, Vector], assignments: dict
) -> dict[object, dict]:
    """Return the squared distance from each unit vector to every cluster centroid."""
    centroids = {
        cluster: mean([vectors[key] for key in keys])
        for cluster, keys in group_by_key(vectors, assignments.get).items()
    }
    squared_norms = {
        cluster: dot(centroid, centroid) for cluster, centroid in centroids.items()
    }
    return {
        key: {
            cluster: 1 - 2 * dot(vector, centroids[cluster]) + squared_norms[cluster]
            for cluster in centroids
        }
        for key, vector in vectors.items()
    }


def cost(vectors: dict[object, Vector], assignments: dict) -> float:
    """Return the within-cluster sum of squares for unit vectors. Unassigned vectors form a single cluster."""
    cluster_stats = {
        cluster: (len(keys), mean([vectors[key] for key in keys]))
        for cluster, keys in group_by_key(vectors, assignments.get).items()
    }
    return sum(
        size * (1 - dot(centroid, centroid))
        for size, centroid in cluster_stats.values()
    )


def purity(assignments: dict, true_labels: dict) -> float:
    return sum(
        Counter(map(true_labels.get, keys)).most_common(1)[0][1]
        for keys in group_by_key(assignments, assignments.get).values()
    ) / len(assignments)


def is_numbered_by_first_key(assignments: dict) -> bool:
    cluster_ids = list(dict.fromkeys(assignments[key] for key in sorted(assignments)))
    return cluster_ids == list(range(len(cluster_ids)))


def get_top_folder_by_term(
    documents: dict[str, Iterable[str]], folders: dict[str, str]
) -> dict[str, str]:
    """Map each term to the folder in which it occurs most often."""
    counts = Counter(
        (term, folders[path]) for path, terms in documents.items() for term in terms
    )
    return dict(sorted(counts, key=lambda pair: (-counts[pair], pair[1]), reverse=True))
