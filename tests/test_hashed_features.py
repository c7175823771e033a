"""Tests for hashed term vectors against a reference MurmurHash3 implementation."""

from collections import Counter

import numpy as np

from tests import brute_force as plain
from tests.support import assert_same_rows, group_by_key
from topicmill.plans import features


def test_reference_hash_matches_known_buckets():
    assert [plain.bucket(term) for term in ("a", "saw", "abcd", "abcde", "é")] == [
        107107,
        245415,
        58828,
        142320,
        33439,
    ]


def test_hashed_term_counts(data):
    counts = Counter(
        (
            row.sentence_id,
            plain.bucket(token),
        )
        for row in data.table("token_rows")
        for token in row.raw_tokens or ()
        if token is not None
    )
    assert_same_rows(
        data.run(features.hashed_term_counts),
        [(*key, count) for key, count in counts.items()],
    )


def test_hashed_tfidf_vectors(data):
    vectors = plain.hashed_tfidf(plain.document_tokens(data))
    expected = [
        (doc_id, *entry)
        for doc_id, vector in vectors.items()
        for entry in plain.l2_normalize(vector).items()
    ]
    assert_same_rows(data.run(features.hashed_tfidf_vectors), expected)


def test_hash_collisions_by_width(data):
    term_counts = Counter(
        term for terms in plain.post_terms(data).values() for term in terms
    )
    expected = []
    for width in (1024, 16384, 262144, 1048576):
        buckets = group_by_key(term_counts, lambda term: plain.bucket(term, width))
        colliding = [
            term for terms in buckets.values() if len(terms) > 1 for term in terms
        ]
        expected.append(
            (
                width,
                len(term_counts),
                len(buckets),
                len(colliding),
                sum(map(term_counts.get, colliding)) / term_counts.total(),
            )
        )
    assert_same_rows(data.run(features.hash_width_collisions), expected)


def test_post_dct_features(data):
    expected = []
    for path, vector in plain.normalize_nonzero_vectors(
        plain.hashed_tfidf(plain.post_terms(data))
    ).items():
        coefficients = np.array(list(vector.values())) @ plain.dct_basis(
            1 << 18, 32, vector
        )
        expected += [(path, k, value) for k, value in enumerate(coefficients.tolist())]
    assert_same_rows(data.run(features.post_dct_features), expected, tolerance=1.1e-9)
