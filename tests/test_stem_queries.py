"""Test stem-based queries against a pure Python reference implementation."""

from collections import Counter

from tests import brute_force as plain
from tests.support import assert_same_rows, group_by_key
from topicmill.plans import clustering, features, runs, text


def test_stem_word_lists_preserves_positions(data):
    expected = []
    for row in data.table("word_lists"):
        stemmed = row.lang in ("en", "es")
        for pos, word in enumerate(row.words or ()):
            expected.append(
                (
                    row.list_id,
                    pos,
                    word,
                    plain.stem(word.lower(), row.lang) if stemmed and word else word,
                    stemmed,
                )
            )
    assert_same_rows(data.run(text.stem_word_lists_job), expected)


def test_stem_vocabulary(data):
    word_counts = Counter(
        (paper.lang if paper.lang in ("en", "es") else "other", word)
        for paper in data.table("papers")
        for word in plain.words(paper.body)
    )
    expected = [
        (lang, word, plain.stem(word, lang), lang != "other", count)
        for (lang, word), count in word_counts.items()
    ]
    assert_same_rows(data.run(text.stem_vocabulary), expected)


def test_stem_conflation(data):
    occurrences = [
        (
            paper.lang,
            plain.stem(word, paper.lang),
            word,
            (paper.project_id, paper.doc_id),
        )
        for paper in data.table("papers")
        if paper.lang in ("en", "es")
        for word in plain.filter_stop_words(plain.words(paper.body), paper.lang)
    ]
    expected = []
    for key, rows in group_by_key(
        occurrences, lambda occurrence: occurrence[:2]
    ).items():
        form_counts = Counter(row[2] for row in rows)
        expected.append(
            (
                *key,
                len(form_counts),
                len(rows),
                len({row[3] for row in rows}),
                plain.rank_top_k(form_counts, 1)[0][1],
            )
        )
    assert_same_rows(data.run(text.stem_conflation), expected)


def test_paper_text_preparation(data):
    expected = []
    for paper in data.table("papers"):
        tokens = plain.words(paper.body)
        stems = plain.stems(tokens, paper.lang)
        expected.append(
            (paper.project_id, paper.doc_id, len(tokens), len(stems), " ".join(stems))
        )
    assert_same_rows(data.run(text.paper_text_preparation), expected)


def test_post_stem_vectors(data):
    counts = {path: Counter(stems) for path, stems in plain.post_stems(data).items()}
    expected = [
        (
            path,
            stem,
            counts[path][stem],
            weight,
        )
        for path, vector in plain.post_vectors(data).items()
        for stem, weight in vector.items()
    ]
    assert_same_rows(data.run(features.post_stem_vectors), expected)


def test_paper_keywords(data):
    expected = [
        (*key, *row)
        for key, weights in plain.paper_weights(data).items()
        for row in plain.rank_top_k(weights, 5)
        if row[2] > 0
    ]
    assert_same_rows(data.run(features.paper_keywords), expected)


def load_stored_clusters(data):
    """Map each stored cluster to its papers and their unit vectors. A zero vector is an empty dict."""
    vectors = plain.normalize_nonzero_vectors(plain.paper_weights(data))
    clustered = [
        paper for paper in data.table("papers") if paper.cluster_no is not None
    ]
    return {
        cluster: {
            paper: vectors.get((paper.project_id, paper.doc_id), {}) for paper in papers
        }
        for cluster, papers in group_by_key(
            clustered, lambda paper: (paper.project_id, paper.cluster_no)
        ).items()
    }


def test_cluster_top_terms(data):
    expected = [
        (*cluster, *row, len(members))
        for cluster, members in load_stored_clusters(data).items()
        for row in plain.rank_top_k(plain.mean(list(members.values())), 10)
    ]
    assert_same_rows(data.run(runs.cluster_top_terms), expected)


def test_cluster_representatives(data):
    expected = []
    for cluster, members in load_stored_clusters(data).items():
        centroid, titles = plain.l2_normalize(plain.mean(list(members.values()))), {
            paper.doc_id: paper.title for paper in members
        }
        cosines = {
            paper.doc_id: plain.dot(vector, centroid)
            for paper, vector in members.items()
            if vector
        }
        expected += [
            (*cluster, rank, doc_id, titles[doc_id], cosine)
            for rank, doc_id, cosine in plain.rank_top_k(cosines, 3)
        ]
    assert_same_rows(data.run(runs.cluster_representatives), expected)


def test_assigns_unclustered_papers_to_nearest_centroid(data):
    vectors = plain.normalize_nonzero_vectors(plain.paper_weights(data))
    centroids = {
        cluster: plain.l2_normalize(plain.mean(list(members.values())))
        for cluster, members in load_stored_clusters(data).items()
    }
    expected = []
    for key in (
        (paper.project_id, paper.doc_id)
        for paper in data.table("papers")
        if paper.cluster_no is None
    ):
        cosines = {
            cluster_no: plain.dot(vectors.get(key, {}), centroid)
            for (project_id, cluster_no), centroid in centroids.items()
            if project_id == key[0]
        }
        best = [row[1:] for row in plain.rank_top_k(cosines, 1) if row[2] > 0] or [
            (None, None)
        ]
        expected.append((*key, *best[0]))
    assert_same_rows(data.run(clustering.assign_unclustered_papers), expected)
