import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    NO_AQE_OR_BROADCAST_CONF,
    assert_conflicting_columns_preserved,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, settings
from topicmill.llm import components, dart_minhash, near_duplicates, queries
from topicmill.llm.words import HashSequences, mix64
from topicmill.operators import skew
from topicmill.operators.frames import create_local_df


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def reference_duplicate_classes(rows):
    """Return (doc_id, class_id, kept) using the exact weighted Jaccard similarity of all pairs sharing a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        words = text.lower().encode().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * (shingle_counts[a] & shingle_counts[b]).total()
        >= 4 * (shingle_counts[a] | shingle_counts[b]).total()
    ]
    return [
        (doc_id, root, doc_id == root)
        for doc_id, root in reference_components(shingle_counts, edges).items()
    ]


def classes(spark, rows):
    return collect_rows(
        near_duplicates.assign_classes(documents(spark, rows)).select(
            "doc_id", "class_id", "kept"
        )
    )


@pytest.mark.parametrize("elements, scale", [(1, 1), (3, 500), (40, 0.5), (20_000, 3)])
def test_signature_collision_rate_approximates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).uniform(0.2, 2, (2, elements)) * scale
    sets = HashSequences(
        np.tile(mix64(np.arange(elements, dtype=np.uint64)), 2),
        np.array([0, elements, 2 * elements]),
    )
    first, second = dart_minhash.compute_signatures(sets, weights.ravel(), 4096)
    assert np.isfinite(first).all()
    assert np.mean(first == second) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


@pytest.mark.parametrize("tile_texts", [256, 5])
def test_large_buckets_match_reference_regardless_of_tile_size(
    spark, monkeypatch, tile_texts
):
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", tile_texts)
    base = generate_text(1, 150)
    shared_prefix = generate_text(2, 120)
    edit_chain = [generate_text(3, 150)]
    for step in range(12):
        edit_chain.append(edited(edit_chain[-1], step, 2))
    outliers = [edited(base, 500 + n, 5) for n in range(15)]
    texts = [
        *(edited(base, n, n % 6) for n in range(60)),
        *outliers,
        *(f"{text} postscript" for text in outliers),
        *(shared_prefix + generate_text(100 + n, 5 + n) for n in range(40)),
        *edit_chain,
    ]
    random.Random(0).shuffle(texts)
    assert_same_rows(
        classes(spark, list(enumerate(texts))),
        reference_duplicate_classes(enumerate(texts)),
    )


def test_large_groups_avoid_partition_skew_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 16)
    near_duplicate_texts = [edited(generate_text(2, 150), n, n % 6) for n in range(60)]
    rows = list(
        enumerate(
            [generate_text(1, 30)] * 200
            + near_duplicate_texts
            + [generate_text(10 + n // 2, 30) for n in range(140)]
        )
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        classes_df = near_duplicates.assign_classes(
            documents(spark, rows, partitions=8)
        )
        actual = collect_rows(
            classes_df.selectExpr(
                "doc_id", "class_id", "kept", "spark_partition_id() AS task"
            )
        )
    assert_same_rows([row[:3] for row in actual], reference_duplicate_classes(rows))
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 4


def test_similarity_threshold_is_exact_and_counts_repeated_shingles(spark):
    words = [f"w{n}" for n in range(104)]
    other_words = [f"v{n}" for n in range(104)]
    texts = [
        words,
        words[:84],
        other_words,
        other_words[:83],
        ["x"] * 104,
        ["X"] * 90,
        ["x"] * 30,
    ]
    actual = classes(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    assert {row.doc_id: row.class_id for row in actual} == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
    }


def test_deduplicates_edge_case_documents(spark):
    actual = classes(spark, EDGE_CASE_DOCS)
    assert len(actual) == len(EDGE_CASE_DOCS)
    assert {(row.doc_id, row.class_id) for row in actual if not row.kept} == {
        (2, 1),
        (None, 1),
    }
    deduplicated_df = near_duplicates.deduplicate(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    )
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text")),
        set(EDGE_CASE_DOCS) - {(2, ""), (None, None)},
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_classes(spark):
    assert classes(spark, []) == []


def test_connected_components_spanning_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 40)
    path = random.Random(0).sample(range(1000), 200)
    edges = [
        *zip(path, path[1:]),
        *((2000 + n, 5000) for n in range(100)),
        (7000, 7001),
        (7001, 7000),
    ]
    components_df = components.connected_components(
        create_local_df(spark, edges, components.EDGE_SCHEMA).repartition(8)
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        collect_rows(components_df),
        [(node, root) for node, root in expected.items() if node != root],
    )


def test_query_matches_reference_on_generated_documents(generated):
    rows = [(row.doc_id, row.text) for row in generated.table("documents")]
    assert_same_rows(
        generated.run(queries.near_duplicate_classes), reference_duplicate_classes(rows)
    )


def test_lower_threshold_adjusts_lsh_bands_to_detect_heavier_edits(spark):
    assert (
        near_duplicates.SimilarityConfig.at(0.8) == near_duplicates.SimilarityConfig()
    )
    originals = [generate_text(7000 + n, 200) for n in range(60)]
    docs = documents(
        spark,
        enumerate(
            [*originals, *(edited(text, n, 10) for n, text in enumerate(originals))]
        ),
    )
    classes_df = near_duplicates.assign_classes(
        docs, near_duplicates.SimilarityConfig.at(0.5)
    ).select("doc_id", "class_id")
    assert dict(classes_df.collect()) == {n: n % 60 for n in range(120)}
