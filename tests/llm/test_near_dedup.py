"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from ledgerhound.llm import near_dedup
from ledgerhound.llm.components import find_connected_components
from ledgerhound.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from ledgerhound.sources.scratch import workspace
from tests.building import column, table, collect_tuples
from tests.llm.corpus import make_documents, make_edge_case_documents, generate_text


def least_reachable(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_dedup(
    texts: list[str], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    word_lists = [text.lower().split() for text in texts]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
        }
        for w in word_lists
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    labels = least_reachable(len(texts), edges)
    return [(i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_corpus() -> list[str]:
    """Build pairs on both sides of the threshold, chain and star groups, boilerplate and tiny texts."""
    texts = []
    for seed, num_words in enumerate([12, 30, 90, 110, 140, 300, 900] * 3):
        base = generate_text(seed, num_words)
        texts += [
            base,
            *(
                apply_random_edits(base, num_words * edit_pct // 100, edit_pct)
                for edit_pct in (1, 2, 5, 6)
            ),
        ]
    chain_words = generate_text(50, 400).split()
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 14)]
    texts += [
        apply_random_edits(generate_text(51, 200), n, 100 + i)
        for i, n in enumerate([0, *[9, 4, 14] * 10])
    ]
    texts += [
        f"{generate_text(52, 100)} {generate_text(200 + i, 8 + i % 20)}"
        for i in range(40)
    ]
    texts += [generate_text(300 + i, 1 + i % 9, vocabulary=1) for i in range(60)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(2),
        SimilaritySettings(5, short_list=1),
        SimilaritySettings(3, threshold=0.6, short_list=100),
    ],
    ids=["pairs of words", "all lists crowded", "low threshold"],
)
def test_groups_match_brute_force(spark, similarity):
    texts = make_edge_case_corpus()
    expected = brute_force_near_dedup(
        texts, similarity.shingle_words, round(100 * similarity.threshold)
    )
    assert (
        collect_tuples(find_near_duplicates(make_documents(spark, texts), similarity))
        == expected
    )


@pytest.fixture
def candidates(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified at each step of the search."""
    counts = []
    original_confirmed = near_dedup._SimilaritySearch._confirmed

    def spy_confirmed(search, pairs):
        counts.append(pairs.distinct().count())
        return original_confirmed(search, pairs)

    monkeypatch.setattr(near_dedup._SimilaritySearch, "_confirmed", spy_confirmed)
    return counts


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, candidates):
    texts = [
        apply_random_edits(generate_text(0, 300), 1, seed) for seed in range(600)
    ] + [generate_text(1, 50)] * 600
    groups = find_near_duplicates(make_documents(spark, texts))
    assert Counter(column(groups, "component_id")) == {0: 600, 600: 600}
    assert sum(candidates) < 2 * 600


def test_duplicates_near_threshold_avoid_pairwise_verification(spark, candidates):
    texts = [
        apply_random_edits(generate_text(0, 150), 1 if seed % 50 == 49 else 2, seed)
        for seed in range(300)
    ]
    texts += [
        apply_random_edits(generate_text(0, 150), 3, seed) for seed in range(300, 400)
    ]
    assert collect_tuples(
        find_near_duplicates(make_documents(spark, texts))
    ) == brute_force_near_dedup(texts, 5)
    assert sum(candidates) < 5 * len(texts)


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [*zip(nodes[:40], nodes[1:41]), *((nodes[50], leaf) for leaf in nodes[51:])]
    with workspace(spark) as store:
        edges_df = table(
            spark, [tuple(sorted(edge)) for edge in edges], "low long, high long"
        )
        roots = dict(find_connected_components(edges_df, store).collect())
    assert [roots.get(node, node) for node in range(400)] == least_reachable(400, edges)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    groups = collect_tuples(find_near_duplicates(docs))
    assert groups[:6] == [
        (None, 56, None, True),
        *((i, 0, i, True) for i in range(3)),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert groups[-2:] == [(9, 76, 9, True)] * 2
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.dtypes == docs.dtypes and deduplicated.count() == docs.count() - 1
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0
