"""Test near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm.components import connected_components
from roadpulse.llm.lsh_forest import ForestSettings, tree_labels
from roadpulse.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from roadpulse.llm.prefix_filter import contested, prefix_shingles, remaining_pairs
from roadpulse.llm.shingles import parity_sketches, shingle_sets
from roadpulse.sources.tables import create_small_df
from tests.llm.corpus import (
    sorted_rows,
    corpus,
    replace_words,
    lower_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = lower_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_similar_pairs(texts, percent):
    sets = [shingles(text) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_components(rows, percent):
    components = groups(
        range(len(rows)), find_similar_pairs([row[1] for row in rows], percent)
    )
    member_ids = [
        [rows[j][0] for j in components[i] if rows[j][0] is not None]
        for i in range(len(rows))
    ]
    return [
        (row[0], len(shingles(row[1])), min(ids, default=None))
        for row, ids in zip(rows, member_ids)
    ]


def make_near_duplicate_clusters():
    """Generate near-threshold variants with and without their original, a long chain, and texts sharing a passage."""
    rng = random.Random(0)
    first = generate_text(1, 200)
    second = generate_text(2, 300)
    chain_words = generate_text(3, 900).split()
    passage = generate_text(4, 150)
    texts = [first] + [
        replace_words(first, rng.sample(range(200), rng.randint(2, 5)), n)
        for n in range(150)
    ]
    texts += [
        replace_words(second, rng.sample(range(0, 300, 25), 3), n) for n in range(100)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 700, 14)]
    texts += [f"{passage} {generate_text(100 + n % 97, 40)} {n}" for n in range(100)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_components_match_brute_force_on_dense_clusters(stressed, percent):
    rows = list(enumerate(make_near_duplicate_clusters()))
    actual = find_near_duplicates(corpus(stressed, rows), Similarity(percent))
    assert sorted_rows(
        actual.select("doc_id", "n_shingles", "component_id")
    ) == sorted_rows(brute_force_components(rows, percent))


@pytest.mark.parametrize("tile_size", [16, 4096])
def test_prefix_filter_has_full_recall_and_only_near_threshold_false_positives(
    spark, tile_size
):
    texts = make_near_duplicate_clusters()
    hashes, offsets = shingle_sets(pa.array(texts), 5)
    hashes_per_doc = (
        chunk.tolist() for chunk in np.split(hashes.view(np.int64), offsets[1:-1])
    )
    rows = zip(
        range(len(texts)), hashes_per_doc, parity_sketches(hashes, offsets).tolist()
    )
    sets = create_small_df(
        spark, rows, "node bigint, shingles array<bigint>, parity array<bigint>"
    )
    entries = contested(
        prefix_shingles(sets, 85),
        create_small_df(spark, [], "node bigint, component bigint"),
    )
    pairs = set(sorted_rows(remaining_pairs(entries, sets, 85, tile_size).distinct()))
    assert (
        set(find_similar_pairs(texts, 85))
        <= pairs
        <= set(find_similar_pairs(texts, 80))
    )


def test_salted_joins_assign_components_to_skewed_exact_and_near_duplicates(stressed):
    texts = [
        (
            generate_text(1, 30),
            replace_words(generate_text(2, 90), [89], n),
            generate_text(10 + n, 30),
        )[n % 3]
        for n in range(240)
    ]
    rows = list(enumerate(texts))
    actual = find_near_duplicates(corpus(stressed, rows))
    assert sorted_rows(
        actual.select("doc_id", "n_shingles", "component_id")
    ) == sorted_rows(brute_force_components(rows, 80))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:89])), (3, " ".join(words[16:]))]
    actual = find_near_duplicates(corpus(spark, rows), Similarity(85))
    assert sorted_rows(actual.select("doc_id", "n_shingles", "kept")) == [
        (1, 100, True),
        (2, 85, False),
        (3, 84, True),
    ]


def test_lsh_collision_rate_matches_theoretical_probability():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(length))
        for pair in range(500)
        for length in (104, 84)
    ]
    buckets, _ = tree_labels(*shingle_sets(pa.array(texts), 5), ForestSettings())
    collisions = buckets[::2] == buckets[1::2]
    assert (
        collisions.mean() == pytest.approx(0.8**5, abs=0.015)
        and collisions.any(axis=1).all()
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(corpus(spark, edge_case_rows()))
    actual = find_near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
    assert sorted_rows(actual) == sorted_rows(
        brute_force_components(edge_case_rows(), 80)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_rows(deduplicated.select("doc_id")) == sorted_rows(
        [(n,) for n in (1, 1, 2, 3, 4, 5, 7, 8, -4, None, None)]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("task_links", [10, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(spark, task_links):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(201, 300)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    actual = dict(
        connected_components(
            create_small_df(spark, edges, "a bigint, b bigint"), task_links
        ).collect()
    )
    expected = groups({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other in actual if actual[other] == label}
        for node, label in actual.items()
    } == expected
    assert all(label in expected[node] for node, label in actual.items())
