"""Test source targets against iterative redistribution, and check the guarantees of pivotal rounding."""

from __future__ import annotations

from collections import Counter

import pytest

from roadpulse.llm.mixing import MixSettings, cyclic_weights, mix_sources, plan_mix
from roadpulse.sources.tables import create_small_df
from tests.llm.corpus import (
    sorted_rows,
    corpus,
    edge_case_rows,
    with_conflicting_columns,
    words_of,
)


def expected_capped_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        share = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = {
            source: 2 * sizes[source]
            for source in weights
            if share * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: share * weight for source, weight in weights.items()
            }
        weights, capped = {
            source: weights[source] for source in weights.keys() - over_cap
        }, capped | over_cap


def skewed_rows():
    return [
        (n, "w " * (1 + n * 7 % 40), "hot" if n % 3 == 0 else f"s{n % 13 % 8}")
        for n in range(4000)
    ]


@pytest.mark.parametrize(
    "rows", [skewed_rows(), edge_case_rows()], ids=["skewed", "odd"]
)
def test_each_source_is_within_one_document_of_its_target(spark, rows):
    docs = with_conflicting_columns(corpus(spark, rows))
    plan = plan_mix(
        docs, cyclic_weights(docs, (3, 1, 2)), MixSettings(fan_in=8)
    ).collect()
    assert sorted_rows((row.doc_id, row.size) for row in plan) == sorted_rows(
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    )
    for source, target in expected_capped_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / max(source_rows[0].source_size, 1)
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in source_rows
        )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = corpus(
        spark, [(n, "w " * (1, 3, 30)[n % 3], f"s{n // 6}") for n in range(12_000)]
    )
    plan = plan_mix(docs, cyclic_weights(docs, [1]), MixSettings(volume=0.3, fan_in=3))
    assert dict(plan.groupBy("size").avg("copies").collect()) == pytest.approx(
        {1: 0.3, 3: 0.3, 30: 0.3}, abs=0.025
    )


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark):
    rows = [*skewed_rows()[:300], *edge_case_rows(), *[(7, "same row", "hot")] * 200]
    docs = with_conflicting_columns(corpus(spark, rows))
    weights = cyclic_weights(docs, (3, 1, 2))
    settings = MixSettings(volume=0.1)
    mixed = mix_sources(
        with_conflicting_columns(corpus(spark, rows[::-1], partitions=5)),
        weights,
        settings,
    )
    plan = plan_mix(docs, weights, settings).collect()
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert mixed.dtypes == docs.dtypes
    assert sorted_rows(mixed.select("doc_id", "source")) == sorted_rows(expected)


def test_unweighted_sources_are_excluded_and_empty_corpus_returns_no_rows(spark):
    weights = create_small_df(
        spark,
        [("a", 1.0), ("b", 0.0), ("c", None), ("x", 9.0)],
        "source string, weight double",
    )
    plan = plan_mix(
        corpus(spark, [(n, "w w", source) for n, source in enumerate("abcd")]), weights
    )
    assert sorted_rows(plan.select("source", "copies")) == [
        ("a", 2),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]
    assert mix_sources(
        corpus(spark, []), cyclic_weights(corpus(spark, []), [1])
    ).isEmpty()
