"""Test context tree weighting (CTW) and unigram scores against brute-force reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.context_tree import context_tree_scores
from roadpulse.llm.unigram import unigram_scores
from tests.llm.corpus import (
    sorted_rows,
    corpus,
    lower_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def iter_bit_events(text, depth):
    data = b"\n" * depth + " ".join(lower_words(text)).encode() + b"\n"
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from (
            (bits[:n], data[i - depth : i][::-1], int(bits[n])) for n in range(8)
        )


def ctw_probability(events, level, depth) -> Fraction:
    """Compute the weighted probability of a node's (context, bit) events using exact arithmetic."""
    kt_estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        children[context[: level + 1]].append((context, bit))
    if level == depth or not events:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            ctw_probability(child, level + 1, depth) for child in children.values()
        )
    ) / 2


def brute_force_score(text, train_texts, depth):
    trees = defaultdict(list)
    for prefix, context, bit in (
        event
        for train_text in train_texts
        for event in iter_bit_events(train_text, depth)
    ):
        trees[prefix].append((context, bit))
    return sum(
        math.log10(
            ctw_probability([*trees[prefix], (context, bit)], 0, depth)
            / ctw_probability(trees[prefix], 0, depth)
        )
        for prefix, context, bit in iter_bit_events(text, depth)
    )


@pytest.mark.parametrize(
    ("depth", "broadcast_units"), [(1, 1000), (2, 0), (4, 1000), (5, 12)]
)
def test_context_tree_scores_match_brute_force(spark, depth, broadcast_units):
    train_texts = ["the cat  sat on The mat", "the cat ate", "thé end", "", "the cat"]
    texts = [*train_texts, "the mat sat", None, "Zq\x00😀"]
    scores = context_tree_scores(
        corpus(spark, list(enumerate(texts))),
        F.col("doc_id") < 5,
        depth,
        broadcast_units,
    )
    actual = dict(scores.select("doc_id", "score").collect())
    assert actual == pytest.approx(
        {i: brute_force_score(text, train_texts, depth) for i, text in enumerate(texts)}
    )


def test_held_out_text_has_lower_bits_per_byte_than_reversed_text(spark):
    rows = [(seed, generate_text(seed, 200)) for seed in range(40)] + [
        (40, generate_text(40, 200)),
        (41, generate_text(40, 200)[::-1]),
    ]
    scores = context_tree_scores(corpus(spark, rows), F.col("doc_id") < 40)
    bits_per_byte = dict(scores.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[40] < 2 < 5 < bits_per_byte[41]


def test_untrained_model_scores_edge_case_rows_at_eight_bits_per_byte(spark):
    scores = context_tree_scores(
        with_conflicting_columns(corpus(spark, edge_case_rows())),
        F.lit(None).cast("boolean"),
    )
    expected = [
        (doc_id, len(" ".join(lower_words(text)).encode()) + 1, 8.0)
        for doc_id, text, _ in edge_case_rows()
    ]
    assert sorted_rows(
        scores.select("doc_id", "n_bytes", F.round("bits_per_byte", 9))
    ) == sorted_rows(expected)


@pytest.mark.parametrize("broadcast_units", [0, 50, 10**6])
def test_unigram_scores_match_brute_force_on_edge_case_rows(stressed, broadcast_units):
    tokenized = [
        (doc_id, [*lower_words(text), None]) for doc_id, text, _ in edge_case_rows()
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id is not None and doc_id % 2
        for token in tokens
    )
    total = sum(counts.values())

    def score(tokens):
        return round(
            sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
            4,
        )

    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score(tokens),
        )
        for doc_id, tokens in tokenized
    ]
    docs = with_conflicting_columns(corpus(stressed, edge_case_rows()))
    actual = unigram_scores(
        docs, F.col("doc_id") % 2 != 0, broadcast_units=broadcast_units
    )
    columns = (
        "row_key.doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        F.round("base_score", 4),
    )
    assert sorted_rows(actual.select(*columns)) == sorted_rows(expected)


def test_empty_corpus_returns_no_scores(spark):
    assert context_tree_scores(corpus(spark, []), F.lit(True)).isEmpty()
    assert unigram_scores(corpus(spark, []), F.lit(True)).isEmpty()
