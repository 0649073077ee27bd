"""Test text statistics against brute force, and both learners on held-out rows. Low-quality texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm.additive_model import (
    AdditiveModel,
    AdditiveSettings,
    fit_additive_model,
)
from roadpulse.llm.decision_list import learn_decision_list
from roadpulse.llm.quality_classifier import fit_quality_classifier, score_quality
from roadpulse.llm.quality_rules import drop_low_quality_documents, evaluate_quality
from roadpulse.llm.text_features import FEATURES, text_features
from roadpulse.llm.text_statistics import text_statistics
from roadpulse.sources.tables import create_small_df
from tests.llm.corpus import (
    sorted_rows,
    corpus,
    make_labels_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def brute_force_statistics(text):
    words = words_of(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def labelled_rows():
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", " 0123 "),
    ]
    texts = (generate_text(n, 30 + n % 90) for n in range(400))
    return [
        (n, corruptions[n % 10](text) if n % 10 < 3 else text, int(n % 10 >= 3))
        for n, text in enumerate(texts)
    ]


def test_statistics_match_brute_force_on_unlabelled_edge_case_and_repetitive_texts(
    spark,
):
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(["a ", "<b\n", "a\r\n", " \n"], k=n)))
        for n in range(150)
    ]
    rows += [(300 + n, "x " * n) for n in (7, 8, 9, 100_000)]
    actual_df = evaluate_quality(
        with_conflicting_columns(corpus(spark, rows)), make_labels_df(spark, [])
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert sorted_rows(actual_df.select(*columns)) == sorted_rows(
        (row[0], *brute_force_statistics(row[1])) for row in rows
    )


def test_counts_character_classes_and_splits_words_only_on_ascii_whitespace(spark):
    code_points = [
        *range(0x180),
        0x416,
        0x436,
        0x660,
        0x2003,
        0x2028,
        0x3000,
        0x1D400,
        0x1F600,
    ]
    docs_df = corpus(
        spark, [(code_point, f"a{chr(code_point)}b") for code_point in code_points]
    )
    actual_df = text_statistics(docs_df, docs_df.doc_id).select(
        "doc_id", "n_words", "n_symbols", "n_capitals", "n_digits", "n_exclamations"
    )

    def expected_counts(char):
        class_flags = (
            char in "#*$%&|<>",
            category(char) == "Lu",
            char in "0123456789",
            char == "!",
        )
        return len(words_of(f"a{char}b")), *map(int, class_flags)

    assert sorted_rows(actual_df) == sorted_rows(
        (code_point, *expected_counts(chr(code_point))) for code_point in code_points
    )


def test_decision_list_recovers_conjunction_and_second_rule_from_noisy_labels(spark):
    x, y, z, noise = np.random.default_rng(0).uniform(1, 9, (4, 3000)).round(1)
    true_labels = ((x > 6) & (y <= 4)) | (z > 8)
    rows = zip(
        *(
            column.tolist()
            for column in (
                x,
                y,
                z,
                true_labels ^ (noise < 1.2),
                np.arange(3000) % 3 == 0,
                true_labels,
            )
        )
    )
    schema = "x double, y double, z double, positive boolean, for_pruning boolean, truth boolean"
    examples_df = create_small_df(spark, rows, schema)
    model = learn_decision_list(examples_df, ["x", "y", "z"])
    assert {"x", "y"} in [
        {condition.feature for condition in rule.conditions} for rule in model.rules
    ]
    assert (
        examples_df.filter(model.first_match().isNotNull() != examples_df.truth).count()
        < 45
    )
    assert len(model.rules) <= 4


def test_decision_list_learns_no_rules_from_random_labels(spark):
    x, noise = np.random.default_rng(1).uniform(1, 9, (2, 2000)).tolist()
    rows = [
        (value, noise_value < 3, i % 3 == 0)
        for i, (value, noise_value) in enumerate(zip(x, noise))
    ]
    examples_df = create_small_df(
        spark, rows, "x double, positive boolean, for_pruning boolean"
    )
    assert not learn_decision_list(examples_df, ["x"]).rules


def test_learned_rules_drop_unlabelled_low_quality_rows_and_preserve_clean_rows(spark):
    rows = labelled_rows() + [
        (None, generate_text(1, 50), 1),
        (399, labelled_rows()[399][1], 1),
    ]
    labels = [(n, label) for n, _, label in rows[:200]] + [
        (None, 0),
        (5, None),
        (6, 0),
        (7, 1),
        (8, 7),
    ]
    docs_df = with_conflicting_columns(corpus(spark, [row[:2] for row in rows]))
    filtered_df = drop_low_quality_documents(docs_df, make_labels_df(spark, labels))
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(
        row[:2] for row in rows if row[2]
    )


def test_additive_model_requires_pairwise_term_to_learn_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    baseline, pairwise = (
        fit_additive_model(features[:4000], labels[:4000], AdditiveSettings(pairs=n))
        for n in (0, 1)
    )
    predictions = (
        model.probabilities(features[4000:]) >= 0.5 for model in (baseline, pairwise)
    )
    baseline_accuracy, pairwise_accuracy = (
        (predicted == labels[4000:]).mean() for predicted in predictions
    )
    assert (
        baseline_accuracy < 0.6
        and pairwise_accuracy > 0.95
        and pairwise.terms[-1].features == (1, 3)
    )
    assert (
        AdditiveModel.from_json(pairwise.to_json()).probabilities(features)
        == pairwise.probabilities(features)
    ).all()


def test_text_features_match_hand_computed_values_and_are_batch_independent():
    texts = ["A a b!\nA a b!\n\n(1#", *(text or "" for _, text, _ in edge_case_rows())]
    batch_features = text_features(pa.array(texts))
    expected = [
        2 / 18,
        1 / 18,
        7 / 18,
        0,
        2 / 18,
        1 / 18,
        1 / 18,
        7,
        11 / 7,
        1,
        3 / 7,
        2 / 7,
        1 / 5,
        7 / 3,
        1 / 3,
    ]
    assert dict(zip(FEATURES, batch_features[0])) == pytest.approx(
        dict(zip(FEATURES, expected, strict=True))
    )
    assert (
        batch_features == np.vstack([text_features(pa.array([text])) for text in texts])
    ).all()


def test_classifier_predicts_held_out_labels_and_samples_deterministically(spark):
    rows = labelled_rows()
    labels_df = make_labels_df(
        spark,
        [(n, label) for n, _, label in rows[:300]] + [(None, 1), (1, None), (2, 0)],
    )
    docs_df = with_conflicting_columns(
        corpus(spark, [row[:2] for row in rows + rows[:5]])
    )
    model = fit_quality_classifier(docs_df, labels_df, max_examples=200)
    assert (
        model.to_json()
        == fit_quality_classifier(
            docs_df.repartition(5), labels_df, max_examples=200
        ).to_json()
    )
    actual_df = score_quality(docs_df.filter("doc_id >= 300"), model).select(
        "doc_id", "predicted"
    )
    assert sorted_rows(actual_df) == sorted_rows(
        (n, label) for n, _, label in rows[300:]
    )

    edge_case_scores = score_quality(
        with_conflicting_columns(corpus(spark, edge_case_rows())), model
    ).collect()
    assert len(edge_case_scores) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in edge_case_scores
    )
    assert len({row.score for row in edge_case_scores if row.doc_id in (2, 3)}) == 1


def test_handles_empty_labels_single_class_and_empty_corpus(spark):
    docs_df = corpus(spark, [(1, "a"), (2, None)])
    empty_df = corpus(spark, [])
    assert sorted_rows(
        score_quality(
            docs_df, fit_quality_classifier(docs_df, make_labels_df(spark, []))
        )
    ) == [(1, 0.5, 1), (2, 0.5, 1)]
    negative_labels_df = make_labels_df(spark, [(2, 0)])
    assert sorted_rows(
        score_quality(
            docs_df, fit_quality_classifier(docs_df, negative_labels_df)
        ).select("predicted")
    ) == [(0,), (0,)]
    assert score_quality(
        empty_df, fit_quality_classifier(empty_df, negative_labels_df)
    ).isEmpty()
    assert drop_low_quality_documents(empty_df, negative_labels_df).isEmpty()
