"""Filter out low-quality documents with interpretable rules learnt from labels, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.decision_list import (
    CoveringSettings,
    DecisionList,
    learn_decision_list,
)
from roadpulse.llm.rows import majority_labels
from roadpulse.llm.text_statistics import RATIOS, text_statistics
from roadpulse.operators.joins import lookup_join
from roadpulse.sources.scratch import materialize, scratch_scope

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
FEATURES = (*RATIOS, "n_words")


@scratch_scope()
def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    settings: CoveringSettings = CoveringSettings(),
) -> DecisionList:
    """Learn rules over :func:`text_statistics` that match documents whose ``label`` is 0, using all labels.

    A third of the ids is held out for pruning. Labels are joined on ``doc_id`` and resolved by majority vote; null
    labels and null ids are ignored. No rules are learnt unless both classes are present.
    """
    examples = statistics.join(majority_labels(labels), "doc_id").select(
        *FEATURES,
        (F.col("label") == 0).alias("positive"),
        (F.pmod(F.xxhash64("doc_id"), 3) == 0).alias("for_pruning"),
    )
    return learn_decision_list(
        materialize(examples.hint("rebalance"), "examples"), FEATURES, settings
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``rule`` (the first to match) and ``kept`` (neither)."""
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    evaluated = statistics.withColumns(
        {"base_failed": base_failed, "rule": rules.first_match()}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, settings: CoveringSettings = CoveringSettings()
) -> DataFrame:
    """Learn rules from the labelled rows and return every row's text statistics and filter result.

    Null and empty texts fail as too short. Rows with a null id are evaluated like any other, duplicate rows each get
    the same result, and an empty corpus returns no rows.
    """
    statistics = materialize(text_statistics(docs, F.col("doc_id")), "text-statistics")
    return apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels, settings)
    )


def drop_low_quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_quality` keeps, unchanged.

    Training computes statistics for labelled texts only. The rules then filter the corpus in one pass with no shuffle.
    """
    labelled = lookup_join(
        docs.select("doc_id", "text"), labels.select("doc_id"), ["doc_id"], "left_semi"
    )
    rules = learn_quality_rules(text_statistics(labelled, F.col("doc_id")), labels)
    return (
        apply_quality_rules(text_statistics(docs, F.struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )
