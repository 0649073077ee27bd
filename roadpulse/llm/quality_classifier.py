"""Document quality scoring with an additive model over text features.

Feature extraction and scoring run in Spark. The model is fitted on a bounded sample of labelled rows. It has only
a few thousand parameters and is serialised with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.additive_model import (
    AdditiveModel,
    AdditiveSettings,
    fit_additive_model,
)
from roadpulse.llm.arrays import map_texts, matrix_rows, slice_text_batches
from roadpulse.llm.rows import majority_labels, text_or_empty
from roadpulse.llm.text_features import FEATURES, text_features
from roadpulse.operators.joins import lookup_join
from roadpulse.sources.scratch import materialize, scratch_scope


@scratch_scope()
def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    settings: AdditiveSettings = AdditiveSettings(),
) -> AdditiveModel:
    """Fit a classifier to ``labels`` (``doc_id``, ``label``) on the texts of at most ``max_examples`` labelled ids.

    Ids present in ``docs`` are sampled by hash, so a rerun fits the same model. Labels are resolved by majority vote;
    null labels and null ids are ignored. An id with several rows contributes only its smallest feature vector.
    With no training examples, the model scores everything 0.5.
    """
    matched_labels = materialize(
        majority_labels(labels).join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    sampled_labels = _sample_labels(matched_labels, max_examples)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.drop_columns("text").append_column(
                "features", matrix_rows(text_features(batch["text"]))
            )

    labelled = lookup_join(_select_texts(docs), sampled_labels, ["doc_id"], "inner")
    labelled = map_texts(
        labelled, extract_features, "doc_id bigint, label int, features array<float>"
    )
    examples = (
        labelled.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        np.asfortranarray(feature_matrix), examples["label"].to_numpy(), settings
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of label 1) and ``predicted`` (1 if score >= 0.5) for each row.

    The score depends only on the full text, and a null text is treated as empty. Null ids stay null, duplicate rows
    are each scored, and an empty corpus returns no rows. No shuffle is needed.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            scores = model.probabilities(text_features(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    scored = map_texts(
        _select_texts(docs), score_batches, "doc_id bigint, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty())


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` ids with the lowest hashes. A loose pre-filter limits how many rows are sorted."""
    total = labels.count()
    if total <= sample_size:
        return labels
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(2**53)
    return materialize(
        labels.filter(uniform_hash < (2 * sample_size + 100) / total)
        .orderBy(uniform_hash, "doc_id")
        .limit(sample_size),
        "sample",
    )
