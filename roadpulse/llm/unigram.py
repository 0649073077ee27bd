"""A unigram language model with additive smoothing, used as the baseline for the context tree's scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.arrays import hash_strings, split_words
from roadpulse.llm.rows import KEY
from roadpulse.llm.unit_sums import count_units, sum_by_document
from roadpulse.sources.scratch import materialized


@materialized
def unigram_scores(
    docs: DataFrame,
    train: Column,
    smoothing: float = 0.1,
    broadcast_units: int = 1 << 20,
) -> DataFrame:
    """Return ``row_key``, ``n_tokens``, ``n_known``, ``train_tokens`` and log10 probability ``base_score`` per row.

    Tokens are the ASCII-lowercased words plus one EOS token; null or empty text has only the EOS token. Given N
    tokens and vocabulary size V in the rows where ``train`` is true, a token with count c has probability
    (c + s) / (N + s * (V + 1)), where s is ``smoothing``.
    """
    counts_df = count_units(docs, _hash_tokens, train)
    train_tokens, vocab_size = counts_df.agg(
        F.zeroifnull(F.sum("trained")), F.count_if(F.col("trained") > 0)
    ).first()
    metrics = {
        "base_score": F.log10(
            (F.col("trained") + smoothing)
            / (train_tokens + smoothing * (vocab_size + 1))
        ),
        "n_known": (F.col("trained") > 0).cast("double"),
    }
    return sum_by_document(
        docs,
        _hash_tokens,
        counts_df.withColumns(metrics),
        list(metrics),
        broadcast_units,
    ).select(
        KEY,
        F.col("n_units").alias("n_tokens"),
        F.col("n_known").cast("bigint"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes, with 0 appended to each text as the EOS token, and the per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return np.insert(
        hash_strings(words).view(np.int64), offsets[1:], 0
    ), offsets + np.arange(len(offsets))
