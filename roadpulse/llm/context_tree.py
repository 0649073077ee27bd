"""Score texts with byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. A decision has one node per context length, from 0 to ``depth``
bytes, which counts the zeros and ones observed in training. A node's weighted probability is the mean of its own
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. The ratio of the two sets
its mixture weight relative to longer contexts. Scoring uses the trained tree and does not update it.

An *n-gram* is an integer with the predicted byte in the low bits and its context above, most recent byte highest.
A *node* ID has the same context, or its most recent part, above a sentinel 1 bit followed by the bits already coded.
The deep half of the tree splits into independent subtrees of at most 256**3 n-grams, which are distributed across
tasks. The upper half has contexts of at most two bytes, so it has under 17 million nodes for any corpus and is
broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.arrays import to_list_array, flatten_strings, split_words
from roadpulse.llm.rows import KEY, doc_id_from_key
from roadpulse.llm.unit_sums import count_units, sum_by_document
from roadpulse.session import shuffle_partitions
from roadpulse.sources.scratch import materialize, materialized

MAX_DEPTH = 5
# End-of-text marker, also used to pad the initial context. It never occurs inside a word.
_BOUNDARY = ord("\n")
_GRAMS_PER_BUNDLE = 50_000


@materialized
def context_tree_scores(
    docs: DataFrame,
    train: Column,
    depth: int = MAX_DEPTH,
    broadcast_units: int = 1 << 21,
) -> DataFrame:
    """Train on the rows where ``train`` is true and score all rows.

    Returns ``doc_id``, ``n_bytes``, ``score`` (the text's log10 probability), ``bits_per_byte`` and ``row_key`` for
    each row. Before coding, words are ASCII-lowercased and joined by single spaces, and an end-of-text byte is added.

    A null or empty text is coded as the end-of-text byte alone. A null ``train`` is treated as false, and without
    training data every byte costs eight bits. Duplicate rows are counted and scored separately, null IDs stay null,
    and an empty corpus returns no rows. ``broadcast_units`` limits how many n-grams are broadcast rather than joined
    and does not affect the scores.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be 1 to {MAX_DEPTH} bytes")
    extract_units = partial(_extract_ngrams, depth=depth)
    code_lengths = _code_lengths(count_units(docs, extract_units, train), depth)
    return sum_by_document(
        docs, extract_units, code_lengths, ["bits"], broadcast_units
    ).select(
        doc_id_from_key(),
        F.col("n_units").alias("n_bytes"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_units")).alias("bits_per_byte"),
        KEY,
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    data, offsets = flatten_strings(
        pc.binary_join(to_list_array(words, word_offsets), pa.scalar(" ", words.type))
    )
    # Pad each text with boundary bytes on both sides. Eight extra bytes keep the last unaligned read in bounds.
    padded = np.insert(
        data, np.append(np.repeat(offsets, depth), [len(data)] * 8), _BOUNDARY
    )
    num_positions = len(data) + depth * len(texts)
    contexts = np.ndarray(num_positions, "<i8", padded, strides=1) & (256**depth - 1)
    ngrams = contexts << 8 | padded[depth : depth + num_positions]
    ends = offsets[1:] + depth * np.arange(len(texts))
    return np.delete(
        ngrams, (ends[:, None] + np.arange(1, depth)).ravel()
    ), offsets + np.arange(len(offsets))


def _code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's code length in ``bits``.

    The first pass aggregates the subtrees to build the upper tree. The second mixes the predictions of both halves.
    """
    spark = counts.sparkSession
    num_upper_levels = (depth + 1) // 2
    num_subtree_levels = depth + 1 - num_upper_levels
    num_buckets = max(shuffle_partitions(spark), counts.count() // _GRAMS_PER_BUNDLE)
    bucket_id = F.pmod(
        F.xxhash64(F.shiftright("unit", 8 * num_subtree_levels)), num_buckets
    )
    subtrees = counts.withColumn("bundle", bucket_id).groupBy("bundle")

    def aggregate_subtrees(ngrams: pa.Table) -> pa.Table:
        top = _TreeLevel.leaves(ngrams).upwards(num_subtree_levels + 1)[-1]
        return pa.table(
            {
                "node": top.nodes,
                "zeros": top.counts[0],
                "ones": top.counts[1],
                "split": top.log_split,
            }
        )

    partial_stats = subtrees.applyInArrow(
        aggregate_subtrees, "node bigint, zeros double, ones double, split double"
    )
    node_stats = partial_stats.groupBy("node").sum("zeros", "ones", "split").toArrow()
    levels = _TreeLevel.gather(
        *(column.to_numpy() for column in node_stats.columns)
    ).upwards(num_upper_levels)
    upper_predictors_bc = spark.sparkContext.broadcast(
        [level.predictor() for level in levels]
    )

    def score_ngrams(ngrams: pa.Table) -> pa.Table:
        subtree_predictors = [
            level.predictor()
            for level in _TreeLevel.leaves(ngrams).upwards(num_subtree_levels)
        ]
        bits = _mixture_code_lengths(
            ngrams["unit"].to_numpy(), subtree_predictors + upper_predictors_bc.value
        )
        return pa.table({"unit": ngrams["unit"], "seen": ngrams["seen"], "bits": bits})

    lengths = materialize(
        subtrees.applyInArrow(score_ngrams, "unit bigint, seen bigint, bits double"),
        "code-lengths",
    )
    upper_predictors_bc.destroy()
    return lengths


@dataclass(frozen=True)
class _TreeLevel:
    """One tree level: sorted ``nodes``, their zero and one ``counts``, and their children's joint log probability."""

    nodes: np.ndarray
    counts: np.ndarray
    log_split: np.ndarray

    @classmethod
    def gather(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_split: np.ndarray | None,
    ) -> _TreeLevel:
        """Sum the entries by node ID. For leaves, ``log_split`` is None and defaults to their own KT estimate."""
        ids, inverse = np.unique(nodes, return_inverse=True)
        counts = np.stack([np.bincount(inverse, zeros), np.bincount(inverse, ones)])
        return cls(
            ids,
            counts,
            (
                _kt_log_probability(counts)
                if log_split is None
                else np.bincount(inverse, log_split)
            ),
        )

    @classmethod
    def leaves(cls, ngrams: pa.Table) -> _TreeLevel:
        nodes, bits = _bit_decisions(ngrams["unit"].to_numpy())
        train_counts = np.repeat(ngrams["trained"].to_numpy(), 8)
        return cls.gather(nodes, train_counts * (1 - bits), train_counts * bits, None)

    def upwards(self, num_levels: int) -> list[_TreeLevel]:
        """Return ``num_levels`` levels, starting with this one and moving towards the root."""
        if num_levels == 1:
            return [self]
        log_weighted = np.logaddexp(
            _kt_log_probability(self.counts), self.log_split
        ) - math.log(2)
        return [
            self,
            *self.gather(_parents(self.nodes), *self.counts, log_weighted).upwards(
                num_levels - 1
            ),
        ]

    def predictor(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes, their KT probabilities of 0 and 1, and their mixture weights relative to deeper nodes."""
        log_kt = _kt_log_probability(self.counts)
        weights = np.exp(log_kt - np.logaddexp(log_kt, self.log_split))
        return self.nodes, (self.counts + 0.5) / (self.counts.sum(axis=0) + 1), weights


def _mixture_code_lengths(
    ngrams: np.ndarray, predictors: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the code length of each n-gram's predicted byte, mixing all levels' ``predictors`` (deepest first)."""
    path, bits = _bit_decisions(ngrams)
    prob = None
    for nodes, kt_probs, weights in predictors:
        idx = np.searchsorted(nodes, path)
        prob = (
            kt_probs[bits, idx]
            if prob is None
            else weights[idx] * kt_probs[bits, idx] + (1 - weights[idx]) * prob
        )
        path = _parents(path)
    return -np.log2(prob).reshape(-1, 8).sum(axis=1)


def _bit_decisions(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and bit value for each of an n-gram's eight binary decisions."""
    with_sentinel = (ngrams[:, None] & 255) | 256
    shifts = np.arange(8, 0, -1)
    return ((ngrams[:, None] & ~255) | (with_sentinel >> shifts)).ravel(), (
        (with_sentinel >> (shifts - 1)) & 1
    ).ravel()


def _parents(nodes: np.ndarray) -> np.ndarray:
    return (nodes >> 16 << 8) | (nodes & 255)


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given zero and one counts."""
    gamma_args, inverse = np.unique(
        np.append(counts + 0.5, counts.sum(axis=0) + 1), return_inverse=True
    )
    zeros_term, ones_term, total_term = np.array(
        [math.lgamma(x) for x in gamma_args.tolist()]
    )[inverse].reshape(3, -1)
    return zeros_term + ones_term - total_term - math.log(math.pi)
