"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality, ...) and ``conversations``
(conv_id, turn, role, text). Every report covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.chat import format_conversations
from roadpulse.llm.context_tree import context_tree_scores
from roadpulse.llm.exact_dedup import build_digest_index, find_exact_duplicates
from roadpulse.llm.mixing import cyclic_weights, plan_mix
from roadpulse.llm.near_dedup import Similarity, find_near_duplicates
from roadpulse.llm.piece_model import PieceModel
from roadpulse.llm.quality_classifier import fit_quality_classifier, score_quality
from roadpulse.llm.quality_rules import evaluate_quality
from roadpulse.llm.rows import KEY
from roadpulse.llm.sharding import assign_shards
from roadpulse.llm.tokenizing import encode_texts
from roadpulse.llm.unigram import unigram_scores
from roadpulse.sources.folders import join_path
from roadpulse.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("int").alias("label")
    )


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return PieceModel.load(
        spark,
        join_path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
    )


def select_lower_id_half(docs: DataFrame) -> DataFrame:
    """Select the lower half of the id range as a stand-in for historical data, so the smallest id stays canonical."""
    min_id, max_id = (
        bound or 0 for bound in docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    return docs.filter(F.col("doc_id") <= (min_id + max_id) // 2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a context tree and a unigram model, both trained on nine of ten folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, folds=10)
    baseline = unigram_scores(docs, ~held_out).dropDuplicates([KEY])
    scores = (
        context_tree_scores(docs, ~held_out)
        .join(baseline, KEY)
        .withColumn("held_out", held_out)
    )
    return scores.select(
        "doc_id",
        "held_out",
        *baseline.drop(KEY).columns,
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at 85% similarity. All rows with the canonical id are kept."""
    report = find_near_duplicates(_read_texts(spark, data_dir), Similarity(percent=85))
    return report.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "coalesce(doc_id = component_id, kept) AS kept",
    )


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, excluding any that is a prefix of a longer one."""
    return format_conversations(
        spark.read.parquet(table_path(data_dir, "conversations"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, looking up all rows in an index of the id range's lower half."""
    docs = _read_texts(spark, data_dir)
    history = select_lower_id_half(docs)
    report = find_exact_duplicates(docs, history, build_digest_index(history))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return report.select(
        "doc_id", "keep_id", "group_size", "kept", digest, "in_history"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each text's token ids and decoded text, and the number of source bytes its tokens span."""
    model = load_tokenizer(spark, tokenizer_dir)
    return encode_texts(
        read_documents(spark, data_dir), model, ("ids", "starts", "ends", "decoded")
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("ends", F.lit(-2)) - F.get("starts", 0))
        .cast("bigint")
        .alias("source_bytes"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a source mix 1.5 times the size of the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).drop(KEY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding a third of the labels out of training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    model = fit_quality_classifier(
        docs, read_quality_labels(spark, data_dir).filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards. Adding shards moves boundaries, so ``grown_shard`` is null."""
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assignments = assign_shards(_read_texts(spark, data_dir), SHARDS)
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "byte_offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the learnt rule that rejects it, if any."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    report = evaluate_quality(
        _read_texts(spark, data_dir), read_quality_labels(spark, data_dir)
    )
    return report.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
