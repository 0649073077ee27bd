"""From raw documents to token ids for training: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
return unmodified rows of ``documents``. The first stage drops null and empty texts, the second drops duplicates, and
the mixing stage then intentionally oversamples rows. Null ids and sources pass through. Empty input yields no rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.exact_dedup import build_digest_index, drop_exact_duplicates
from roadpulse.llm.mixing import cyclic_weights, mix_sources
from roadpulse.llm.near_dedup import drop_near_duplicates
from roadpulse.llm.quality_rules import drop_low_quality_documents
from roadpulse.llm.queries import (
    SOURCE_WEIGHTS,
    load_tokenizer,
    select_lower_id_half,
    read_documents,
    read_quality_labels,
)
from roadpulse.llm.tokenizing import encode_texts
from roadpulse.session import build_session
from roadpulse.sources.scratch import materialized


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or match a rule learnt from the quality labels."""
    return drop_low_quality_documents(docs, read_quality_labels(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    history_df = select_lower_id_half(docs)
    return drop_exact_duplicates(docs, history_df, build_digest_index(history_df))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% similarity of five-word shingles and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mixed corpus, returning ``doc_id``, ``n_tokens`` and ``ids``."""
    return encode_texts(docs, load_tokenizer(spark), outputs=("ids",))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("tokenize", tokenize),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialized(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="a new folder for the token ids")
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
