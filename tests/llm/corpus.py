"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = ("an", "be", "co", "di", "er", "fu", "ga", "hé", "in", "jo", "ka", "lü")

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "winner",
    "kept",
    "size",
    "count",
    "copies",
    "shard",
    "slot",
    "digest",
    "label",
    "score",
    "train",
    "words",
    "weight",
    "position",
    "node",
    "ids",
    "_key",
    "_salt",
    "_range",
    "a.b",
    "odd `name`",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words_of(text)]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Sequence[int], prefix: object) -> str:
    return " ".join(
        f"{prefix}-{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, unusual whitespace, duplicate IDs and rows."""
    return [
        (1, generate_text(1, 60), "a"),
        (1, generate_text(1, 60), "a"),
        (1, generate_text(2, 45), "a"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n\x0b\x0c\r ", "b"),
        (5, "One", "b"),
        (6, "one", "B"),
        (7, "no\u00a0break \u2003em \x1cfile \x85next İÉ 😀 \x00nul", "é"),
        (8, generate_text(3, 40_000), "b"),
        (9, generate_text(1, 60).replace(" ", "\n\t"), None),
        (-4, generate_text(4, 30), "😀"),
        (2**62, generate_text(4, 30), "￮"),
        (None, generate_text(4, 30), "a"),
        (None, generate_text(5, 30), None),
        (None, None, None),
        (None, None, None),
    ]


def corpus(
    spark: SparkSession, rows: Sequence[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    return create_small_df(
        spark, [(*row, "a")[:3] for row in rows], DOCUMENT_SCHEMA
    ).repartition(partitions)


def make_labels_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, label int")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples, sorted by repr for null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
