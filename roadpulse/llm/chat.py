"""Convert chat logs to training texts, deduplicating partial conversation snapshots.

A service that logs the full history with every request stores an n-turn conversation up to n times, each copy a
prefix of the next. Each turn gets a rolling prefix hash, and a conversation is dropped if its final hash matches a
proper prefix of another. Deduplication uses only the hashes, so the texts are shuffled just once, for rendering.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.rows import text_or_empty
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.pieces import SeriesSpec
from roadpulse.operators.series import with_series_columns, running_sum, series_sum
from roadpulse.sources.scratch import materialize, materialized

_TURN_KEY = "turn_key"
_SPAN_ACCUMULATOR_TYPE = (
    "struct<length: bigint, spans: array<struct<start: bigint, end: bigint>>>"
)
_CONVERSATION = SeriesSpec(keys=("conv_id",), order=("turn", "digest"))


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format, ChatML by default. A turn is ``start``, the role, a newline, the text, ``end`` and a newline.

    Loss is computed on the text and ``end`` of ``trained_roles``. Each output row holds up to ``turns_per_part`` turns.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"
    turns_per_part: int = 1024


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Deduplicate and render conversations, dropping any that is a prefix of a longer one.

    ``turns_df`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``part``,
    ``n_turns``, ``n_copies``, ``text`` and ``loss_spans``, the half-open character ranges to train on. Each
    conversation is one row unless it exceeds ``turns_per_part``, in which case its parts, numbered from 0, concatenate
    to the full text. Among ``n_copies`` identical conversations, the smallest ``conv_id`` is kept.

    Turns are compared by role and text; ``turn`` only determines their order. Null turn numbers sort last, ties are
    broken by digest, and duplicate rows count once. Null texts become empty, null roles become ``missing_role``, and
    rows with a null ``conv_id`` are dropped. Special tokens in a role or text are escaped with a space after their
    first character to prevent turn injection. Empty input yields no rows.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role)).alias(
        "role"
    )
    df = turns_df.filter(F.isnotnull("conv_id")).select(
        "conv_id", F.col("turn").cast("bigint"), role, text_or_empty()
    )
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    ).alias("digest")
    df = df.select(F.struct("conv_id", "turn", digest).alias(_TURN_KEY), "role", "text")
    hashes_df = _prefix_hashes(df.select(f"{_TURN_KEY}.*"))
    hashes_df = hashes_df.withColumn(
        "part", F.expr(f"(position - 1) div {template.turns_per_part}")
    )

    # Most conversations fit in one part, so the lookup table only needs the turns after part 0.
    lookup_df = hashes_df.filter("part > 0").select(
        F.struct("conv_id", "turn", "digest").alias(_TURN_KEY), "part"
    )
    joined_df = (
        lookup_join(df, lookup_df, [_TURN_KEY])
        .select(f"{_TURN_KEY}.*", "role", "text", "part")
        .fillna(0, "part")
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct(_CONVERSATION.sort_key(), "role", "text"))
    )
    parts_df = joined_df.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    return _render(
        parts_df.join(_drop_prefix_conversations(hashes_df), ["conv_id", "part"]),
        template,
    )


@materialized
def _prefix_hashes(keys: DataFrame) -> DataFrame:
    """Compute each distinct turn's ``position``, conversation ``length`` and prefix hash (``high``, ``low``).

    The rolling hash is a running sum of 128-bit hashes of position and turn. Partial sums can be merged, so a
    conversation of any length can be distributed across tasks.
    """
    one = F.lit(1)
    counts = {"position": running_sum(one), "length": series_sum(one)}
    indexed_df = materialize(
        with_series_columns(materialize(keys.distinct()), _CONVERSATION, folds=counts),
        "positions",
    )
    halves = {
        "high": F.substring("digest", 1, 16),
        "low": F.substring("digest", 17, 16),
    }
    hash_sums = {
        name: running_sum(F.xxhash64("position", half).cast("decimal(28)"))
        for name, half in halves.items()
    }
    return with_series_columns(indexed_df, _CONVERSATION, folds=hash_sums)


def _drop_prefix_conversations(hashes_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``part`` and ``n_copies`` for distinct conversations that are not a prefix of another."""
    prefixes_df = hashes_df.filter("position < length").select("high", "low").distinct()
    by_final_hash = hashes_df.filter("position = length").groupBy("high", "low", "part")
    deduped_df = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    maximal_df = deduped_df.join(prefixes_df, ["high", "low"], "left_anti")
    return maximal_df.select(
        "conv_id", F.explode(F.sequence(F.lit(0), "part")).alias("part"), "n_copies"
    )


def _render(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.start),
            _escape_special_tokens(turn["role"], template),
            F.lit("\n"),
        )
        text = F.concat(
            header,
            _escape_special_tokens(turn["text"], template),
            F.lit(f"{template.end}\n"),
        )
        loss_start = F.when(
            turn["role"].isin(*template.trained_roles), F.length(header)
        )
        return F.struct(text.alias("text"), loss_start.alias("trained_from"))

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc["length"] + turn["trained_from"]
        end = acc["length"] + F.length(turn["text"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), (end - 1).alias("end"))
        )
        return F.struct(
            end, F.when(start.isNull(), acc["spans"]).otherwise(updated_spans)
        ).cast(_SPAN_ACCUMULATOR_TYPE)

    initial_acc = F.struct(F.lit(0), F.array()).cast(_SPAN_ACCUMULATOR_TYPE)
    return parts_df.withColumn("turns", F.transform("turns", render_turn)).select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        F.concat_ws("", "turns.text").alias("text"),
        F.aggregate("turns", initial_acc, add_span)["spans"].alias("loss_spans"),
    )


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    pattern = "|".join(
        f"{re.escape(token[0])}(?={re.escape(token[1:])})"
        for token in (template.start, template.end)
    )
    return F.regexp_replace(text, pattern, "$0 ")
