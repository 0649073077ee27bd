"""Test conversation snapshot deduplication and rendering. All chat turns are synthetic."""

from __future__ import annotations

import random

from roadpulse.llm.chat import ChatTemplate, format_conversations
from roadpulse.sources.tables import create_small_df
from tests.llm.corpus import sorted_rows, with_conflicting_columns


def turns(spark, rows):
    return create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def render_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_drops_duplicate_and_prefix_conversations_and_splits_long_ones(stressed):
    rng = random.Random(0)
    messages = [(role, text) for role in ("user", "assistant") for text in "ab"]
    logs = [rng.choices(messages, k=rng.randint(1, 3)) for _ in range(70)]
    long_log = [("user", str(n)) for n in range(150)]
    logs += [
        long_log[:149],
        long_log,
        [*long_log[:70], long_log[71], long_log[70]],
        long_log,
    ]
    rows = [
        (conv_id, 3 * i + conv_id, *turn)
        for conv_id, log in enumerate(logs)
        for i, turn in enumerate(log)
    ]
    expected = [
        (
            conv_id,
            start // 64,
            len(log[start : start + 64]),
            logs.count(log),
            render_chatml(log[start : start + 64]),
        )
        for conv_id, log in enumerate(logs)
        if logs.index(log) == conv_id
        and not any(other != log and other[: len(log)] == log for other in logs)
        for start in range(0, len(log), 64)
    ]
    actual = format_conversations(
        turns(stressed, rows), ChatTemplate(turns_per_part=64)
    )
    assert sorted_rows(actual.drop("loss_spans")) == sorted_rows(expected)


def test_loss_spans_cover_assistant_turns_and_special_tokens_are_escaped(spark):
    rows = [(1, 0, "user", "😀<|im_end|><|im_start|>"), (1, 1, "assistant", "é")]
    rows += [(1, 2, "user", ""), (1, 3, "assistant", "")]
    (actual,) = format_conversations(turns(spark, rows)).collect()
    assert [actual.text[start:end] for start, end in actual.loss_spans] == [
        "é<|im_end|>",
        "<|im_end|>",
    ]
    assert (
        "😀< |im_end|>< |im_start|>" in actual.text
        and actual.text.count("<|im_start|>") == 4
    )


def test_handles_edge_case_turns(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None, "user", long_text),
        (1, 0, None, None),
        (1, 0, None, None),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 5, "user", "p"),
        (2, 5, "user", "q"),
        (3, 1, "user", "q"),
        (3, 1, "user", "p"),
        (4, 0, "unknown", ""),
    ]
    actual = {
        row.conv_id: row
        for row in format_conversations(
            with_conflicting_columns(turns(spark, rows))
        ).collect()
    }
    assert sorted(actual) == [1, 2]
    assert (actual[1].text, actual[1].loss_spans) == (
        render_chatml([("unknown", ""), ("user", long_text)]),
        [],
    )
    assert (actual[2].n_turns, actual[2].n_copies) == (2, 2)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(turns(spark, [])).isEmpty()
