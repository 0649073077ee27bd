"""Test token IDs, spans and decoding against SentencePiece, with and without a precompiled character map."""

from __future__ import annotations

import random
from itertools import product
from pathlib import Path

import pytest
import sentencepiece

from roadpulse.llm.character_map import Normaliser
from roadpulse.llm.piece_model import PieceModel
from roadpulse.llm.queries import load_tokenizer
from roadpulse.llm.tokenizing import decode_ids, encode_texts
from roadpulse.sources.tables import create_small_df
from tests.llm.corpus import (
    sorted_rows,
    corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

# Spaces, ligatures, combining marks, half-width kana, jamo, control characters and out-of-vocabulary characters.
FRAGMENTS = [
    *"  ▁aeZ1\t\n\x00\x01ﬁ①㍿Ａ\u0301\u0323\u0302ｶﾞ\u1100\u1161\u11a8\u3000\u200b´\ufffd😀𠜎"
]
FRAGMENTS += ["<s>", " the", "    "]


@pytest.fixture(scope="module")
def model(spark):
    return load_tokenizer(spark)


@pytest.mark.parametrize("rules", [None, "nmt_nfkc_cf"])
@pytest.mark.parametrize(("prefix", "tidy"), list(product([True, False], repeat=2)))
def test_ids_and_spans_match_sentencepiece(spark, model, rules, prefix, tidy):
    charsmap = (
        (
            Path(sentencepiece.__file__).parent / "package_data" / f"{rules}.bin"
        ).read_bytes()
        if rules
        else b""
    )
    model = PieceModel.from_proto(
        model.with_normaliser(Normaliser(charsmap, prefix, tidy)).proto
    )
    rng = random.Random(0)
    processor = model.processor()
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 14)) for n in range(3000)]
    for row in encode_texts(
        corpus(spark, list(enumerate(texts))), model, add_end=False
    ).collect():
        expected = processor.encode(
            texts[row.doc_id].encode(), return_type="offset_mapping"
        )
        assert row.ids == expected["ids"], ascii(texts[row.doc_id])
        assert list(zip(row.starts, row.ends)) == expected["offsets"], ascii(
            texts[row.doc_id]
        )


def test_spans_are_byte_offsets_into_original_text(spark, model):
    (row,) = encode_texts(corpus(spark, [(1, "café 𠜎 the")]), model).collect()
    pieces = [
        "café 𠜎 the".encode()[start:end].decode()
        for start, end in zip(row.starts, row.ends)
    ]
    assert pieces == ["café", " ", "", "", "", "𠜎", " the", ""] and row.ids[-1] == 2


def test_edge_case_rows_round_trip_without_shuffle(spark, model):
    docs_df = with_conflicting_columns(
        create_small_df(
            spark, edge_case_rows(), "doc_id bigint, text string, source string"
        )
    )
    encoded_df = encode_texts(docs_df, model, ("ids", "decoded"))
    processor = model.processor()
    expected = [
        (doc_id, processor.encode(text or "", add_eos=True), text or "")
        for doc_id, text, _ in edge_case_rows()
    ]
    assert sorted_rows(encoded_df.drop("n_tokens")) == sorted_rows(expected)
    assert sorted_rows(decode_ids(encoded_df, model)) == sorted_rows(
        [(doc_id, text) for doc_id, _, text in expected]
    )
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_encode_and_decode_handle_empty_and_null_input(spark, model):
    assert encode_texts(corpus(spark, []), model).isEmpty()
    assert sorted_rows(encode_texts(corpus(spark, [(1, None)]), model)) == [
        (1, 1, [2], [0], [0])
    ]
    ids_df = create_small_df(
        spark,
        [(1, None), (2, []), (None, [None, 272])],
        "doc_id bigint, ids array<int>",
    )
    assert sorted_rows(decode_ids(ids_df, model)) == [(1, ""), (2, ""), (None, "the")]
