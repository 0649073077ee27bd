"""SentencePiece encoding with source byte offsets for each token, and decoding. Neither requires a shuffle.

Texts are normalised with alignment tracking (:mod:`roadpulse.llm.character_map`) and split into segments at
boundaries that no token can span. The sentencepiece library encodes each distinct segment once per batch. Token
lengths then give each token's offset in the normalised text, and the alignment maps it back to the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_strings,
    flatten_lists,
    map_texts,
    lengths_to_offsets,
    slice_text_batches,
)
from roadpulse.llm.character_map import SPACE, SPACE_MARK, AlignedBytes, Normaliser
from roadpulse.llm.piece_model import PieceModel
from roadpulse.llm.rows import text_or_empty

OUTPUT_TYPES = {
    "ids": "array<int>",
    "starts": "array<int>",
    "ends": "array<int>",
    "decoded": "string",
}
_ROWS_PER_DECODE = 256


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    outputs: Sequence[str] = ("ids", "starts", "ends"),
    add_end: bool = True,
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and the requested ``outputs``.

    ``ids`` match those of the sentencepiece library. Token i maps to the UTF-8 byte range ``[starts[i], ends[i])``
    of the original text, and ``decoded`` is the text decoded from the ids. If one source character produces several
    tokens, the last gets its span and the others get empty spans, as do an inserted space and the EOS token.

    Null text is treated as empty and yields only the EOS token. Texts are never truncated, null document ids stay
    null, duplicate rows are each encoded, and an empty corpus returns no rows.
    """
    schema = ", ".join(
        [
            "doc_id bigint, n_tokens bigint",
            *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs),
        ]
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(model)
        decoder = model.processor()
        for batch in slice_text_batches(batches, 1 << 20):
            tokens, offsets = encoder.encode(batch["text"], add_end)
            columns = {
                name: to_list_array(values, offsets) for name, values in tokens.items()
            }
            if "decoded" in outputs:
                columns["decoded"] = _decode(decoder, columns["ids"])
            output_columns = {name: columns[name] for name in outputs}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    **output_columns,
                }
            )

    return map_texts(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty()),
        encode_batches,
        schema,
    )


def decode_ids(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Null ids are skipped; a row with no ids yields ''."""

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = model.processor()
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_DECODE):
                chunk = batch.slice(start, _ROWS_PER_DECODE)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": _decode(decoder, chunk["ids"])}
                )

    ids = F.array_compact(F.coalesce(F.col("ids").cast("array<int>"), F.array())).alias(
        "ids"
    )
    return encoded_df.select(F.col("doc_id").cast("bigint"), ids).mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


def _decode(decoder, ids: pa.Array) -> pa.Array:
    return pa.array(
        [decoder.decode(row.tolist()) for row in ids.to_numpy(zero_copy_only=False)],
        pa.string(),
    )


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self.normaliser = model.normaliser
        self.merger = model.with_normaliser(Normaliser(b"", False, False)).processor()
        ids = list(range(self.merger.vocab_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in self.merger.id_to_piece(ids)
        ]
        self.piece_bytes = np.where(
            self.merger.is_byte(ids), 1, [len(piece.encode()) for piece in pieces]
        )
        self.words_are_separate = not any(" " in piece.lstrip(" ") for piece in pieces)

    def encode(
        self, texts: pa.Array, add_end: bool
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return flat arrays of token ids, starts and ends, and each text's offset into them."""
        data, source_offsets = flatten_strings(texts)
        normalised = self.normaliser.apply(data, source_offsets)
        ids = self._merge(normalised)
        byte_offsets = lengths_to_offsets(self.piece_bytes[ids])
        offsets = np.searchsorted(byte_offsets, normalised.offsets)
        token_counts = np.diff(offsets)

        starts = normalised.origin[byte_offsets[:-1]]
        ends = np.roll(starts, -1)
        ends[offsets[1:][token_counts > 0] - 1] = normalised.source_ends[
            token_counts > 0
        ]
        doc_starts = np.repeat(source_offsets[:-1].astype(np.int32), token_counts)
        tokens = {"ids": ids, "starts": starts - doc_starts, "ends": ends - doc_starts}
        if not add_end:
            return tokens, offsets
        eos = {
            "ids": self.merger.eos_id(),
            "starts": np.diff(source_offsets),
            "ends": np.diff(source_offsets),
        }
        tokens_with_eos = {
            name: np.insert(values, offsets[1:], eos[name])
            for name, values in tokens.items()
        }
        return tokens_with_eos, offsets + np.arange(len(offsets))

    def _merge(self, text: AlignedBytes) -> np.ndarray:
        is_boundary = np.zeros(len(text.data) + 1, bool)
        if self.words_are_separate:
            is_boundary[1:-1] = (text.data[1:] == SPACE) & (text.data[:-1] != SPACE)
        is_boundary[text.offsets] = True
        segments = to_string_array(
            text.data, np.flatnonzero(is_boundary)
        ).dictionary_encode()
        token_ids = (
            self.merger.encode(segments.dictionary.to_pylist(), num_threads=1)
            if len(segments)
            else []
        )
        return flatten_lists(
            pa.array(token_ids, pa.large_list(pa.int32())).take(segments.indices)
        )[0].to_numpy()
