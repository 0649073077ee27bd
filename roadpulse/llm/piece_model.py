"""Load a SentencePiece model and separate its normaliser from its vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import sentencepiece
from pyspark.sql import SparkSession

from roadpulse.llm.character_map import Normaliser

# Field numbers from the public SentencePiece protobuf schema: ModelProto, TrainerSpec and NormalizerSpec.
_TRAINER, _NORMALISER = 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_USER_SYMBOLS = 31
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A serialised BPE model with byte fallback, so it can encode any text."""

    proto: bytes
    normaliser: Normaliser

    @classmethod
    def from_proto(cls, proto: bytes) -> PieceModel:
        trainer_spec, normaliser_spec = (
            dict(
                _parse_fields(
                    b"".join(
                        value
                        for field_number, value in _parse_fields(proto)
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        if trainer_spec.get(_MODEL_TYPE) != _BPE or not trainer_spec.get(
            _BYTE_FALLBACK
        ):
            raise ValueError("Only BPE models with byte fallback are supported")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normaliser_spec.get(
            _ESCAPE_SPACES, 1
        ):
            raise ValueError(
                "Only models that mark a space at the start of a piece are supported"
            )
        if normaliser_spec.get(_CHARACTER_MAP) and _USER_SYMBOLS in trainer_spec:
            raise ValueError(
                "User-defined symbols cannot be shielded from a character map"
            )
        flags = (
            bool(normaliser_spec.get(field_number, 1))
            for field_number in (_DUMMY_PREFIX, _REMOVE_SPACES)
        )
        return cls(proto, Normaliser(normaliser_spec.get(_CHARACTER_MAP, b""), *flags))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceModel:
        """Load a model once, in the process that submits the job. A path without a scheme is a local file."""
        if "://" in path:
            return cls.from_proto(
                bytes(spark.read.format("binaryFile").load(path).first().content)
            )
        with open(path, "rb") as file:
            return cls.from_proto(file.read())

    def with_normaliser(self, normaliser: Normaliser) -> PieceModel:
        """Return a copy that uses ``normaliser``. Appended protobuf fields override their earlier values."""
        add_prefix = normaliser.add_dummy_prefix
        remove_spaces = normaliser.remove_extra_whitespaces
        flags = _DUMMY_PREFIX << 3, add_prefix, _REMOVE_SPACES << 3, remove_spaces
        normaliser_spec = _encode_length_delimited(
            _CHARACTER_MAP, normaliser.character_map
        ) + bytes(flags)
        return PieceModel(
            self.proto + _encode_length_delimited(_NORMALISER, normaliser_spec),
            normaliser,
        )

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _decode_varint(message, position)
        if tag & 7 == 0:
            value, position = _decode_varint(message, position)
        else:
            size, position = (
                _decode_varint(message, position)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _decode_varint(message: bytes, start: int) -> tuple[int, int]:
    if message[start] < 128:
        return message[start], start + 1
    high_bits, end = _decode_varint(message, start + 1)
    return high_bits << 7 | message[start] & 127, end


def _encode_length_delimited(field_number: int, value: bytes) -> bytes:
    header, size = [field_number << 3 | 2], len(value)
    while size >= 128:
        header.append(size & 127 | 128)
        size >>= 7
    return bytes([*header, size]) + value
