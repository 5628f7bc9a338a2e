"""Reading a SentencePiece model file, and rebuilding it as a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# Represents a space inside a piece.
SPACE_MARKER = "\u2581"

# Model type and piece type enums from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Field numbers of ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5

# Protobuf wire types, and the sizes in bytes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}

# Low enough that literal text such as <0x41> is never tokenized as the corresponding byte piece.
_BYTE_SCORE = -1e4


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its index in the model is its token id."""

    text: str
    score: float
    kind: int


class PieceModel:
    """The vocabulary and settings parsed from a model file. Raises ``ValueError`` if the file cannot be converted."""

    def __init__(self, content: bytes):
        fields = list(_iter_protobuf_fields(content))
        self.pieces = [
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normaliser_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        self.model_type = trainer_spec.get(_MODEL_TYPE, UNIGRAM)
        self.byte_fallback = bool(trainer_spec.get(_BYTE_FALLBACK, False))
        self.unknown_text = trainer_spec.get(
            _UNKNOWN_TEXT, " \u2047 ".encode()
        ).decode()
        self.character_map = normaliser_spec.get(_CHARACTER_MAP, b"")
        self.dummy_prefix = bool(normaliser_spec.get(_DUMMY_PREFIX, True))
        self.squeezes_spaces = bool(normaliser_spec.get(_SQUEEZE_SPACES, True))
        if self.model_type not in (UNIGRAM, BPE) or not self._of_kind(UNKNOWN):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normaliser_spec.get(
            _MARK_SPACES, True
        ):
            raise ValueError(
                "only models that mark a space at the start of a piece are supported"
            )

    @property
    def words_stand_alone(self) -> bool:
        """Whether encoding each word independently gives the same pieces as encoding the whole text."""
        has_multiword_pieces = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        has_prefix = self.dummy_prefix and SPACE_MARKER in self._of_kind(NORMAL)
        return (
            has_prefix
            and not has_multiword_pieces
            and (self.squeezes_spaces or not self.character_map)
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same token ids. Control piece literals, such as ``<s>``, encode as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.model_type == UNIGRAM else self._byte_pairs()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalising_steps()))
        tokenizer.decoder = decoders.Sequence(list(self._decoding_steps()))
        if user_defined := sorted(self._of_kind(USER_DEFINED), key=len, reverse=True):
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("|".join(map(re.escape, user_defined))), "isolated"
            )
        return tokenizer

    def _normalising_steps(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeezes_spaces:
            yield normalizers.Replace(Regex(" {2,}"), " ")
            yield normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), "")
        if self.dummy_prefix:
            yield normalizers.Prepend(SPACE_MARKER)
        yield normalizers.Replace(" ", SPACE_MARKER)

    def _decoding_steps(self) -> Iterator[decoders.Decoder]:
        yield decoders.Replace(SPACE_MARKER, " ")
        yield decoders.ByteFallback()
        yield decoders.Fuse()
        if self.dummy_prefix:
            yield decoders.Strip(" ", 1, 0)

    def _names(self) -> list[str]:
        """Return the token strings in id order.

        Normalised text has no spaces, so appending a space to a reserved piece prevents it from ever matching.
        """
        tokens = [
            f"{piece.text} " if piece.kind in (CONTROL, UNUSED) else piece.text
            for piece in self.pieces
        ]
        tokens[self.unknown_id] = self.unknown_text
        return tokens

    def _unigram(self) -> models.Model:
        scores = (
            _BYTE_SCORE if piece.kind == BYTE else piece.score for piece in self.pieces
        )
        return models.Unigram(
            list(zip(self._names(), scores)), self.unknown_id, self.byte_fallback
        )

    def _byte_pairs(self) -> models.Model:
        """Build a BPE model, deriving the merges from the vocabulary because the file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the third's score. Ties must go to the
        leftmost pair, which is achieved by ranking longer pieces first.
        """
        normal_pieces = set(self._of_kind(NORMAL))
        ranked_pieces = sorted(
            self.pieces, key=lambda piece: (-piece.score, -len(piece.text))
        )
        candidate_merges = (
            (piece.text[:split_index], piece.text[split_index:])
            for piece in ranked_pieces
            if piece.kind == NORMAL
            for split_index in range(len(piece.text) - 1, 0, -1)
        )
        tokens = self._names()
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [pair for pair in candidate_merges if normal_pieces.issuperset(pair)],
            cache_capacity=0,
            unk_token=tokens[self.unknown_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self._of_kind(USER_DEFINED)),
        )

    @property
    def unknown_id(self) -> int:
        """The token id used for out-of-vocabulary text."""
        return next(
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind == UNKNOWN
        )

    def _of_kind(self, kind: int) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind == kind]


def _parse_piece(fields: dict[int, Any]) -> Piece:
    [score] = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields.get(_TEXT, b"").decode(), score, fields.get(_KIND, NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _decode_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _decode_varint(message, offset)
        else:
            length, offset = (
                _decode_varint(message, offset)
                if wire_type == _DELIMITED
                else (_FIXED_WIRE_TYPE_SIZES.get(wire_type), offset)
            )
            if length is None or offset + length > len(message):
                raise ValueError(
                    "not a SentencePiece model: a field is malformed or cut off"
                )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _decode_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("not a SentencePiece model: a number is cut off")
