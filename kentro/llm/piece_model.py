"""Parse a SentencePiece model file and convert it for the `tokenizers` library."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# The character that represents a space inside pieces.
SPACE_MARKER = "▁"


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece protobuf schema."""

    NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class ModelType(IntEnum):
    """Model types, numbered as in the SentencePiece protobuf schema."""

    UNIGRAM, BPE, WORD, CHAR = range(1, 5)


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model fields that determine how text is encoded and decoded."""

    pieces: list[Piece]
    algorithm: ModelType
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @classmethod
    def parse(cls, protobuf: bytes) -> PieceModel:
        """Parse a serialised model, using the field numbers and defaults of its protobuf schema."""
        model = _ProtobufMessage(protobuf)
        trainer = _ProtobufMessage(model.last(2, b""))
        normaliser = _ProtobufMessage(model.last(3, b""))
        algorithm = ModelType(trainer.last(3, ModelType.UNIGRAM))
        whitespace_as_suffix = trainer.last(24, False)
        escape_whitespaces = normaliser.last(5, True)
        if algorithm > ModelType.BPE or whitespace_as_suffix or not escape_whitespaces:
            raise ValueError(
                "only unigram and BPE models that mark word starts are supported"
            )
        pieces = [
            Piece(
                piece.last(1, b"").decode(),
                struct.unpack("<f", piece.last(2, bytes(4)))[0],
                PieceType(piece.last(3, PieceType.NORMAL)),
            )
            for piece in map(_ProtobufMessage, model.fields[1])
        ]
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer.last(35, False)),
            unknown_surface=trainer.last(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.last(2, b""),
            add_dummy_prefix=bool(normaliser.last(3, True)),
            remove_extra_whitespaces=bool(normaliser.last(4, True)),
        )

    @property
    def words_are_independent(self) -> bool:
        """Whether a space after a non-space character starts a new piece, regardless of context."""
        if (
            self.character_map
            or self.remove_extra_whitespaces
            or not self.add_dummy_prefix
        ):
            return False
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        overrides = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.unknown_surface.encode(),
        }
        return [
            (
                bytes.fromhex(text[3:5])
                if piece_type == PieceType.BYTE
                else overrides.get(piece_type, text.replace(SPACE_MARKER, " ").encode())
            )
            for text, _, piece_type in self.pieces
        ]

    def to_tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same token ids as the model."""
        tokenizer = Tokenizer(
            self._bpe() if self.algorithm == ModelType.BPE else self._unigram()
        )
        tokenizer.normalizer = self._normaliser()
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        strip = decoders.Strip(" ", left=int(self.add_dummy_prefix))
        tokenizer.decoder = decoders.Sequence([*steps, strip])
        return tokenizer

    def _normaliser(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_whitespaces:
            steps.append(normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), ""))
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence(steps)

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Model:
        """Build a unigram model in which input text never matches a special piece.

        Byte pieces must keep their names, so they get a prohibitively low score. The other special
        pieces are prefixed with a space, which no text contains by the time it reaches the model.
        """
        score_overrides = {PieceType.USER_DEFINED: 0.0, PieceType.BYTE: -1e6}
        unprefixed_types = {PieceType.NORMAL, *score_overrides}
        vocab = [
            (
                text if piece_type in unprefixed_types else f" {text}",
                score_overrides.get(piece_type, score),
            )
            for text, score, piece_type in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build a BPE model that merges any two pieces forming a third, ranked by its score.

        SentencePiece breaks ties by merging the leftmost pair first. In a run of one repeated
        character, this is equivalent to preferring the longest left piece.
        """
        scores = {
            text: score
            for text, score, piece_type in self.pieces
            if piece_type == PieceType.NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


class _ProtobufMessage:
    """A parsed protobuf message, with integer or bytes values keyed by field number."""

    def __init__(self, data: bytes):
        self._data = data
        self._at = 0
        self.fields = defaultdict(list)
        while self._at < len(data):
            field_number, wire_type = divmod(self._varint(), 8)
            match wire_type:
                case 0:
                    value = self._varint()
                case 1 | 5:
                    value = self._take(8 if wire_type == 1 else 4)
                case 2:
                    value = self._take(self._varint())
                case _:
                    raise ValueError("not a SentencePiece model")
            self.fields[field_number].append(value)

    def last(self, field_number: int, default):
        return self.fields.get(field_number, [default])[-1]

    def _take(self, length: int) -> bytes:
        self._at += length
        if self._at > len(self._data):
            raise ValueError("the SentencePiece model is cut off")
        return self._data[self._at - length : self._at]

    def _varint(self) -> int:
        (byte,) = self._take(1)
        return byte if byte < 0x80 else byte & 0x7F | self._varint() << 7
