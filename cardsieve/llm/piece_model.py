"""Parse a SentencePiece model file into the arrays needed for batched encoding."""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

HASH_SEED = 0x243F6A8885A308D3
HASH_FACTOR = 0x9E3779B97F4A7C15
NO_PIECE = -1

# Protobuf field numbers for the model, its pieces, its trainer spec and its normaliser spec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_ADDS_SPACE, _TRIMS_SPACES = 3, 4
_UNIGRAM, _BPE = 1, 2

_PAIR_BITS = 22


class PieceType(IntEnum):
    """Supported piece types, with their protobuf enum values."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    BYTE = 6


@dataclass(frozen=True)
class PieceKeys:
    """Index of all piece prefixes: sorted rolling hashes, last characters and piece ids."""

    hashes: np.ndarray
    last_characters: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, piece_to_id: dict[str, int]) -> "PieceKeys":
        hashes = {"": HASH_SEED}
        for piece in piece_to_id:
            for end, character in enumerate(piece, 1):
                prev_hash = hashes[piece[: end - 1]]
                hashes[piece[:end]] = (prev_hash * HASH_FACTOR + ord(character)) % 2**64
        if len(set(hashes.values())) < len(hashes):
            raise ValueError("two prefixes of the model's pieces have the same hash")
        prefixes = sorted(filter(None, hashes), key=hashes.get)
        return cls(
            np.array([hashes[prefix] for prefix in prefixes], np.uint64),
            np.array([ord(prefix[-1]) for prefix in prefixes], np.uint32),
            np.array(
                [piece_to_id.get(prefix, NO_PIECE) for prefix in prefixes], np.int32
            ),
        )


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. Embeds the serialised model, so executors do not need the file."""

    serialised: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    keys: PieceKeys
    is_bpe: bool
    adds_space: bool
    trims_spaces: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file, rejecting models with user-defined or unused pieces."""
        serialised = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(serialised))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer, normaliser = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        pieces = [entry[_TEXT].decode() for entry in entries]
        kinds = [entry.get(_KIND, PieceType.NORMAL.value) for entry in entries]
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        if (
            algorithm > _BPE
            or trainer.get(_SPACE_AS_SUFFIX)
            or not set(kinds) <= set(PieceType)
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        return cls(
            serialised,
            pieces,
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            kinds,
            PieceKeys.of(
                {
                    pieces[i]: i
                    for i, kind in enumerate(kinds)
                    if kind == PieceType.NORMAL
                }
            ),
            is_bpe=algorithm == _BPE,
            adds_space=bool(normaliser.get(_ADDS_SPACE, True)),
            trims_spaces=bool(normaliser.get(_TRIMS_SPACES, True)),
        )

    @cached_property
    def unknown_id(self) -> int:
        return self.kinds.index(PieceType.UNKNOWN)

    @cached_property
    def byte_ids(self) -> dict[int, int]:
        """Mapping from byte value to piece id; empty if the model has no byte fallback."""
        piece_ids = (
            piece_id
            for piece_id, kind in enumerate(self.kinds)
            if kind == PieceType.BYTE
        )
        return {
            int(self.pieces[piece_id][1:-1], 16): piece_id for piece_id in piece_ids
        }

    @cached_property
    def score_of(self) -> dict[str, float]:
        """Mapping from piece to score, for the pieces that can match text."""
        entries = zip(self.pieces, self.scores, self.kinds)
        return {
            piece: score for piece, score, kind in entries if kind == PieceType.NORMAL
        }

    def normalise(self, text: str) -> str:
        """Apply the model's character map and replace spaces with the space marker."""
        return self._processor.normalize(text)

    def may_join(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent code point pairs; false means no piece contains the pair."""
        return self._joined_pairs[_pair_slots(code_points[:-1], code_points[1:])]

    def stay_apart(self, left_id: int, right_id: int) -> bool:
        """Check whether running BPE on two concatenated pieces yields the same two pieces.

        The unknown id represents empty text, such as at the start of a word.
        """
        expected = [self.pieces[i] for i in (left_id, right_id) if i != self.unknown_id]
        symbols = list("".join(expected))
        while scores := [
            self.score_of.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == expected

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialised)

    @cached_property
    def _joined_pairs(self) -> np.ndarray:
        pairs = {pair for piece in self.score_of for pair in pairwise(map(ord, piece))}
        pair_bitmap = np.zeros(1 << _PAIR_BITS, bool)
        pair_bitmap[_pair_slots(*np.array(list(pairs), np.uint32).reshape(-1, 2).T)] = (
            True
        )
        return pair_bitmap


def _pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 2053 + right) & ((1 << _PAIR_BITS) - 1)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 128:
        value = value | (message[pos] - 128) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
