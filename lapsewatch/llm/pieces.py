"""Reading SentencePiece model files and splitting text for BPE.

A model file is one protobuf message; only the few fields needed here are
decoded. Its BPE merges neighbouring symbols whenever their joined text is a
piece. As no piece has a space after another character or holds a line
break, text falls apart into segments (spaces with the word after them, and
single line breaks) that no merge ever crosses, and words repeat so much
that each distinct segment need be encoded only once.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2

_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message, nested ones as bytes."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        tag, at = varint(at)
        if tag & 7 == 0:
            value, at = varint(at)
        else:
            size = {1: 8, 5: 4}.get(tag & 7)
            if size is None:
                size, at = varint(at)
            value, at = message[at : at + size], at + size
        yield tag >> 3, value


@dataclass
class PieceModel:
    """Pieces in id order with their scores and kinds, and the normaliser's settings."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True
    escape_whitespaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                own = dict(_fields(value))
                model.pieces.append(own.get(1, b"").decode("utf-8"))
                model.scores.append(struct.unpack("<f", own[2])[0] if 2 in own else 0.0)
                model.kinds.append(own.get(3, NORMAL))
            elif number == 2:
                own = dict(_fields(value))
                model.model_type = own.get(3, UNIGRAM)
                model.byte_fallback = bool(own.get(35, 0))
            elif number == 3:
                own = dict(_fields(value))
                model.charsmap = own.get(2, b"")
                model.add_dummy_prefix = bool(own.get(3, 1))
                model.remove_extra_whitespaces = bool(own.get(4, 1))
                model.escape_whitespaces = bool(own.get(5, 1))
        return model

    @classmethod
    def read(cls, path: str) -> PieceModel:
        with open(path, "rb") as file:
            return cls.parse(file.read())

    @property
    def splits_at_words(self) -> bool:
        """Whether segments encode independently: BPE over plain text, with no piece across a segment's edge."""
        merged = [p for p, k in zip(self.pieces, self.kinds) if k in (NORMAL, USER_DEFINED, UNUSED)]
        return (
            self.model_type == BPE and self.byte_fallback and not self.charsmap
            and not self.remove_extra_whitespaces and self.add_dummy_prefix and self.escape_whitespaces
            and not {USER_DEFINED, UNUSED} & set(self.kinds)
            and not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in merged)
        )


def default_model(path: str | None = None) -> str:
    """``path``, or the 32,000-piece model in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segments(text: str | None) -> list[str]:
    """A text's segments, spaces marked; joined they give the marked text with its leading space."""
    return _SEGMENT.findall(SPACE + text.replace(" ", SPACE)) if text else []
