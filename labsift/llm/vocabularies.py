"""Public tokenizers, read from their vocabulary files and used inside tasks.

Files are read once, by the session's own process. Their content travels with the tasks, and
each Python worker makes its encoder from it once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies split a text before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of texts that are encoded together, about; a longer text is on its own.
TEXT_BYTES = 1 << 20


def text_slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about TEXT_BYTES together, and the row of the first; null is empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    share, first = np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES, 0
    for end in [*np.flatnonzero(np.diff(share)) + 1, len(texts)]:
        if end > first:
            yield int(first), [t or "" for t in texts[first:end].to_pylist()]
        first = end


def _byte_characters() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for their own byte, those from 256 on for the others in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted({*range(256)} - {*own})
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary, as the JSON file of a tokenizer has it."""

    content: bytes

    @classmethod
    def read(cls, path: str) -> ByteVocabulary:
        with open(path, "rb") as file:
            return cls(file.read())

    @property
    def encoder(self) -> ByteEncoder:
        return _byte_encoder(self.content)


class ByteEncoder:
    """Encodes as the tokenizer of the file does, with a faster library where ids are ranks."""

    def __init__(self, content: bytes):
        parts = json.loads(content)
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in added}
        self.token_bytes = {i: t for t, i in ranks.items()}
        self.content = content
        self.fast = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    @cached_property
    def exact(self) -> Tokenizer:
        return Tokenizer.from_str(self.content.decode())

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Token ids; `special` reads the strings of special tokens as these tokens."""
        allowed = "all" if special else set()
        try:
            return self.fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        except ValueError:
            # Very long white space is too much for the fast library's pattern.
            self.exact.encode_special_tokens = not special
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def _byte_encoder(content: bytes) -> ByteEncoder:
    return ByteEncoder(content)


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece model file."""

    content: bytes

    @classmethod
    def read(cls, path: str) -> PieceVocabulary:
        with open(path, "rb") as file:
            return cls(file.read())

    @property
    def encoder(self) -> PieceEncoder:
        return _piece_encoder(self.content)


class PieceEncoder:
    """Encodes with a SentencePiece model, which puts a space before the text."""

    def __init__(self, content: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        piece = lambda i: model.id_to_piece(i)
        single = lambda i: bytes([int(piece(i)[3:5], 16)])
        plain = lambda i: piece(i).replace("▁", " ").encode()
        ordinary = [i for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_unknown(i)]
        self.token_bytes = {i: single(i) if model.is_byte(i) else plain(i) for i in ordinary}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@cache
def _piece_encoder(content: bytes) -> PieceEncoder:
    return PieceEncoder(content)
