"""Byte-level BPE: token ids of whole texts, and texts from token ids.

Spark cuts a text into words by a split pattern. The bytes of a word are its first pieces; as long as
two neighbouring pieces join to one of the vocabulary, those with the lowest rank are merged,
the first ones if several are equal. What is left are the word's tokens, and a token's id is
its rank. Texts repeat their words, so each batch merges only distinct words, many at once.
Decoding looks the ids up and concatenates their bytes.

The vocabulary is read once, by the session's own process, and sent along with the tasks.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space of Unicode, as part of a class of characters.
_SPACE = r"\t-\r \x85\xa0  -     　"

#: Splits a text into contractions, letters, digits, other characters and white space.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)

#: Bytes of words or tokens that are sent to Python at once, about; a longer text is on its own.
BATCH_BYTES = 4 << 20

#: Words that are merged side by side, and words whose tokens are put together at once.
MERGED_AT_ONCE = 4_000
WORDS_AT_ONCE = 200_000

_NEVER = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary file with lines of a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _slot(pairs: np.ndarray, bits: int) -> np.ndarray:
    """Slot of each pair in a hash table of 2 ** bits slots."""
    mixed = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - bits)).view(np.int64)


class Codec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def ready(self) -> Codec:
        """The same, with the table of pairs made, so that tasks get it with the vocabulary."""
        _ = self._pairs
        return self

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash table of the pairs of ids that join to a token: pair, or -1, and token.

        A pair is one number. It is in its slot or in the next ones up to a free slot.
        """
        ids, found = self.ranks, {}
        for token, rank in ids.items():
            for cut in range(1, len(token)):
                a, b = ids.get(token[:cut]), ids.get(token[cut:])
                if a is not None and b is not None:
                    found[a << 32 | b] = rank
        bits = max(8, (len(found) * 2).bit_length())
        pairs, tokens = np.full(1 << bits, -1), np.full(1 << bits, _NEVER, np.int32)
        for pair, slot in zip(found, _slot(np.array([*found], np.int64), bits).tolist(), strict=True):
            while pairs[slot] >= 0:
                slot = (slot + 1) % len(pairs)
            pairs[slot], tokens[slot] = pair, found[pair]
        return pairs, tokens

    @cached_property
    def _pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all tokens, and where those of each id start and how many there are."""
        top = max(self.ranks.values(), default=-1) + 1
        lengths = np.zeros(top, np.int64)
        for token, rank in self.ranks.items():
            lengths[rank] = len(token)
        in_order = b"".join(sorted(self.ranks, key=self.ranks.__getitem__))
        return np.frombuffer(in_order, np.uint8), np.cumsum(lengths) - lengths, lengths

    def _joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the token that two ids join to, or _NEVER."""
        pairs, tokens = self._pairs
        pair = a.astype(np.int64) << 32 | b
        slot = _slot(pair, len(pairs).bit_length() - 1)
        there = pairs[slot]
        joined = np.where(there == pair, tokens[slot], _NEVER)
        missed = np.flatnonzero((there != pair) & (there >= 0) & (pair >= 0))
        while len(missed):
            slot[missed] = (slot[missed] + 1) % len(pairs)
            there = pairs[slot[missed]]
            hit = there == pair[missed]
            joined[missed[hit]] = tokens[slot[missed[hit]]]
            missed = missed[~hit & (there >= 0)]
        return joined

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words of about the same length, merged side by side; number per word."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        ids = np.full((len(words), width + 1), -1, np.int32)
        ids[np.arange(width + 1) < sizes[:, None]] = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        joins = np.full((len(words), width + 1), _NEVER, np.int32)
        joins[:, :-1] = self._joined(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width)
        kept, own, columns = ids.copy(), np.arange(len(words)), np.arange(width)
        while len(own):
            at = joins.argmin(1)
            token = joins[np.arange(len(own)), at]
            go = token != _NEVER
            if not go.all():
                kept[own[~go]] = ids[~go]
                own, ids, joins, at, token = own[go], ids[go], joins[go], at[go], token[go]
            # The right piece goes, and what follows moves up.
            row, later = np.arange(len(own)), columns > at[:, None]
            ids[row, at] = token
            np.copyto(ids[:, :-1], ids[:, 1:].copy(), where=later)
            np.copyto(joins[:, :-1], joins[:, 1:].copy(), where=later)
            left = np.flatnonzero(at)
            before = at[left] - 1
            pairs = self._joined(
                np.concatenate([token, ids[left, before]]), np.concatenate([ids[row, at + 1], token[left]])
            )
            joins[row, at], joins[left, before] = pairs[: len(row)], pairs[len(row) :]
        inside = kept >= 0
        return kept[inside], inside.sum(1)

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Tokens of one long word: pieces in a linked list, joins in a heap."""
        ids = self._byte_ids[np.frombuffer(word, np.uint8)].tolist()
        known = self._long_pairs
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(known[p], i, *p) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if p in known]
        heapq.heapify(heap)
        while heap:
            token, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = token, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (pair := (ids[k], ids[after[k]])) in known:
                    heapq.heappush(heap, (known[pair], k, *pair))
        return np.array([x for x in ids if x >= 0], np.int64)

    @cached_property
    def _long_pairs(self) -> dict[tuple[int, int], int]:
        pairs, tokens = (x[self._pairs[0] >= 0].tolist() for x in self._pairs)
        return {(p >> 32, p & 0xFFFFFFFF): t for p, t in zip(pairs, tokens, strict=True)}

    def word_tokens(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and where each word's start and how many."""
        tokens, starts, sizes = [], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        total, groups = 0, {}
        whole = [self.ranks.get(w, -1) for w in words]
        for i, word in enumerate(words):
            size = 0 if whole[i] >= 0 else (len(word) + 2) // 3 if len(word) <= 60 else -i - 1
            groups.setdefault(size, []).append(i)
        for size, group in groups.items():
            for start in range(0, len(group), MERGED_AT_ONCE):
                some = np.array(group[start : start + MERGED_AT_ONCE])
                if size == 0:
                    flat, count = np.array([whole[i] for i in some]), np.ones(len(some), np.int64)
                elif size > 0:
                    flat, count = self._merge([words[i] for i in some])
                else:
                    flat = self._merge_long(words[some[0]])
                    count = np.array([len(flat)])
                tokens.append(flat.astype(np.int32))
                starts[some], sizes[some] = total + np.cumsum(count) - count, count
                total += len(flat)
        return np.concatenate(tokens) if tokens else np.empty(0, np.int32), starts, sizes

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Lists of token ids for lists of words."""
        for lists in batches:
            words = lists.flatten().dictionary_encode()
            tokens, starts, sizes = self.word_tokens(words.dictionary.cast(pa.binary()).to_pylist())
            place, sizes = words.indices.to_numpy(), sizes.astype(np.int32)
            parts, ends, before = [tokens[:0]], [np.zeros(1, np.int64)], 0
            for start in range(0, len(place), WORDS_AT_ONCE):
                some = place[start : start + WORDS_AT_ONCE]
                parts.append(tokens[_spread(starts[some], sizes[some])])
                ends.append(before + np.cumsum(sizes[some], dtype=np.int64))
                before = int(ends[-1][-1])
            last = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)
            offsets = np.concatenate([[0], np.concatenate(ends)[last]]).astype(np.int32)
            del words, place, ends
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))

    def decode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Bytes for lists of token ids; null for a null list."""
        pieces, starts, lengths = self._pieces
        for lists in batches:
            out = []
            for ids in lists:
                own = None if not ids.is_valid else ids.values.to_numpy(zero_copy_only=False)
                out.append(None if own is None else pieces[_spread(starts[own], lengths[own])].tobytes())
            yield pa.array(out, pa.binary())


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """The rows with `token_ids`, the text's tokens; an empty list for null and empty texts.

    Words and tokens of a batch take several times the memory of its texts, so the session
    is set to send no more than about BATCH_BYTES to Python at once, however long texts are.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    codec = Codec(ranks).ready()
    words = F.regexp_extract_all(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(PATTERN), F.lit(0))

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from codec.encode(batches)

    return df.withColumn("token_ids", token_ids(words))


def decoded(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of lists of token ids."""
    codec = Codec(ranks)

    @F.arrow_udf("binary")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from codec.decode(batches)

    return texts(token_ids)
