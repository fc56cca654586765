"""Packing documents into training sequences of equal length and about equal cost.

The cost of a document within a sequence is estimated as a part that grows with its tokens,
and one for attention that grows with their square. Documents are taken by descending cost.
Each goes to the sequence of lowest cost so far that still has room for it. Where none has,
it is cut and fills the sequences with the most room, so hardly any place stays empty.
Documents longer than a sequence first fill whole ones.

Each task packs the documents that it reads, a bounded number at a time, so nothing is
shuffled. At most one sequence's worth of places stays empty each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsift.llm.vocabularies import ByteVocabulary, text_slices

SEQUENCE_TOKENS = 2048

#: Tokens that are packed together, about: a thousand sequences.
PACKED_TOKENS = 1 << 21

#: Length at which a document's attention costs as much as the rest of its work.
EVEN_COST_TOKENS = 24_576


def cost(tokens: np.ndarray | int) -> np.ndarray | float:
    """Estimated cost of a document's tokens that stand together in a sequence."""
    return tokens + tokens * (tokens / EVEN_COST_TOKENS)


def assign(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that place documents of these lengths.

    All sequences but for `capacity` tokens at most are full; no document is lost.
    """
    whole = lengths // capacity
    document = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    full = np.stack([document, start, np.full_like(start, capacity), np.arange(len(document)), np.zeros_like(start)], 1)

    rest = lengths % capacity
    count = -(-int(rest.sum()) // capacity)
    room, spent, placed = np.full(count, capacity), np.zeros(count), []
    for i in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)].tolist():
        left = int(rest[i])
        while left:
            fitting = np.flatnonzero(room >= left)
            to = fitting[spent[fitting].argmin()] if len(fitting) else room.argmax()
            part = min(left, int(room[to]))
            placed.append((i, int(lengths[i]) - left, part, len(full) + to, capacity - room[to]))
            room[to] -= part
            spent[to] += cost(part)
            left -= part
    return np.concatenate([full, np.array(placed, np.int64).reshape(-1, 5)])


def pack(
    df: DataFrame,
    vocabulary: ByteVocabulary,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece: (key, start, length, doc_tokens, sequence_id, offset, token_ids).

    A document is the tokens of its text and `end_id`; a null or empty text has only that.
    A piece is `length` tokens of it from `start` on, and stands at `offset` in its sequence.
    `token_ids` has them as unsigned 32-bit numbers, lowest byte first. Repeated rows are
    packed each, also without a key. An empty table gives no pieces; other columns are left out.

    Which documents share a sequence depends on how the rows are dealt to tasks. Write the
    result before using it more than once if that can change.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = vocabulary.encoder.encode, np.array([end_id], np.uint32)
        next_sequence = TaskContext.get().partitionId() << 33
        keys, documents, size = [], [], 0

        def placed() -> pa.RecordBatch:
            nonlocal next_sequence, keys, documents, size
            lengths = np.array([len(d) for d in documents], np.int64)
            pieces = assign(lengths, capacity)
            own, start, length, sequence, offset = pieces.T
            columns = [start, length, lengths[own], sequence + next_sequence, offset]
            ids = [documents[i][a : a + n].astype("<u4").tobytes() for i, a, n in pieces[:, :3].tolist()]
            next_sequence += int(sequence.max()) + 1
            own_keys = pa.concat_arrays(keys).take(pa.array(own))
            keys, documents, size = [], [], 0
            return pa.record_batch([own_keys, *map(pa.array, columns), pa.array(ids, pa.binary())], ["key", *numbers, "token_ids"])

        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                keys.append(batch["key"][first : first + len(texts)])
                new = [np.concatenate([encode(t, special=True), end]) for t in texts]
                documents += new
                size += sum(map(len, new))
                if size >= PACKED_TOKENS:
                    yield placed()
        if documents:
            yield placed()

    schema = f"key {rows.schema['key'].dataType.simpleString()}, {', '.join(f'{n} long' for n in numbers)}, token_ids binary"
    return rows.mapInArrow(packed, schema).withColumnRenamed("key", key)
