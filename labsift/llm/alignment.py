"""Aligning the tokens of two tokenizers by the places where both end a token.

Both tokenizers read the same bytes. Where a token of each ends at the same byte, the text
can be cut; between two cuts lies a group of tokens that stand for the same bytes. Cuts are
found by divide and conquer: the shared end nearest to the middle of an interval is looked up
by bisection in the other tokenizer's ends, and both halves are searched in turn. An interval
without a shared end is one group. The intervals of many texts are halved side by side.

The two tokens that end at a cut are linked. Of two linked tokens one ends with the other, so
there are no more different links than bytes in the vocabularies' tokens, however large a
corpus is. That is why counts of links are gathered and sent to all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsift.llm.common import stored
from labsift.llm.vocabularies import ByteVocabulary, PieceVocabulary, text_slices


def _nearest_shared(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval the end nearest to its middle that both have, or -1.

    Ends are those of the first tokenizer's tokens `low` to `high` - 1.
    """
    middle = (low + high) // 2
    found, open_, step = np.full(len(low), -1), np.arange(len(low)), 0
    while len(open_):
        for side in (step, -step) if step else (0,):
            at = middle[open_] + side
            inside = (at >= low[open_]) & (at < high[open_])
            some, at = open_[inside], at[inside]
            end = a_ends[at]
            shared = b_ends[np.searchsorted(b_ends, end)] == end
            found[some[shared]] = at[shared]
            open_ = open_[found[open_] < 0]
        step += 1
        open_ = open_[(middle[open_] - step >= low[open_]) | (middle[open_] + step < high[open_])]
    return found


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Indices of the ends in `a_ends` that are in `b_ends`, too, in order.

    Both are ascending; `text_ends` are the indices of known shared ends, the last one of
    `a_ends` among them.
    """
    cuts, low, high = [text_ends], np.append(0, text_ends[:-1] + 1), text_ends
    while len(low):
        at = _nearest_shared(a_ends, b_ends, low, high)
        low, high, at = low[at >= 0], high[at >= 0], at[at >= 0]
        cuts.append(at)
        # In order, so that neighbours look at the same part of the ends.
        low, high = np.stack([low, at + 1], 1).ravel(), np.stack([at, high], 1).ravel()
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(cuts))


class Links:
    """All pairs of tokens that can end together, numbered, and their tokens' bytes.

    A pair is in `pairs` as the first token's id times `width` plus the second one's.
    """

    def __init__(self, first: dict[int, bytes], second: dict[int, bytes]):
        self.width = max(second) + 1
        self.pairs = np.unique(np.concatenate([self._endings(first, second, False), self._endings(second, first, True)]))

    def _endings(self, tokens: dict[int, bytes], others: dict[int, bytes], swap: bool) -> np.ndarray:
        named = defaultdict(list)
        for i, token in others.items():
            named[token].append(i)
        found = [(i, j) for i, token in tokens.items() for at in range(len(token)) for j in named.get(token[at:], ())]
        one, other = np.array(found, np.int64).reshape(-1, 2).T
        return other * self.width + one if swap else one * self.width + other

    def number(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.pairs, a.astype(np.int64) * self.width + b)


@cache
def _decimals(digits: int) -> tuple[np.ndarray, np.ndarray]:
    """Digits of all numbers with so many at most, with one more place, and which are needed."""
    numbers, powers = np.arange(10**digits)[:, None], 10 ** np.arange(digits - 1, -1, -1)
    table = np.zeros((len(numbers), digits + 1), np.uint8)
    table[:, :-1] = numbers // powers % 10 + ord("0")
    needed = np.ones(table.shape, bool)
    needed[:, : digits - 1] = numbers >= powers[:-1]
    return table, needed


def _written(ids: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decimal numbers as bytes, each followed by one more byte, and the length of each."""
    table, needed = _decimals(max(1, len(str(int(ids.max(initial=0))))))
    data, used = table[ids], needed[ids]
    data[:, -1] = after
    return data[used], used.sum(1)


def group_texts(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, last: np.ndarray) -> list[str]:
    """Groups of each text as `a1,a2|b1;a3|b2,b3`; `last` are the cuts that end a text."""
    a_group, b_group = (np.searchsorted(cuts, np.arange(len(x))) for x, cuts in ((a, a_cuts), (b, b_cuts)))
    before_a = np.arange(len(a)) + np.append(0, b_cuts + 1)[a_group]
    before_b = np.arange(len(b)) + (a_cuts + 1)[b_group]
    ids, after = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[before_a], ids[before_b] = a, b
    after[before_a[a_cuts]], after[before_b[b_cuts]] = ord("|"), ord(";")
    data, sizes = _written(ids, after)
    ends = np.cumsum(sizes)[before_b[b_cuts[last]]]
    whole = data.tobytes().decode()
    return [whole[start : end - 1] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def aligned(df: DataFrame, first: ByteVocabulary, second: PieceVocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: (key, n_a, n_b, n_groups, groups, links).

    `groups` has the token ids as `a1,a2|b1;a3|b2,b3`, `links` a number for the pair of tokens
    at the end of each group, see `Links`. Strings of special tokens are plain text. The second
    tokenizer puts a space before a text, so the first one gets it as well. Null and empty texts
    have no tokens, nor have texts that the second tokenizer changes: counts are 0, the others
    empty. Every row gives a row; other columns are left out.
    """
    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    links = Links(first.encoder.token_bytes, second.encoder.token_bytes)

    def alignments(texts: list[str]) -> Iterator[tuple]:
        a_bytes, b_bytes = first.encoder.token_bytes, second.encoder.token_bytes
        whole, used, tokens = [(" " + t).encode() for t in texts], [], []
        for i, ids in enumerate(second.encoder.encode(texts)):
            if texts[i] and b"".join(map(b_bytes.__getitem__, ids.tolist())) == whole[i]:
                used.append(i)
                tokens.append((first.encoder.encode(" " + texts[i]).astype(np.int64), ids))
        out = [(0, 0, 0, "", np.empty(0, np.int32))] * len(texts)
        if used:
            a, b = (np.concatenate([t[k] for t in tokens]) for k in (0, 1))
            a_size, b_size = (np.array([len(t[k]) for t in tokens]) for k in (0, 1))
            a_ends, b_ends = (np.cumsum(lengths[x]) for lengths, x in ((_lengths(a_bytes), a), (_lengths(b_bytes), b)))
            text_ends = np.cumsum(a_size) - 1
            a_cuts = shared_ends(a_ends, b_ends, text_ends)
            b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
            last = np.searchsorted(a_cuts, text_ends)
            linked = np.split(links.number(a[a_cuts], b[b_cuts]).astype(np.int32), last[:-1] + 1)
            written = group_texts(a, b, a_cuts, b_cuts, last)
            for i, n_a, n_b, groups, own in zip(used, a_size.tolist(), b_size.tolist(), written, linked, strict=True):
                out[i] = (n_a, n_b, len(own), groups, own)
        yield from out

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.int32())]
        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                columns = zip(*alignments(texts), strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.record_batch([batch["key"][start : start + len(texts)], *arrays], names)

    names = ["key", "n_a", "n_b", "n_groups", "groups", "links"]
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_a long, n_b long, n_groups long, groups string, links array<int>"
    return rows.mapInArrow(align, schema).withColumnRenamed("key", key)


def _lengths(tokens: dict[int, bytes]) -> np.ndarray:
    lengths = np.zeros(max(tokens) + 1, np.int64)
    lengths[[*tokens]] = [*map(len, tokens.values())]
    return lengths


def with_link_counts(found: DataFrame, first: ByteVocabulary, second: PieceVocabulary) -> DataFrame:
    """Rows of `aligned` with `n_best` and `count_sum` in place of `links`.

    A pair's count is how often its tokens are linked in all rows. `count_sum` adds up the
    counts of a row's links; `n_best` says how many of them have the highest count of all links
    of their second token.
    """
    found = stored(found, "token-links")
    links = Links(first.encoder.token_bytes, second.encoder.token_bytes)
    # As many rows as different links at most, which the vocabularies bound.
    counts = found.select(F.explode("links").alias("link")).groupBy("link").count().toArrow()
    count = np.zeros(len(links.pairs), np.int64)
    count[counts["link"].to_numpy()] = counts["count"].to_numpy()
    highest = np.zeros(links.width, np.int64)
    np.maximum.at(highest, links.pairs % links.width, count)
    best = count == highest[links.pairs % links.width]

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for own in batches:
            flat = own.flatten().to_numpy()
            ends = np.cumsum(own.value_lengths().fill_null(0).to_numpy())
            sums = [np.diff(np.append(0, np.cumsum(x[flat]))[np.append(0, ends)]) for x in (best, count)]
            yield pa.StructArray.from_arrays([pa.array(s.astype(np.int64)) for s in sums], ["n_best", "count_sum"])

    return found.withColumn("totals", totals("links")).select("*", "totals.*").drop("links", "totals")
