"""Ranking whole texts for queries by their words, with a prefix tree over documents.

A text's vector has how often it holds each word of the queries. With the words in order of
their frequency, many vectors begin alike and share a path of a prefix tree, as in an FP-tree.
Every node knows the most that any text below it has of each word, and the shortest text. That
bounds the score of all of them. A query walks down the tree, best branch first, and leaves out
branches that can't reach its best texts so far.

A task builds one tree after the other from the vectors that it reads, and takes each query's
best scores along. Only its last ones leave the task.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from labsift.llm.common import stored

#: Different words of the queries that are searched in one pass over the texts, about.
QUERY_WORDS = 8_000

#: Texts of a tree, and texts below which a branch isn't divided.
TREE_TEXTS = 2_048
LEAF_TEXTS = 64

_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())
#: ASCII letters as lower case; all but ASCII letters and digits, and other characters, as blanks.
_PLAIN = bytes.maketrans(_OTHER, b" " * len(_OTHER))
_PLAIN = bytes(ord(chr(b).lower()) if b < 128 else b for b in _PLAIN)


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; only A to Z in lower case."""
    return (text or "").encode().translate(_PLAIN).split()


def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a word adds to a score per weight, from its count and the text's norm."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


@dataclass
class Tree:
    """Nodes of a prefix tree; its texts are in the order of their vectors.

    A node has texts `first` to `end` - 1. `most` is the highest count of each word below it,
    `norm` the least norm. A node without `children` is a leaf.
    """

    first: list[int]
    end: list[int]
    children: list[list[int]]
    most: np.ndarray
    norm: np.ndarray


def _branches(paths: list[list[int]], first: int, end: int) -> list[tuple[int, int]]:
    """Texts of each branch below the longest path that all texts from `first` on share.

    Small neighbouring branches are one. A single branch means that the texts are alike.
    """
    a, b = paths[first], paths[end - 1]
    depth = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    word = lambda path: path[depth] if depth < len(path) else -1
    branches, start = [], first
    while start < end:
        stop = bisect_right(paths, word(paths[start]), start, end, key=word)
        if branches and stop - branches[-1][0] <= LEAF_TEXTS:
            branches[-1] = (branches[-1][0], stop)
        else:
            branches.append((start, stop))
        start = stop
    return branches


def grow(paths: list[list[int]], counts: np.ndarray, norms: np.ndarray) -> Tree:
    """The tree of texts in order of their `paths`; `counts` has a row per text."""
    first, end, children, at = [0], [len(paths)], [], 0
    while at < len(first):
        own = []
        if end[at] - first[at] > LEAF_TEXTS:
            branches = _branches(paths, first[at], end[at])
            if len(branches) > 1:
                own = [*range(len(first), len(first) + len(branches))]
                first += [a for a, _ in branches]
                end += [b for _, b in branches]
        children.append(own)
        at += 1
    most, norm = np.zeros((len(first), counts.shape[1]), counts.dtype), np.zeros(len(first), np.int64)
    for i in reversed(range(len(first))):
        below, own = (most[children[i]], norm[children[i]]) if children[i] else (counts[first[i] : end[i]], norms[first[i] : end[i]])
        most[i], norm[i] = below.max(0), own.min()
    return Tree(first, end, children, most, norm)


class Best:
    """A query's best texts so far: higher scores first, then smaller keys."""

    def __init__(self, k: int):
        self.k, self.scores, self.keys = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """Score below which a text can't be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, keys = np.append(self.scores, scores[good]), np.append(self.keys, keys[good])
            order = np.lexsort((keys, -scores))[: self.k]
            self.scores, self.keys = scores[order], keys[order]


def search(tree: Tree, counts: np.ndarray, norms: np.ndarray, keys: np.ndarray, query: np.ndarray, weights: np.ndarray, best: Best) -> int:
    """Adds the tree's texts to a query's best ones; returns how many texts were scored."""
    bounds = impact(tree.most[:, query].astype(np.int64), tree.norm[:, None]) @ weights
    scored, open_ = 0, [0]
    while open_:
        node = open_.pop()
        if bounds[node] < best.least:
            continue
        if tree.children[node]:
            open_ += sorted(tree.children[node], key=bounds.__getitem__)
            continue
        own = slice(tree.first[node], tree.end[node])
        scores = impact(counts[own][:, query].astype(np.int64), norms[own, None]) @ weights
        best.add(scores, keys[own])
        scored += len(scores)
    return scored


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Queries (id, words) in blocks with a bounded number of words."""
    block, size = [], 0
    for row in items.toLocalIterator():
        own = sorted({*words(row["text"])})
        if block and size + len(own) > QUERY_WORDS:
            yield block
            block, size = [], 0
        block.append((row["item"], own))
        size += len(own)
    if block:
        yield block


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(key, n, words, counts): number of words of a text, and its counts of the vocabulary."""

    @F.arrow_udf("struct<n: long, words: array<int>, counts: array<int>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, found = [], []
            for text in texts:
                own = words(text.as_py())
                sizes.append(len(own))
                count = Counter(map(vocabulary.get, own))
                count.pop(None, None)
                found.append(count)
            kind = pa.list_(pa.int32())
            columns = [pa.array(sizes, pa.int64()), pa.array([[*c] for c in found], kind), pa.array([[*c.values()] for c in found], kind)]
            yield pa.StructArray.from_arrays(columns, ["n", "words", "counts"])

    return docs.select("key", counted("text").alias("v")).select("key", "v.*")


def _search_block(docs: DataFrame, block: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """(item, doc, score) with the best texts of each task for the queries of a block."""
    vocabulary = {word: i for i, word in enumerate(sorted({w for _, own in block for w in own}))}
    vectors = stored(_vectors(docs, vocabulary), "word-vectors")
    total: Row = vectors.agg(F.count_if(F.col("n") > 0).alias("texts"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    # One row for each word of the block at most.
    held = vectors.select(F.explode("words").alias("word")).groupBy("word").count().toArrow()
    texts = np.zeros(len(vocabulary), np.int64)
    texts[held["word"].to_numpy()] = held["count"].to_numpy()
    by_frequency = np.argsort(-texts, kind="stable")
    place = np.empty(len(texts), np.int64)
    place[by_frequency] = np.arange(len(texts))
    weight = np.array([math.floor(1000 * math.log((2 * total["texts"] + 2) / (2 * n + 1))) for n in texts[by_frequency].tolist()], np.int64)
    queries = [(item, np.array([place[vocabulary[w]] for w in own], np.int64)) for item, own in block if own]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {i: Best(k) for i in range(len(queries))}
        for batch in batches:
            for start in range(0, len(batch), TREE_TEXTS):
                some = batch.slice(start, TREE_TEXTS)
                sizes = some["words"].value_lengths().to_numpy()
                row, column = np.repeat(np.arange(len(some)), sizes), place[some["words"].flatten().to_numpy()]
                counts = np.zeros((len(some), len(place)), np.int32)
                counts[row, column] = some["counts"].flatten().to_numpy()
                paths = [p.tolist() for p in np.split(column[np.lexsort((column, row))], np.cumsum(sizes)[:-1])]
                order = np.array(sorted(range(len(paths)), key=paths.__getitem__))
                counts, norms, keys = counts[order], some["norm"].to_numpy()[order], some["key"].to_numpy()[order]
                tree = grow([paths[i] for i in order], counts, norms)
                for i, (_, query) in enumerate(queries):
                    search(tree, counts, norms, keys, query, weight[query], best[i])
        items = [queries[i][0] for i, own in best.items() for _ in own.keys]
        rows = [np.concatenate([np.empty(0, np.int64), *[getattr(b, name) for b in best.values()]]) for name in ("keys", "scores")]
        yield pa.record_batch([pa.array(items, pa.int64()), *map(pa.array, rows)], ["item", "doc", "score"])

    norm = F.expr(f"100 - 90 + (90 * n * {total['texts']}L) div {max(1, total['words'])}L").alias("norm")
    return vectors.where("size(words) > 0").select("key", "words", "counts", norm).mapInArrow(found, "item long, doc long, score long")


def rank(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k texts with the highest scores above 0 of each item.

    `docs` has doc_id (whole numbers) and text, `items` item_id and text. Equal scores are
    ranked by smaller doc_id. A score adds up, for each different word of the item, its weight
    by rarity times its saturated count, less in longer texts. Null and empty texts hold no
    words and are never found; items without words find nothing. Rows without an id take no
    part; a repeated item is asked once, a repeated document found as often as it occurs.

    Items are searched in blocks, each in one pass over all texts.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("key"), F.col("text").cast("string").alias("text")).where("key is not null")
    asked = items.select(F.col("item_id").cast("long").alias("item"), F.col("text").cast("string").alias("text"))
    asked = asked.where("item is not null").distinct()
    found = docs.sparkSession.createDataFrame([], "item long, doc long, score long")
    for block in _blocks(asked):
        found = found.union(_search_block(texts, block, k))
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
