"""Ranked lexical search against scoring every text."""

import math
import random
import re
from collections import Counter

import numpy as np

from labsift.llm import jobs, lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, items, k=10):
    """Every item's best documents, from the scores of all."""
    counts = [(d, Counter(terms(t))) for d, t in docs]
    holding = [(d, c, c.total()) for d, c in counts if c]
    n_texts, n_words = len(holding), sum(n for _, _, n in holding)
    held = Counter(w for _, c, _ in holding for w in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, count, n in holding:
            m = 100 - 90 + 90 * n * n_texts // n_words
            score = 0
            for w in {*terms(text)}:
                weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[w] + 1)))
                score += weight * (1_000_000_000 * count[w] // (1000 * count[w] + 8 * m))
            scores.append((-score, doc))
        found |= {(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)}
    return found


def test_ranked_documents(spark, folder, docs):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = jobs.ranked_documents(spark, folder).collect()
    assert {tuple(r) for r in found} == ranked(docs.items(), items)
    assert len(found) == len({*map(tuple, found)})


def made_up(rng, n):
    """Made-up texts over few words, so that vectors, scores and paths often agree."""
    return [" ".join(rng.choices("abcdefghijklmnop", range(16, 0, -1), k=rng.randrange(12))) for _ in range(n)]


def test_ties_odd_rows_and_several_blocks(spark, monkeypatch):
    rng = random.Random(3)
    docs = [*enumerate(made_up(rng, 700)), (900, None), (901, "É é ½x"), (902, "A-b_C")]
    items = [*enumerate(made_up(rng, 12)), (20, None), (21, ""), (22, "é!"), (23, "zzz")]
    monkeypatch.setattr(lexical, "QUERY_WORDS", 30)
    monkeypatch.setattr(lexical, "LEAF_TEXTS", 4)
    rows = [(d, t, 1.5) for d, t in [*docs, (None, "a b c")]]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)
    asked = spark.createDataFrame([*items, items[0], (None, "a")], "item_id long, text string")
    assert {tuple(r) for r in lexical.rank(df, asked).collect()} == ranked(docs, items)


def test_branches_that_cannot_reach_the_best_are_left_out():
    rng = np.random.default_rng(4)
    # Made-up counts: most texts hold common words only, few the rare ones that are asked for.
    counts = np.zeros((2000, 40), np.int32)
    counts[:, :20] = rng.random((2000, 20)) < 0.5
    counts[rng.choice(2000, 40, replace=False), 30:] = 1
    paths = [np.flatnonzero(c).tolist() for c in counts]
    order = sorted(range(2000), key=paths.__getitem__)
    counts, norms, keys = counts[order], rng.integers(10, 200, 2000), np.arange(2000)
    tree, best = lexical.grow([paths[i] for i in order], counts, norms), lexical.Best(10)
    query, weights = np.array([3, 32, 35]), np.array([10, 4000, 4000])
    scored = lexical.search(tree, counts, norms, keys, query, weights, best)
    scores = lexical.impact(counts[:, query].astype(np.int64), norms[:, None]) @ weights
    assert best.keys.tolist() == np.lexsort((keys, -scores))[:10].tolist()
    assert scored < 1500
