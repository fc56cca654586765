"""Search for the largest inner products, against all products computed in Python."""

import random

from labsift.llm import topk

SCHEMA = "vec_id long, vector array<double>, rank int"


def all_products(rows, k):
    """Every query's best, from every pair; queries have ids divisible by 20."""
    whole = [(i, v) for i, v, _ in rows if i is not None and v and all(x is not None and abs(x) < float("inf") for x in v)]
    asked, result = {(i, tuple(v)) for i, v in whole if i % 20 == 0}, []
    for i, q in asked:
        scores = [(-sum(a * b for a, b in zip(q, v, strict=True)), j) for j, v in whole if j != i and len(v) == len(q)]
        result += [(i, rank, j, -int(s)) for rank, (s, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def test_ties_odd_vectors_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 40)
    monkeypatch.setattr(topk, "QUERY_ROWS", 5)
    rng = random.Random(2)
    # Few different values, so that most scores occur many times.
    rows = [(i, [float(rng.randrange(-2, 3)) for _ in range(3)], 7) for i in range(300)]
    rows += rows[:45] + [(1000 + i, [1.0, 2.0], 7) for i in range(21)]
    nan, inf = float("nan"), float("inf")
    rows += [(None, [1.0] * 3, 0), (2000, None, 0), (2020, [], 0), (2040, [1.0, None, 1.0], 0), (2060, [nan, 1.0, 1.0], 0), (2080, [inf, 1.0, 1.0], 0)]
    found = topk.top_products(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", 6).collect()
    assert sorted(map(tuple, found)) == all_products(rows, 6)


def test_blocks_of_short_vectors_are_never_sent(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 50)
    asked = []
    reach = topk.blocks_in_reach

    def watched(queries, blocks, first, last):
        pairs = reach(queries, blocks, first, last)
        asked.append((pairs.count(), queries.count() * (last - first + 1)))
        return pairs

    monkeypatch.setattr(topk, "blocks_in_reach", watched)
    rng = random.Random(3)
    size = lambda i: 1000 if i % 10 == 1 else 3
    rows = [(i, [float(rng.randrange(1, 1 + size(i))) for _ in range(4)], 0) for i in range(1000)]
    found = topk.top_products(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", 5).collect()
    assert sorted(map(tuple, found)) == all_products(rows, 5)
    sent, possible = map(sum, zip(*asked, strict=True))
    assert possible >= 50 * 18 and sent < possible / 4
