"""Exact search for the vectors with the largest inner products.

Vectors are put into buckets of similar length. Within a bucket, the best products a query
has so far demand a least cosine. A bucket that would need more than 1 is skipped. If the
demand is high, only vectors whose value in the query's main coordinate allows that cosine
stay; if it is low, vectors that are too short go. Products are computed for what is left.
Bounds only rule out what cannot be among the best, ties included.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labsift.llm.common import settle, stored

#: Vectors in a block, queries in a block, and vectors in a bucket within a task.
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
BUCKET_ROWS = 512

#: From this cosine on, one coordinate rules out more than the length does.
HIGH_COSINE = 0.5

_SLACK = 1e-9


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _possible(q: np.ndarray, q_len: np.ndarray, v: np.ndarray, v_len: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which of the vectors (rows) may reach the least product of each query (columns)."""
    demand = least / np.maximum(q_len * v_len.max(), _SLACK)
    by_length = v_len[:, None] * q_len >= least - _SLACK * np.maximum(1, np.abs(least))
    high = np.flatnonzero((demand >= HIGH_COSINE) & (demand <= 1 + _SLACK))
    if len(high):
        main = np.abs(q[high]).argmax(1)
        own = q[high, main] / np.maximum(q_len[high], _SLACK)
        cosine = np.minimum(demand[high], 1)
        reach = np.sqrt((1 - cosine**2) * np.maximum(1 - own**2, 0)) + 1e-6
        there = v[:, main] / np.maximum(v_len, _SLACK)[:, None]
        # Towards the query's own value, every value up to it keeps the cosine possible.
        by_length[:, high] &= there * np.sign(own) >= cosine * np.abs(own) - reach
    return by_length


def _best(found: list[np.ndarray], k: int) -> np.ndarray:
    """The k largest scores of each query of rows (query, id, score), smaller ids first."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
    starts = np.flatnonzero(np.diff(rows[:, 0], prepend=-1))
    rank = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
    return rows[rank < k]


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({"query_no": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        q, v = _matrix(queries["vector"], len(queries)), _matrix(vectors["vector"], len(vectors))
        q_id, v_id = queries["id"].to_numpy(), vectors["id"].to_numpy()
        q_len, v_len = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
        longest_first = np.argsort(-v_len, kind="stable")
        least = queries["least"].to_numpy().astype(float)
        best = np.empty((0, 3), np.int64)
        for start in range(0, len(v), BUCKET_ROWS):
            bucket = longest_first[start : start + BUCKET_ROWS]
            possible = _possible(q, q_len, v[bucket], v_len[bucket], least)
            possible &= v_id[bucket, None] != q_id
            rows, columns = possible.any(1), possible.any(0)
            if not rows.any():
                continue
            products = v[bucket[rows]] @ q[columns].T
            hit = possible[rows][:, columns] & (products >= least[columns])
            row, column = np.nonzero(hit)
            new = np.stack([np.flatnonzero(columns)[column], v_id[bucket[rows]][row], products[hit].astype(np.int64)], 1)
            best = _best([best, new], k)
            full = np.flatnonzero(np.bincount(best[:, 0], minlength=len(q)) >= k)
            last = np.searchsorted(best[:, 0], full, side="right") - 1
            least[full] = np.maximum(least[full], best[last, 2])
        return pa.table({"query_no": queries["no"].to_numpy()[best[:, 0]], "vec_id": best[:, 1], "score": best[:, 2]})

    return search


def blocks_in_reach(queries: DataFrame, blocks: DataFrame, first: int, last: int) -> DataFrame:
    """Each query with the blocks `first` to `last` that may hold one of its best products.

    `queries` have their `length` and the `least` product that counts, `blocks` the length of
    their longest vector. No product is larger than that of the two lengths.
    """
    each = queries.withColumn("block", F.explode(F.sequence(F.lit(first), F.lit(last))))
    reach = F.col("length") * F.col("longest") * (1 + _SLACK)
    return each.join(blocks, ["dims", "block"]).where(reach >= F.col("least")).drop("longest")


def top_products(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest products, ties by smaller id.

    `vectors` has `vec_id` (long) and `vector` (array of whole numbers as doubles);
    `is_query` is the condition for queries. Rows with a query's own id aren't compared with
    it, nor are vectors of another length. Vectors that are null or empty, or hold a null or
    a number that isn't finite, take no part, nor do rows without an id. Repeated rows are
    found as often as they occur; a repeated query is asked once.

    Blocks are searched from the longest vectors on, each time as many as all before. What a
    query has found so far rules out later blocks before anything is sent to them.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and size(vector) > 0").where(finite)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), "vector", F.size("vector").alias("dims"), length.alias("length"))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    # One file a block: a search of some blocks skips the files of all others.
    ordered = rows.repartitionByRange(blocks, F.desc("length"), "id").withColumn("block", F.spark_partition_id())
    kept = stored(ordered, "vectors")
    blocks = (kept.agg(F.max("block")).first()[0] or 0) + 1
    queries = rows.where(is_query.replace("vec_id", "id")).dropDuplicates(["id", "vector"])
    queries = settle(queries.withColumn("no", F.monotonically_increasing_id()))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    grouped = queries.withColumn("group", F.pmod(F.xxhash64("no"), F.lit(groups)).cast("int"))

    best = vectors.sparkSession.createDataFrame([], "query_no long, vec_id long, score long, rank int")
    by_score = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    first = 0
    while first < blocks:
        last = min(blocks, max(1, 2 * first)) - 1
        here = kept.where(F.col("block").between(first, last))
        bounds = best.where(F.col("rank") == k).select(F.col("query_no").alias("no"), F.col("score").cast("double").alias("least"))
        asked = grouped.join(bounds, "no", "left").fillna(float("-inf"), "least")
        asked = blocks_in_reach(asked, here.groupBy("dims", "block").agg(F.max("length").alias("longest")), first, last)
        sent = here.join(asked.select("dims", "block", F.col("group").alias("to")).distinct(), ["dims", "block"])
        together = asked.groupBy("dims", "block", "group").cogroup(sent.groupBy("dims", "block", "to"))
        found = together.applyInArrow(_search(k), "query_no long, vec_id long, score long")
        ranked = best.drop("rank").union(found).withColumn("rank", F.row_number().over(by_score))
        best = settle(ranked.where(F.col("rank") <= k))
        first = last + 1
    named = best.join(queries.select(F.col("no").alias("query_no"), F.col("id").alias("query_id")), "query_no")
    return named.select("query_id", "rank", "vec_id", "score")
