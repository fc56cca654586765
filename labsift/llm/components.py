"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsift.llm.common import settle


def forest(pairs: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest one that pairs connect it with."""
    root = np.arange(n)
    while len(pairs):
        a, b = root[pairs[:, 0]], root[pairs[:, 1]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        pairs = pairs[root[pairs[:, 0]] != root[pairs[:, 1]]]
    return root


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest node known there.

    `both_ways` looks at all neighbours and moves the larger ones; else each node looks at
    its smaller neighbours and moves them and itself. Repeated in turn, the two steps end
    with one star per component, around its smallest node. The smallest neighbour comes
    from an aggregation and a join, so a node with very many links is no task of its own.
    """
    if both_ways:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    if both_ways:
        least = least.select("a", F.least("a", "m").alias("m"))
        moved = links.join(least, "a").where(F.col("b") > F.col("a")).select("b", "m")
    else:
        moved = links.join(least, "a").select("b", "m").union(least.select("a", "m"))
    moved = moved.toDF("a", "b").where(F.col("a") != F.col("b")).distinct()
    return moved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another one.

    `links` has two columns with the ids of linked nodes; direction, repeats, links of a
    node to itself and nulls don't matter. `component` is the smallest node of the
    component. No links give no rows.
    """
    first, second = links.columns
    ends = links.select(F.col(first).alias("x"), F.col(second).alias("y"))
    star = ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
    star = settle(star.where("x != y").distinct())
    seen = None
    while True:
        mark = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        star = settle(_towards_smallest(_towards_smallest(star, both_ways=True), both_ways=False))
    members = star.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(star.select("b", "b")).distinct()
