"""Frequent itemset mining over baskets, as level-wise DataFrame jobs.

An itemset is frequent in a group (the whole table, a month, a site, ...) when at least
`ceil(min_support * N)` of the group's N baskets contain it, computed in double
precision (support 0.07 over 100 baskets needs 8).

How it runs:

1. Identical baskets collapse into weighted patterns (partial aggregation, so a pattern
   held by a third of all baskets is summed inside each map task).
2. Items are counted; infrequent items are removed from every pattern, and patterns that
   became equal are merged again.
3. Level k keeps, for each pattern, the frequent k-itemsets it contains together with the
   pattern's items after the itemset's last item. Level k + 1 extends each of those by
   one later item, counts the extensions (partial aggregation again), keeps the frequent
   ones by a semi-join with the level's itemsets, and drops the rest. Every itemset is
   generated once per pattern because extensions only append larger items.

Nothing passes through the driver except row counts. The lookup side of each semi-join is
the set of frequent itemsets of one level; Spark chooses the join from its measured size.
Each level is written to the reliable checkpoint folder, which cuts the lineage between
levels. One group is mined by Spark ML's FP-growth unless `method="levelwise"` is asked for.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsift.operators.baskets import basket_patterns
from labsift.schema import BASKET_KEY
from labsift.session import ensure_checkpoint_dir

_ALL = "_all"


def check_support(min_support: float) -> float:
    s = float(min_support)
    if not (0.0 < s <= 1.0) or math.isnan(s):
        raise ValueError(f"min_support must lie in (0, 1], got {min_support}")
    return s


def group_totals(baskets_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Baskets per group: (group..., n_baskets)."""
    return baskets_df.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("bigint").alias("n_baskets"))


def _with_threshold(totals: DataFrame, min_support: float) -> DataFrame:
    need = F.ceil(F.lit(min_support) * F.col("n_baskets").cast("double")).cast("bigint")
    return totals.withColumn("min_freq", need)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the reliable checkpoint folder.

    Each level is built from the previous one, which it also joins against; without a
    cut the logical plan would double in size with every level. The checkpoint also
    lets a lost executor recover a level from storage instead of recomputing all earlier
    levels.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def frequent_itemsets(
    baskets_df: DataFrame,
    min_support: float = 0.05,
    group_cols: list[str] | None = None,
    totals: DataFrame | None = None,
    method: str = "auto",
    num_partitions: int | None = None,
    storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    n_baskets: int | None = None,
) -> DataFrame:
    """Frequent itemsets of every size, per group: (group..., items, freq, support).

    `baskets_df` holds the group columns and `items` (distinct, ascending). `totals`, if
    given, supplies the group sizes (group..., n_baskets); for one group `n_baskets` may
    be given instead. By default sizes are counted from the baskets. The result is
    stored in the checkpoint folder; nothing stays cached.

    `method` is "levelwise", which extends frequent itemsets one item per level, or
    "fpgrowth", Spark ML's FP-growth for one group only. "auto" takes FP-growth for one
    group and the levels for several. Both give the same, complete result.
    """
    min_support = check_support(min_support)
    g = list(group_cols or [])
    if method not in ("auto", "levelwise", "fpgrowth"):
        raise ValueError(f"unknown method {method!r}")
    if method == "auto" and not g:
        method = "fpgrowth"
    if method == "fpgrowth":
        if g:
            raise ValueError("fpgrowth mines one group; use another method for groups")
        n = n_baskets
        if n is None and totals is not None:
            n = totals.agg(F.sum("n_baskets")).first()[0]
        return _fpgrowth(baskets_df, min_support, num_partitions, storage, n)

    keyed = baskets_df if g else baskets_df.withColumn(_ALL, F.lit(0))
    keys = g or [_ALL]
    if totals is None and n_baskets is not None and not g:
        totals = keyed.sparkSession.createDataFrame([(int(n_baskets),)], "n_baskets bigint")

    patterns = basket_patterns(keyed, keys).persist(storage)
    if totals is None:
        # Group sizes from the patterns: one pass over the baskets serves both.
        totals = patterns.groupBy(*keys).agg(F.sum("weight").cast("bigint").alias("n_baskets"))
    elif not g:
        totals = totals.withColumn(_ALL, F.lit(0))
    # One row per group. Joins against it, and against the per-group vocabulary below,
    # are left to Spark's size-based choice: adaptive execution broadcasts them from
    # their measured size and keeps a shuffle join beyond the threshold.
    limits = _with_threshold(totals.select(*keys, "n_baskets"), min_support).persist(storage)
    lim_side = limits

    # Level 1: item counts, then patterns reduced to their frequent items.
    singles = (
        patterns.select(*keys, F.explode("items").alias("item"), "weight")
        .groupBy(*keys, "item")
        .agg(F.sum("weight").alias("freq"))
        .join(lim_side, keys)
        .where(F.col("freq") >= F.col("min_freq"))
        .select(*keys, F.array("item").alias("items"), F.col("freq").cast("bigint").alias("freq"))
        .persist(storage)
    )
    levels = [singles]
    vocab = singles.groupBy(*keys).agg(F.collect_set(F.col("items")[0]).alias("_vocab"))
    pruned = (
        patterns.join(vocab, keys)
        .select(*keys, F.filter("items", lambda x: F.array_contains("_vocab", x)).alias("items"), "weight")
        .where(F.size("items") >= 2)
        .groupBy(*keys, "items")
        .agg(F.sum("weight").alias("weight"))
        .persist(storage)
    )
    levels.extend(_levelwise(pruned, keys, lim_side, storage))
    return _finish(levels, g, keys, lim_side, storage, [pruned, patterns, limits])


def _finish(
    levels: list[DataFrame], g: list[str], keys: list[str], lim_side: DataFrame, storage: StorageLevel,
    release: list[DataFrame],
) -> DataFrame:
    union = levels[0]
    for lv in levels[1:]:
        union = union.unionByName(lv)
    result = union.join(lim_side, keys).select(
        *g,
        "items",
        "freq",
        (F.col("freq").cast("double") / F.col("n_baskets").cast("double")).alias("support"),
    )
    result = stored(result)
    for df in levels + release:
        df.unpersist()
    return result


def _levelwise(pruned: DataFrame, keys: list[str], lim_side: DataFrame, storage: StorageLevel) -> list[DataFrame]:
    """Frequent itemsets of two or more items, one size per level (see module notes)."""
    occ = pruned.select(
        *keys, "weight", F.posexplode("items").alias("pos", "item"), F.col("items").alias("_all_items")
    ).select(
        *keys,
        "weight",
        F.array("item").alias("itemset"),
        F.slice("_all_items", (F.col("pos") + 2).cast("int"), (F.size("_all_items") - F.col("pos") - 1).cast("int")).alias("rest"),
    ).where(F.size("rest") > 0)
    occ = stored(occ)
    levels = []
    while True:
        ext = occ.select(*keys, "weight", "itemset", "rest", F.posexplode("rest").alias("pos", "x")).select(
            *keys,
            "weight",
            F.concat("itemset", F.array("x")).alias("itemset"),
            F.slice("rest", (F.col("pos") + 2).cast("int"), (F.size("rest") - F.col("pos") - 1).cast("int")).alias("rest"),
        ).persist(storage)
        level = (
            ext.groupBy(*keys, "itemset")
            .agg(F.sum("weight").alias("freq"))
            .join(lim_side, keys)
            .where(F.col("freq") >= F.col("min_freq"))
            .select(*keys, F.col("itemset").alias("items"), F.col("freq").cast("bigint").alias("freq"))
            .persist(storage)
        )
        if level.count() == 0:
            ext.unpersist()
            level.unpersist()
            return levels
        levels.append(level)
        occ = stored(
            ext.where(F.size("rest") > 0).join(
                level.select(*keys, F.col("items").alias("itemset")), [*keys, "itemset"], "left_semi"
            )
        )
        ext.unpersist()


def _fpgrowth(
    baskets_df: DataFrame, min_support: float, num_partitions: int | None, storage: StorageLevel, n: int | None = None
) -> DataFrame:
    """Spark ML's parallel FP-growth: frequent items are counted and gathered (bounded by
    the vocabulary), then conditional baskets are shuffled to item partitions where
    local FP-trees are grown and mined. Its threshold is `ceil(min_support * N)` in
    double precision, the same as the level-wise miner's."""
    from pyspark.ml.fpm import FPGrowth

    data = baskets_df.select("items")
    owned = baskets_df.storageLevel == StorageLevel.NONE
    if owned:
        # FP-growth reads its input several times; build the baskets once.
        data = data.persist(storage)
    if n is None:
        n = data.count()
    if not n:
        if owned:
            data.unpersist()
        spark = baskets_df.sparkSession
        return spark.createDataFrame([], "items array<string>, freq bigint, support double")
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(int(num_partitions))
    model = fp.fit(data)
    result = stored(model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq").cast("double") / F.lit(float(n))).alias("support"),
    ))
    if owned:
        data.unpersist()
    return result


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """The itemsets that no larger one with the same count contains.

    All others and their counts follow from them. If a larger itemset has the same count, so
    has one with a single item more; only those are compared.
    """
    covered = itemsets.where(F.size("items") >= 2).select("items", "freq", F.explode("items").alias("_item"))
    covered = covered.select(F.array_remove("items", F.col("_item")).alias("items"), "freq").distinct()
    return itemsets.join(covered, ["items", "freq"], "left_anti").select(*itemsets.columns)


def count_itemsets(patterns: DataFrame, itemsets: DataFrame) -> DataFrame:
    """(items, n): in how many baskets each distinct itemset of `itemsets` is, 0 included.

    `patterns` are the baskets as (items, weight). An itemset is compared only with the
    patterns that hold its rarest item.
    """
    sets = itemsets.select("items").distinct()
    single = patterns.select("items", "weight", F.explode("items").alias("_item"))
    held = single.groupBy("_item").agg(F.sum("weight").alias("_held"))
    rarest = F.min_by("_item", F.coalesce("_held", F.lit(0))).alias("_item")
    indexed = sets.select("items", F.explode("items").alias("_item")).join(held, "_item", "left").groupBy("items").agg(rarest)
    found = (
        single.withColumnRenamed("items", "_basket")
        .join(indexed, "_item")
        .where(F.size(F.array_except("items", "_basket")) == 0)
        .groupBy("items")
        .agg(F.sum("weight").alias("n"))
    )
    return sets.join(found, "items", "left").select("items", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def order_set_proposals(baskets_df: DataFrame, itemsets: DataFrame, most: int = 10) -> DataFrame:
    """(rank, items, n_baskets, saved): order sets that replace the most single orders.

    Sets are chosen one after another among `itemsets` with two or more items. A set saves all
    but one order in each basket that has all its items left; these items are then used up.
    On a tie the larger set comes first, then the first one by name. Choosing ends early when
    nothing is saved.
    """
    left = stored(basket_patterns(baskets_df))
    candidates = itemsets.where(F.size("items") >= 2).select("items")
    chosen = []
    while len(chosen) < most:
        saved = (F.col("n") * (F.size("items") - 1)).alias("saved")
        counted = count_itemsets(left, candidates).select("items", "n", saved).where("saved > 0")
        best = counted.orderBy(F.desc("saved"), F.desc(F.size("items")), F.array_join("items", "::")).first()
        if best is None:
            break
        chosen.append((len(chosen) + 1, *best))
        used = F.array(*map(F.lit, best["items"]))
        rest = F.when(F.size(F.array_except(used, "items")) == 0, F.array_except("items", used)).otherwise(F.col("items"))
        left = stored(left.select(rest.alias("items"), "weight").groupBy("items").agg(F.sum("weight").alias("weight")))
    return baskets_df.sparkSession.createDataFrame(chosen, "rank bigint, items array<string>, n_baskets bigint, saved bigint")


def sample_basket_rows(items: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """The items of about `fraction` of all baskets, each basket whole.

    Baskets are chosen by a hash of their key, so rows are dropped before any shuffle and
    every run takes the same baskets.
    """
    if not (0.0 < fraction <= 1.0):
        raise ValueError("fraction must lie in (0, 1]")
    drawn = F.shiftrightunsigned(F.xxhash64(*BASKET_KEY, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return items.where(drawn < F.lit(float(fraction)))
