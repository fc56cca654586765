"""Frequent itemsets that are kept current month by month from stored counts.

The folder holds the baskets so far and, after each month, how many baskets have each counted
itemset. A month changes few baskets: they count once as they are now, and once less as they
were. Only itemsets that become possible for the first time, since all smaller ones in them are
frequent, are counted over all baskets.

A month's counts are written before its baskets are merged, and the number of merges tells how
many months are done. So a month that was stopped is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsift.operators.baskets import basket_patterns, baskets
from labsift.operators.mining import check_support, count_itemsets, stored
from labsift.operators.messages import RECEIVED_AT
from labsift.schema import BASKET_KEY
from labsift.sinks.basket_store import basket_store

_COUNTS = "month date, items array<string>, n long, n_baskets long"


def _changes(new: DataFrame, before: DataFrame) -> DataFrame:
    """(items, weight) of the baskets that a batch adds, and of those it changes, with -1 as they were."""
    both = new.join(before.withColumnRenamed("items", "old"), BASKET_KEY, "left")
    now = F.when(F.col("old").isNull(), F.col("items")).otherwise(F.array_sort(F.array_union("old", "items")))
    each = F.array(F.struct(now.alias("items"), F.lit(1).alias("weight")), F.struct(F.col("old").alias("items"), F.lit(-1).alias("weight")))
    rows = both.select(F.inline(each)).where("items is not null")
    return rows.groupBy("items").agg(F.sum("weight").alias("weight")).where("weight != 0")


def _one_longer(frequent: DataFrame) -> DataFrame:
    """Itemsets made of two frequent ones that differ in their last item only."""
    start = F.slice("items", F.lit(1), F.size("items") - 1).alias("start")
    ends = frequent.select(start, F.element_at("items", -1).alias("last"))
    pairs = ends.join(ends.withColumnRenamed("last", "next"), "start").where(F.col("last") < F.col("next"))
    return pairs.select(F.concat("start", F.array("last", "next")).alias("items"))


def take_month(spark: SparkSession, path: str, number: int, month, rows: DataFrame, min_support: float) -> None:
    """Bring the counts and baskets at `path` up to date with a month's rows."""
    store, new = basket_store(spark, path), stored(baskets(rows))
    changed = stored(_changes(new, store.read()))
    known = spark.createDataFrame([], _COUNTS)
    if number:
        known = spark.read.schema(_COUNTS).parquet(f"{path}/counts/{number - 1}")
    total = (known.agg(F.max("n_baskets")).first()[0] or 0) + (changed.agg(F.sum("weight")).first()[0] or 0)
    singles = changed.select(F.explode(F.transform("items", lambda i: F.array(i))).alias("items"))
    more = count_itemsets(changed, known.select("items").union(singles))
    counts = stored(known.select("items", "n").union(more).groupBy("items").agg(F.sum("n").alias("n")))
    enough, whole = F.ceil(F.lit(min_support) * F.lit(float(total))), None
    while True:
        possible = stored(_one_longer(counts.where(F.col("n") >= enough)).join(counts, "items", "left_anti"))
        if possible.isEmpty():
            break
        if whole is None:
            whole = stored(basket_patterns(store.combine(store.read().unionByName(new))))
        counts = stored(counts.union(count_itemsets(whole, possible)))
    final = counts.select(F.lit(month).alias("month"), "items", "n", F.lit(total).cast("long").alias("n_baskets"))
    final.write.mode("overwrite").parquet(f"{path}/counts/{number}")
    store.merge(new)


def monthly_itemsets(spark: SparkSession, messages: DataFrame, path: str, min_support: float = 0.05) -> DataFrame:
    """(month, items, n_baskets, freq, support): frequent itemsets at the end of each month.

    Messages count from the month in which they arrive. Months that the folder already has are
    not read again; later ones are added to it, oldest first.
    """
    min_support = check_support(min_support)
    arrived = F.trunc(F.to_date(RECEIVED_AT), "month")
    months = sorted(r[0] for r in messages.select(arrived).distinct().collect())
    for number in range(basket_store(spark, path).version, len(months)):
        take_month(spark, path, number, months[number], messages.where(arrived == F.lit(months[number])), min_support)
    if not months:
        return spark.createDataFrame([], "month date, items array<string>, n_baskets long, freq long, support double")
    counts = spark.read.schema(_COUNTS).parquet(*[f"{path}/counts/{i}" for i in range(len(months))])
    frequent = counts.where(F.col("n") >= F.ceil(F.lit(min_support) * F.col("n_baskets").cast("double")))
    return frequent.select("month", "items", "n_baskets", F.col("n").alias("freq"), (F.col("n") / F.col("n_baskets")).alias("support"))
