"""Association rules from frequent itemsets, with their measures.

For a rule X => Y, u = freq(X and Y), a = freq(X), c = freq(Y) and N the basket count:

- support    = u / N
- confidence = u / a
- lift       = N * u / (a * c)
- raw_lift   = u / (a * c), the lift without N (lift / N)
- conviction = -1.0 when u = a, else (1 - support) / (1 - confidence). This is the
  project's own measure: the numerator uses the rule's support, not the consequent's.
- conviction_standard = (1 - c / N) / (1 - confidence), null when confidence is 1.

All are computed in doubles in the order written. Every consequent is a single item.

The plan: each itemset of two or more items is exploded into its candidates (one per
item, a narrow step); the antecedent's count is attached by an equi-join on the sorted
antecedent array, the confidence test runs right after that join, and the consequent's
count comes from the single-item itemsets, which are bounded by the item vocabulary.
Candidates whose antecedent or consequent is not in the itemset table are dropped by the
inner joins. Join strategies are Spark's: the lookup
sides are persisted or small, so their measured size decides a broadcast, and adaptive
execution keeps a shuffle join when they are not small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsift.operators.baskets import basket_patterns
from labsift.operators.mining import count_itemsets

MEASURES_ALL = ("support", "confidence", "lift", "raw_lift", "conviction", "conviction_standard")
_ALL = "_all"


def check_confidence(min_confidence: float) -> float:
    c = float(min_confidence)
    if math.isnan(c) or not (0.0 <= c <= 1.0):
        raise ValueError(f"min_confidence must lie in [0, 1], got {min_confidence}")
    return c


def check_basket_count(n_baskets: int) -> int:
    if n_baskets is None or int(n_baskets) < 1:
        raise ValueError(f"the basket count must be at least 1, got {n_baskets}")
    return int(n_baskets)


def check_group_totals(totals: DataFrame) -> DataFrame:
    """Fail when a supplied group size is below 1; returns the totals unchanged.

    Sizes counted from baskets are at least 1 by construction; sizes read from another
    table (such as exported mining runs) are checked with one small aggregate.
    """
    bad = totals.where(F.col("n_baskets") < 1).limit(1).count()
    if bad:
        raise ValueError("every group needs a basket count of at least 1")
    return totals


def normalize_itemsets(itemsets: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Itemsets as sets: items sorted, and rows naming one set merged into one.

    Rows naming one set carry one count, so the merge keeps the largest.
    """
    g = list(group_cols or [])
    return itemsets.groupBy(*g, F.array_sort("items").alias("items")).agg(
        F.max("freq").cast("bigint").alias("freq")
    )


def rule_candidates(itemsets: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """(group..., antecedent, consequent, freq_union) for every item of every itemset of
    two or more items; the antecedent is the itemset without that item."""
    g = list(group_cols or [])
    multi = itemsets.where(F.size("items") >= 2)
    return multi.select(*g, "items", F.col("freq").alias("freq_union"), F.explode("items").alias("_y")).select(
        *g,
        F.array_remove("items", F.col("_y")).alias("antecedent"),
        F.array("_y").alias("consequent"),
        F.col("freq_union").cast("bigint").alias("freq_union"),
    )


def association_rules(
    itemsets: DataFrame,
    min_confidence: float = 0.8,
    measures: tuple[str, ...] = ("support", "confidence", "lift", "conviction"),
    group_cols: list[str] | None = None,
    n_baskets: int | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Rules with confidence >= `min_confidence` (inclusive) and the chosen measures.

    Columns: group..., antecedent, consequent, freq_union, freq_antecedent,
    freq_consequent (when a measure needs it), then the measures in the order given.
    Measures that use N need `n_baskets` (one group) or `totals` (group..., n_baskets).
    Item arrays in `itemsets` must be sorted (see `normalize_itemsets`).
    """
    min_confidence = check_confidence(min_confidence)
    unknown = [m for m in measures if m not in MEASURES_ALL]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    g = list(group_cols or [])
    needs_n = any(m in measures for m in ("support", "lift", "conviction", "conviction_standard"))
    needs_c = any(m in measures for m in ("lift", "raw_lift", "conviction_standard"))
    if needs_n and n_baskets is None and totals is None:
        raise ValueError("these measures need the basket count: pass n_baskets or totals")
    if needs_n and n_baskets is None and not g:
        # One group: its size is a single number, so no join is needed.
        n_baskets = totals.agg(F.sum("n_baskets")).first()[0]
    if n_baskets is not None:
        check_basket_count(n_baskets)

    cands = rule_candidates(itemsets, g)
    antecedents = itemsets.select(*g, F.col("items").alias("antecedent"), F.col("freq").alias("freq_antecedent"))
    rules = cands.join(antecedents, g + ["antecedent"]).where(
        F.col("freq_union").cast("double") / F.col("freq_antecedent").cast("double") >= F.lit(min_confidence)
    )
    if needs_c:
        singles = itemsets.where(F.size("items") == 1).select(
            *g, F.col("items").alias("consequent"), F.col("freq").alias("freq_consequent")
        )
        rules = rules.join(singles, g + ["consequent"])
    if needs_n:
        if n_baskets is not None:
            rules = rules.withColumn("n_baskets", F.lit(int(n_baskets)).cast("bigint"))
        else:
            tot = totals.select(*g, F.col("n_baskets").cast("bigint"))
            rules = rules.join(tot, g)

    u = F.col("freq_union").cast("double")
    a = F.col("freq_antecedent").cast("double")
    n = F.col("n_baskets").cast("double")
    c = F.col("freq_consequent").cast("double")
    support = u / n
    confidence = u / a
    exprs = {
        "support": support,
        "confidence": confidence,
        "lift": n * u / (a * c),
        "raw_lift": u / (a * c),
        "conviction": F.when(F.col("freq_union") == F.col("freq_antecedent"), F.lit(-1.0)).otherwise(
            (F.lit(1.0) - support) / (F.lit(1.0) - confidence)
        ),
        "conviction_standard": F.when(F.col("freq_union") == F.col("freq_antecedent"), F.lit(None).cast("double")).otherwise(
            (F.lit(1.0) - c / n) / (F.lit(1.0) - confidence)
        ),
    }
    counts = ["freq_union", "freq_antecedent"] + (["freq_consequent"] if needs_c else [])
    return rules.select(
        *g,
        "antecedent",
        "consequent",
        *[F.col(x).cast("bigint").alias(x) for x in counts],
        *[exprs[m].alias(m) for m in measures],
    )


def rules_with_measures(
    itemsets: DataFrame,
    n_baskets: int | None = None,
    min_confidence: float = 0.8,
    group_cols: list[str] | None = None,
    totals: DataFrame | None = None,
    standard_conviction: bool = False,
) -> DataFrame:
    """Rules with support, confidence, lift and the project's conviction (and the
    textbook conviction when asked)."""
    measures = ("support", "confidence", "lift", "conviction") + (("conviction_standard",) if standard_conviction else ())
    return association_rules(itemsets, min_confidence, measures, group_cols, n_baskets, totals)


def top_rules_by_lift(rules: DataFrame, k: int = 20) -> DataFrame:
    """The k rules of highest lift; ties by confidence, then antecedent and consequent
    text in binary order; rank 1..k."""
    from pyspark.sql.window import Window

    if k < 1:
        raise ValueError("k must be at least 1")
    order = [
        F.desc("lift"),
        F.desc("confidence"),
        F.asc(F.array_join("antecedent", "::")),
        F.asc(F.array_join("consequent", "::")),
    ]
    top = rules.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), *rules.columns)


def backtest(rules: DataFrame, later_baskets: DataFrame) -> DataFrame:
    """How rules hold in other baskets than those they were mined from.

    Per rule its own support, confidence and lift, then `later_antecedent` and `later_union`,
    the baskets with all items of the antecedent and of the whole rule, and the confidence and
    lift that follow from them, null where they would divide by 0.
    """
    n_later = later_baskets.count()
    whole = F.array_sort(F.concat("antecedent", "consequent"))
    measured = rules.select("antecedent", "consequent", "support", "confidence", "lift", whole.alias("whole"))
    sets = measured.select(F.explode(F.array("antecedent", "consequent", "whole")).alias("items"))
    counts = count_itemsets(basket_patterns(later_baskets), sets)
    for part, name in (("antecedent", "later_antecedent"), ("whole", "later_union"), ("consequent", "_later")):
        measured = measured.join(counts.select(F.col("items").alias(part), F.col("n").alias(name)), part)
    a, u, c = (F.col(n).cast("double") for n in ("later_antecedent", "later_union", "_later"))
    return measured.select(
        "antecedent", "consequent", "support", "confidence", "lift", "later_antecedent", "later_union",
        F.try_divide(u, a).alias("later_confidence"), F.try_divide(F.lit(float(n_later)) * u, a * c).alias("later_lift"),
    )


def itemset_gaps(itemsets: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Listed itemsets of two or more items with a one-smaller subset that is not listed:
    (group..., items, missing)."""
    g = list(group_cols or [])
    sets = normalize_itemsets(itemsets, g)
    subsets = sets.where(F.size("items") >= 2).select(*g, "items", F.explode("items").alias("_y")).select(
        *g, "items", F.array_remove("items", F.col("_y")).alias("missing")
    )
    listed = sets.select(*g, F.col("items").alias("missing"))
    return subsets.join(listed, g + ["missing"], "left_anti").select(*g, "items", "missing")


def recommendations(baskets_df: DataFrame, rules: DataFrame, key: list[str]) -> DataFrame:
    """For each basket, the consequents of rules whose antecedent it holds, minus what it
    already holds (ascending, empty when none).

    Rules are matched per distinct basket pattern: each pattern's items meet the rules
    whose first antecedent item they contain (an equi-join on that item; the rule table is
    small, so adaptive execution broadcasts it from its measured size), containment of
    the rest is checked on the arrays, and the result is joined back to the baskets by
    pattern. A pattern shared by many baskets is one key of that last join; adaptive
    execution splits such a skewed partition of the basket side.
    """
    rule_side = rules.select(
        F.col("antecedent")[0].alias("_first"), "antecedent", F.col("consequent")[0].alias("_rec")
    ).distinct()
    patterns = baskets_df.select("items").distinct()
    hits = (
        patterns.select("items", F.explode("items").alias("_first"))
        .join(rule_side, "_first")
        .where(
            (F.size(F.array_except("antecedent", "items")) == 0)
            & ~F.array_contains("items", F.col("_rec"))
        )
        .groupBy("items")
        .agg(F.array_sort(F.collect_set("_rec")).alias("recommended"))
    )
    empty = F.array().cast("array<string>")
    return baskets_df.join(hits, "items", "left").select(
        *key, "items", F.coalesce(F.col("recommended"), empty).alias("recommended")
    )
