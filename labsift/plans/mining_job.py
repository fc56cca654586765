"""The order-mining job: baskets, frequent itemsets, measured rules and both text reports.

Arguments are checked before any work. Baskets are built once, persisted and counted
once; the count N is the only value brought to the driver and is reused for the support
threshold and every measure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from labsift.operators.baskets import baskets
from labsift.operators.mining import check_support, frequent_itemsets, stored
from labsift.operators.rules import check_confidence, rules_with_measures
from labsift.sinks.reports import itemset_lines, rule_lines, write_lines
from labsift.sources.lab_table import LabSource, read_lab_table


@dataclass(frozen=True)
class MiningOutputs:
    itemsets: str
    rules: str


def mining_outputs(output_dir: str, dataset: str) -> MiningOutputs:
    base = f"{output_dir.rstrip('/')}/{dataset}"
    return MiningOutputs(itemsets=f"{base}/freq_itemsets", rules=f"{base}/rules_measures")


def mine_rules(
    lab: DataFrame,
    min_support: float = 0.05,
    min_confidence: float = 0.8,
    exclude: list[str] | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """(itemsets, rules, N) for a lab table; itemsets are stored in the checkpoint folder."""
    check_support(min_support)
    check_confidence(min_confidence)
    b = baskets(lab, exclude=exclude).persist(StorageLevel.MEMORY_AND_DISK)
    n = b.count()
    if n == 0:
        b.unpersist()
        spark = lab.sparkSession
        empty_sets = spark.createDataFrame([], "items array<string>, freq bigint, support double")
        empty_rules = spark.createDataFrame(
            [],
            "antecedent array<string>, consequent array<string>, freq_union bigint, freq_antecedent bigint, "
            "freq_consequent bigint, support double, confidence double, lift double, conviction double",
        )
        return empty_sets, empty_rules, 0
    sets = frequent_itemsets(b, min_support, n_baskets=n)
    b.unpersist()
    rules = rules_with_measures(sets, n_baskets=n, min_confidence=min_confidence)
    return sets, rules, n


def run_order_mining_job(
    spark: SparkSession,
    source: LabSource,
    dataset: str,
    output_dir: str,
    min_support: float = 0.05,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Run the whole job; write the itemset and rule reports; return the rules."""
    check_support(min_support)
    check_confidence(min_confidence)
    lab = read_lab_table(spark, source, dataset)
    sets, rules, _ = mine_rules(lab, min_support, min_confidence)
    out = mining_outputs(output_dir, dataset)
    rules = stored(rules)
    write_lines(itemset_lines(sets), out.itemsets)
    write_lines(rule_lines(rules), out.rules)
    return rules
