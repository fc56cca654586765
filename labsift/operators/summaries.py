"""Counts over classified results: class, negation and polarity summaries.

Every summary is one conditional aggregate (`count_if` per metric), so all of its counts
come from a single scan with partial aggregation in each task, and every metric is
reported even when no row qualifies. The wide result is then turned into rows of
(result_group, metric, label, n). The per-key forms group by the key in the same pass,
instead of one job per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsift.functions import patterns as P
from labsift.functions import text as X
from labsift.schema import LAB_CODE, RESULT, TEST_NAME

NEGATION_METRICS = ["present", "present_no", "detect", "detect_no", "both", "both_no"]
POLARITY_METRICS = ["present", "present_pos", "present_neg", "detect", "detect_pos", "detect_neg", "total"]


def _rows(wide: DataFrame, keys: list[str], specs: list[tuple[Column, str, str]]) -> DataFrame:
    """Turn one column per metric into one row per metric.

    `specs` holds (group column, metric, wide column name); the label is the group, an
    underscore and the metric.
    """
    entries = [
        F.struct(
            g.alias("result_group"),
            F.lit(metric).alias("metric"),
            F.concat(g, F.lit("_" + metric)).alias("label"),
            F.col(name).cast("bigint").alias("n"),
        )
        for g, metric, name in specs
    ]
    return wide.select(*keys, F.inline(F.array(*entries)))


def _classified(lab: DataFrame, result: str) -> DataFrame:
    r = F.col(result)
    return lab.where(r.isNotNull()).withColumns(
        {"_group": X.result_group(r), "_class": X.value_class(X.result_value(r))}
    )


def result_summary(lab: DataFrame, result: str = RESULT, by: list[str] | None = None) -> DataFrame:
    """Rows with and without a comment, each split by value class: ten counts per key."""
    keys = list(by or [])
    c = _classified(lab, result)
    aggs = [
        F.count_if((F.col("_group") == F.lit(g)) & (F.col("_class") == F.lit(k))).alias(f"{g}_{k}")
        for g in P.RESULT_GROUPS
        for k in P.CLASSES
    ]
    wide = c.groupBy(*keys).agg(*aggs)
    specs = [(F.lit(g), k, f"{g}_{k}") for g in P.RESULT_GROUPS for k in P.CLASSES]
    return _rows(wide, keys, specs)


def result_summary_by_lab(lab: DataFrame, lab_code: str = LAB_CODE, result: str = RESULT) -> DataFrame:
    """The ten result counts per resulting lab; a null lab code is its own lab."""
    return result_summary(lab.withColumnRenamed(lab_code, "lab_code"), result, by=["lab_code"])


def result_summary_by_month(lab: DataFrame, ordered_at: str = "Ordered_Datetime", result: str = RESULT) -> DataFrame:
    """The ten result counts per calendar month of order time (null time is its own
    month), to follow how result wording changes over time."""
    month = F.trunc(F.to_date(F.col(ordered_at)), "month")
    return result_summary(lab.withColumn("month", month), result, by=["month"])


def class_summary(lab: DataFrame, result: str = RESULT) -> DataFrame:
    """Rows per value class over the whole table, grouped as `all`."""
    c = _classified(lab, result)
    wide = c.agg(*[F.count_if(F.col("_class") == F.lit(k)).alias(k) for k in P.CLASSES])
    return _rows(wide, [], [(F.lit("all"), k, k) for k in P.CLASSES])


def class_summary_by_test(lab: DataFrame, result: str = RESULT, test_name: str = TEST_NAME) -> DataFrame:
    """Rows per value class for each test name, labelled by the name without spaces."""
    c = _classified(lab.where(F.col(test_name).isNotNull()), result).withColumnRenamed(test_name, "Test_Name")
    wide = c.groupBy("Test_Name").agg(*[F.count_if(F.col("_class") == F.lit(k)).alias(k) for k in P.CLASSES])
    g = X.group_label("Test_Name")
    return _rows(wide, ["Test_Name"], [(g, k, k) for k in P.CLASSES])


def _keyword_counts(lab: DataFrame, result: str, keys: list[str], metrics: list[str]) -> DataFrame:
    flags = X.keyword_flags(F.col(result))
    present, detect, negated, pos, neg = (flags[k] for k in ("present", "detect", "negated", "pos", "neg"))
    both = present & detect
    conditions = {
        "present": present,
        "present_no": present & negated,
        "detect": detect,
        "detect_no": detect & negated,
        "both": both,
        "both_no": both & negated,
        "present_pos": present & pos,
        "present_neg": present & neg,
        "detect_pos": detect & pos,
        "detect_neg": detect & neg,
    }
    aggs = [
        (F.count(F.lit(1)) if m == "total" else F.count_if(conditions[m])).alias(m) for m in metrics
    ]
    return lab.where(F.col(result).isNotNull()).groupBy(*keys).agg(*aggs)


def negation_summary(lab: DataFrame, result: str = RESULT) -> DataFrame:
    """Rows mentioning present / detect / both, and how many of each are negated."""
    wide = _keyword_counts(lab, result, [], NEGATION_METRICS)
    return _rows(wide, [], [(F.lit("all"), m, m) for m in NEGATION_METRICS])


def polarity_summary(lab: DataFrame, result: str = RESULT) -> DataFrame:
    """Rows mentioning present / detect, how many read positive or negative, and the total."""
    wide = _keyword_counts(lab, result, [], POLARITY_METRICS)
    return _rows(wide, [], [(F.lit("all"), m, m) for m in POLARITY_METRICS])


def _for_test(lab: DataFrame, name: str, result: str, test_name: str, metrics: list[str]) -> DataFrame:
    rows = lab.where(F.col(test_name) == F.lit(name))
    wide = _keyword_counts(rows, result, [], metrics)
    g = F.lit(name.replace(" ", ""))
    return _rows(wide, [], [(g, m, m) for m in metrics])


def negation_summary_for_test(lab: DataFrame, name: str, result: str = RESULT, test_name: str = TEST_NAME) -> DataFrame:
    """The negation summary of one test; an unknown name gives zeros."""
    return _for_test(lab, name, result, test_name, NEGATION_METRICS)


def polarity_summary_for_test(lab: DataFrame, name: str, result: str = RESULT, test_name: str = TEST_NAME) -> DataFrame:
    """The polarity summary of one test; an unknown name gives zeros."""
    return _for_test(lab, name, result, test_name, POLARITY_METRICS)


def _by_test(lab: DataFrame, result: str, test_name: str, metrics: list[str]) -> DataFrame:
    rows = lab.where(F.col(test_name).isNotNull()).withColumnRenamed(test_name, "Test_Name")
    wide = _keyword_counts(rows, result, ["Test_Name"], metrics)
    g = X.group_label("Test_Name")
    return _rows(wide, ["Test_Name"], [(g, m, m) for m in metrics])


def negation_summary_by_test(lab: DataFrame, result: str = RESULT, test_name: str = TEST_NAME) -> DataFrame:
    """The negation summary of every test name, in one pass."""
    return _by_test(lab, result, test_name, NEGATION_METRICS)


def polarity_summary_by_test(lab: DataFrame, result: str = RESULT, test_name: str = TEST_NAME) -> DataFrame:
    """The polarity summary of every test name, in one pass."""
    return _by_test(lab, result, test_name, POLARITY_METRICS)


def test_type_counts(lab: DataFrame, test_name: str = TEST_NAME) -> DataFrame:
    """Rows per test name, most frequent first; a null name is its own row."""
    return (
        lab.groupBy(F.col(test_name).alias("Test_Name"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("Test_Name"))
    )
