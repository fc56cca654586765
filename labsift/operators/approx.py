"""Sketch-based estimates for very large tables.

Each estimate is one aggregate whose per-task state is a fixed-size sketch (HyperLogLog,
frequent-items, quantile summary). Sketches merge across tasks, so memory does not grow
with the rows and hot keys cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsift.operators.baskets import basket_items
from labsift.schema import BASKET_KEY, PATIENT, TEST_NAME


def approx_basket_count(lab: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of baskets: distinct patient-time keys of rows with an item,
    counted by HyperLogLog straight from the rows, without building baskets."""
    rows = basket_items(lab)
    return rows.agg(F.approx_count_distinct(F.struct(*BASKET_KEY), rsd).cast("double").alias("n_est"))


def approx_patients_per_test(lab: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct patients per test name (both present, compared exactly)."""
    rows = lab.where(F.col(TEST_NAME).isNotNull() & F.col(PATIENT).isNotNull())
    return rows.groupBy(F.col(TEST_NAME).alias("Test_Name")).agg(
        F.approx_count_distinct(PATIENT, rsd).cast("double").alias("patients_est")
    )


def approx_basket_size_quantiles(
    baskets_df: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of basket size; rank error at most 1 / accuracy."""
    qs = [float(q) for q in quantiles]
    est = baskets_df.agg(
        F.percentile_approx(F.size("items").cast("bigint"), qs, accuracy).alias("_sizes")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_sizes").alias("size"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("size").cast("bigint"))


def approx_top_items(baskets_df: DataFrame, k: int = 20, max_tracked: int = 10_000) -> DataFrame:
    """The k items in the most baskets, estimated with a frequent-items sketch in one
    pass over the baskets' items."""
    if k < 1:
        raise ValueError("k must be at least 1")
    items = baskets_df.select(F.explode("items").alias("item"))
    top = items.agg(
        F.call_function("approx_top_k", F.col("item"), F.lit(int(k)), F.lit(int(max_tracked))).alias("_top")
    )
    return top.select(F.inline("_top")).select(F.col("item"), F.col("count").cast("double").alias("n_est"))
