"""Statistics over the numbers that results state, per test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsift.functions import text as X
from labsift.operators.quantiles import exact_quantiles
from labsift.schema import RESULT, TEST_NAME

QUARTILES = {"q1": (1, 4), "median": (1, 2), "q3": (3, 4)}


def result_numbers(lab: DataFrame) -> DataFrame:
    """The rows whose value is a finite number, with it as `number`."""
    return lab.withColumn("number", X.number(X.result_value(RESULT))).where("number is not null")


def numeric_result_stats(lab: DataFrame) -> DataFrame:
    """Per test name: count, least, quartiles, largest and mean of its numbers.

    Repeated rows count; null is a name of its own. A test without a number has no row.
    """
    numbers = result_numbers(lab).select(F.col(TEST_NAME).alias("test"), "number")
    spread = numbers.groupBy("test").agg(
        F.min("number").alias("min_value"), F.max("number").alias("max_value"), F.avg("number").alias("mean_value")
    )
    quartiles = exact_quantiles(numbers, "test", "number", QUARTILES).withColumnRenamed("test", TEST_NAME)
    return quartiles.join(spread, F.col(TEST_NAME).eqNullSafe(F.col("test"))).select(
        TEST_NAME, "n", "min_value", "q1", "median", "q3", "max_value", "mean_value"
    )
