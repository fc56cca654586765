"""Text reports of itemsets, rules and counts, written as distributed text files.

Lines are built with column expressions and written by the executors (one file per
partition); nothing is gathered on the driver. Line order is not defined. Numbers use
Spark's double-to-text cast, which reads back exactly; items are not escaped, so an item
containing `::` is ambiguous in the text form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bracketed(items: Column | str) -> Column:
    """`[a::b::c]`."""
    c = F.col(items) if isinstance(items, str) else items
    return F.concat(F.lit("["), F.array_join(c, "::"), F.lit("]"))


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """`[items]` TAB support."""
    return itemsets.select(
        F.concat_ws("\t", bracketed("items"), F.col("support").cast("string")).alias("line")
    )


def rule_lines(rules: DataFrame) -> DataFrame:
    """`[antecedent]` TAB `==>` TAB `[consequent]` TAB support, confidence, lift, conviction."""
    return rules.select(
        F.concat_ws(
            "\t",
            bracketed("antecedent"),
            F.lit("==>"),
            bracketed("consequent"),
            *[F.col(m).cast("string") for m in ("support", "confidence", "lift", "conviction")],
        ).alias("line")
    )


def count_lines(counts: DataFrame, key: str, count: str, report: str) -> DataFrame:
    """`key` TAB `count`, tagged with the report name."""
    return counts.select(
        F.lit(report).alias("report"),
        F.concat_ws("\t", F.col(key).cast("string"), F.col(count).cast("string")).alias("line"),
    )


def write_lines(lines: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a `line` column as text files, replacing what the folder held."""
    writer = lines.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def read_lines(spark: SparkSession, path: str, partition_by: str | None = None) -> DataFrame:
    """Read a text report back as a `line` column, and the column it is partitioned by."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if partition_by and partition_by not in lines.columns:
        # A report without lines has no folder that would name the column.
        lines = lines.withColumn(partition_by, F.lit(None).cast("string"))
    return lines
