"""Exact quantiles per group, also where one group holds much of the table.

Equal values are counted first. The counts are dealt in order of group and value to ranges of
equal size, so a large group spreads over many tasks. From the sizes of the ranges follows in
which of them a position lies; only those ranges are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labsift.session import ensure_checkpoint_dir


def exact_quantiles(rows: DataFrame, group: str, value: str, quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """(group, n, one column per quantile) for each group with a non-null value.

    A quantile (a, b) is the value at position ceil(a * n / b) in ascending order, n being the
    group's number of values; nothing is interpolated. Null is a group of its own.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    counts = rows.select(F.col(group).alias("g"), F.col(value).alias("v")).where("v is not null")
    counts = counts.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    # Stored, since the ranges are drawn anew whenever they are computed.
    ranged = counts.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()).checkpoint()

    in_group = Window.partitionBy("g")
    earlier = in_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    position = lambda a, b: F.expr(f"(total * {a}L + {b - 1}L) div {b}L")
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), position(*q).alias("at")) for name, q in quantiles.items()])
    parts = (
        ranged.groupBy("g", "part")
        .agg(F.sum("n").alias("size"))
        .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .withColumn("total", F.sum("size").over(in_group))
        .withColumn("wanted", F.filter(wanted, lambda w: (w["at"] > F.col("before")) & (w["at"] <= F.col("before") + F.col("size"))))
        .where(F.size("wanted") > 0)
        .select(F.col("g").alias("own"), F.col("part").alias("own_part"), "before", "total", "wanted")
    )
    up_to = Window.partitionBy("g", "part").orderBy("v")
    found = (
        ranged.join(parts, F.col("g").eqNullSafe(F.col("own")) & (F.col("part") == F.col("own_part")))
        .withColumn("reached", F.col("before") + F.sum("n").over(up_to))
        .select("g", "v", "total", "reached", "n", F.explode("wanted").alias("w"))
        .where((F.col("w.at") <= F.col("reached")) & (F.col("w.at") > F.col("reached") - F.col("n")))
    )
    each = [F.max(F.when(F.col("w.name") == name, F.col("v"))).alias(name) for name in quantiles]
    return found.groupBy(F.col("g").alias(group)).agg(F.first("total").alias("n"), *each)
