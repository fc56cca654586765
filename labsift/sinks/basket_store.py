"""A stored basket table that batches of new lab rows extend.

Merging is a set union of items by patient and order time. So late rows extend their basket,
and a stream that replays a batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsift.schema import BASKET_KEY, ORDERED_AT, PATIENT
from labsift.sinks.merge_log import MergeLog

_BASKETS = f"{PATIENT} string, {ORDERED_AT} timestamp_ntz, items array<string>"


def _united(baskets: DataFrame) -> DataFrame:
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_list("items"))))
    return baskets.groupBy(*BASKET_KEY).agg(items.alias("items"))


def basket_store(spark: SparkSession, path: str) -> MergeLog:
    return MergeLog(spark, path, _BASKETS, _united)


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """The stored baskets: (Patient_MRN, Ordered_Datetime, items); none before a merge."""
    return basket_store(spark, path).read()


def merge_baskets(spark: SparkSession, path: str, batch_baskets: DataFrame) -> None:
    """Merge baskets of a batch (key..., items) into the store at `path`."""
    basket_store(spark, path).merge(batch_baskets.select(*BASKET_KEY, "items"))
