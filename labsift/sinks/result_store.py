"""A stored table of current results that batches of messages update by key.

Of each result the latest version is kept, so results may arrive out of order, twice or in
several batches. Cancelled results stay stored, where they outrank older versions that are
still to come, and are left out when reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsift.operators.messages import CANCELLED, MESSAGE_ID, MESSAGE_SCHEMA, RECEIVED_AT, RESULT_KEY, STATUS, VERSION
from labsift.sinks.merge_log import MergeLog


def latest_messages(messages: DataFrame) -> DataFrame:
    """The message with the highest version of each result.

    Of several the one that arrived first counts, then the one with the smallest id.
    """
    order = F.struct(-F.col(VERSION), RECEIVED_AT, MESSAGE_ID)
    rows = messages.groupBy(*RESULT_KEY).agg(F.min_by(F.struct(*messages.columns), order).alias("_latest"))
    return rows.select("_latest.*")


def result_store(spark: SparkSession, path: str) -> MergeLog:
    return MergeLog(spark, path, MESSAGE_SCHEMA, latest_messages)


def merge_results(spark: SparkSession, path: str, messages: DataFrame) -> None:
    """Update the results stored at `path` with a batch of messages."""
    result_store(spark, path).merge(messages)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The current message of every result that isn't cancelled; none before a merge."""
    return result_store(spark, path).read().where(~F.col(STATUS).eqNullSafe(F.lit(CANCELLED)))
