"""Results that arrive in several messages: the final ones, their delay and what follows them.

A result is one test of one order. Its messages may be preliminary, final, corrected or
cancelled, and some are sent again or arrive late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labsift.functions import text as X
from labsift.functions.times import micros_between
from labsift.operators.quantiles import exact_quantiles
from labsift.schema import LAB_SCHEMA, ORDER_NUMBER, ORDERED_AT, PATIENT, RESULT, TEST_CODE

RESULT_KEY = [ORDER_NUMBER, TEST_CODE]
MESSAGE_ID, RECEIVED_AT, VERSION, STATUS = "message_id", "received_at", "result_version", "result_status"
FINAL, CANCELLED = "F", "X"

MESSAGE_SCHEMA = f"{MESSAGE_ID} long, {RECEIVED_AT} timestamp_ntz, {VERSION} long, {STATUS} string, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in LAB_SCHEMA
)

MINUTE = 60_000_000.0


def first_final(messages: DataFrame, *columns: str) -> DataFrame:
    """One row per result: its key and `final` with these columns of its first final message.

    `final` is null for a result without one. Of messages that arrived together the one with
    the smallest id is first.
    """
    is_final = F.col(STATUS) == FINAL
    first = F.min_by(F.when(is_final, F.struct(*columns)), F.when(is_final, F.struct(RECEIVED_AT, MESSAGE_ID)))
    return messages.groupBy(*RESULT_KEY).agg(first.alias("final"))


def result_turnaround(messages: DataFrame) -> DataFrame:
    """Per test code: results, those never final, and the minutes from order to final result."""
    results = first_final(messages, RECEIVED_AT, ORDERED_AT).select(
        TEST_CODE, "final", micros_between("final.Ordered_Datetime", "final.received_at").alias("delay")
    )
    counts = results.groupBy(TEST_CODE).agg(
        F.count(F.lit(1)).alias("n_results"), F.count_if(F.col("final").isNull()).alias("n_not_final"), F.count("delay").alias("n_timed")
    )
    quantiles = exact_quantiles(results, TEST_CODE, "delay", {"median": (1, 2), "p90": (9, 10)}).withColumnRenamed(TEST_CODE, "code")
    minutes = [(F.col(q) / F.lit(MINUTE)).alias(f"{q}_minutes") for q in ("median", "p90")]
    return counts.join(quantiles, F.col(TEST_CODE).eqNullSafe(F.col("code")), "left").select(
        TEST_CODE, "n_results", "n_not_final", "n_timed", *minutes
    )


def _polarity(result: Column) -> Column:
    """`pos` or `neg` if the value reads as exactly one of them, else null."""
    value = X.result_value(result)
    positive, negative = X.has_positive(value), X.has_negative(value)
    return F.when(positive & ~negative, "pos").when(negative & ~positive, "neg")


def follow_up_orders(messages: DataFrame, baskets_df: DataFrame, days: int = 30) -> DataFrame:
    """Per test code and item: how many positive and negative results the item follows.

    An item follows a result if the same patient's next basket with it, after the result's
    first final message arrived, is at most `days` later. For each result and each item that
    the patient ever gets, only that next basket is looked up, not every later one.
    """
    results = (
        first_final(messages, RECEIVED_AT, PATIENT, RESULT)
        .select(TEST_CODE, "final.*")
        .where(F.col(PATIENT).isNotNull())
        .select(PATIENT, TEST_CODE, F.col(RECEIVED_AT).alias("at"), _polarity(F.col(RESULT)).alias("polarity"))
        .where("polarity is not null")
    )
    totals = results.groupBy(TEST_CODE).agg(*[F.count_if(F.col("polarity") == p).alias(f"n_{p}") for p in ("pos", "neg")])

    orders = baskets_df.select(PATIENT, F.col(ORDERED_AT).alias("at"), F.explode("items").alias("item"))
    asked = results.join(orders.select(PATIENT, "item").distinct(), PATIENT).withColumn("ordered", F.lit(None).cast("timestamp_ntz"))
    both = asked.unionByName(orders.withColumn("ordered", F.col("at")), allowMissingColumns=True)
    # Latest first; orders at the very time of a result come after it, so they don't follow it.
    latest = Window.partitionBy(PATIENT, "item").orderBy(F.desc("at"), F.col("ordered").asc_nulls_first())
    following = F.last("ordered", ignorenulls=True).over(latest.rowsBetween(Window.unboundedPreceding, 0))
    followed = both.withColumn("next", following).where("polarity is not null")
    followed = followed.where(F.col("next") <= F.col("at") + F.expr(f"interval {int(days)} days"))
    counts = followed.groupBy(TEST_CODE, "item").agg(
        *[F.count_if(F.col("polarity") == p).alias(f"{p}_followed") for p in ("pos", "neg")]
    )
    share = lambda p: F.try_divide(f"{p}_followed", f"n_{p}").alias(f"{p}_share")
    return counts.join(totals, TEST_CODE).select(
        TEST_CODE, "item", "n_pos", "pos_followed", share("pos"), "n_neg", "neg_followed", share("neg")
    )
