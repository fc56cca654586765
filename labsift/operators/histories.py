"""What happens to a patient over time: repeated tests, care episodes, changes and sequences.

Everything here compares a patient's orders with that patient's earlier ones, exactly by
record number and time; rows without either take no part.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labsift.functions.times import micros_between
from labsift.operators.mining import check_support
from labsift.operators.quantiles import exact_quantiles
from labsift.operators.values import QUARTILES, result_numbers
from labsift.schema import ORDERED_AT, PATIENT, TEST_CODE
from labsift.session import ensure_checkpoint_dir

HOUR = 3_600_000_000.0


def _previous(column: str):
    """A column of the same patient's and test's latest earlier row."""
    return F.lag(column).over(Window.partitionBy(PATIENT, TEST_CODE).orderBy(ORDERED_AT))


def retest_intervals(lab: DataFrame) -> DataFrame:
    """Per test code: testings, patients, retests, and quartiles of the hours between them.

    A testing is a test of one patient at one order time, however many rows or orders it has.
    The quartiles are null for a test that no patient had twice.
    """
    keyed = lab.where(F.col(PATIENT).isNotNull() & F.col(ORDERED_AT).isNotNull())
    testings = keyed.select(PATIENT, TEST_CODE, ORDERED_AT).distinct()
    gaps = testings.select(TEST_CODE, micros_between(_previous(ORDERED_AT), ORDERED_AT).alias("gap"))
    # A patient's first testing is the one without a gap.
    counts = gaps.groupBy(TEST_CODE).agg(
        F.count(F.lit(1)).alias("n_testings"), F.count_if(F.col("gap").isNull()).alias("n_patients"), F.count("gap").alias("n_retests")
    )
    found = exact_quantiles(gaps, TEST_CODE, "gap", QUARTILES).withColumnRenamed(TEST_CODE, "code")
    hours = [(F.col(q) / F.lit(HOUR)).alias(f"gap_{q}") for q in QUARTILES]
    return counts.join(found, F.col(TEST_CODE).eqNullSafe(F.col("code")), "left").select(
        TEST_CODE, "n_testings", "n_patients", "n_retests", *hours
    )


def care_episodes(baskets_df: DataFrame, pause_days: int = 7) -> DataFrame:
    """Each patient's baskets joined until `pause_days` or more pass without a new order.

    An episode may last any time; its items are the distinct ones of all its baskets.
    """
    # A basket counts once, at its first item. Sessions are merged before and after the shuffle.
    items = baskets_df.select(PATIENT, ORDERED_AT, F.posexplode("items").alias("place", "item"))
    # A session goes on at exactly its gap, so the gap is the longest one below the pause.
    gap = f"{int(pause_days * 24 * HOUR) - 1} microseconds"
    return (
        items.groupBy(PATIENT, F.session_window(ORDERED_AT, gap).alias("session"))
        .agg(
            F.min(ORDERED_AT).alias("episode_start"),
            F.max(ORDERED_AT).alias("episode_end"),
            F.count_if(F.col("place") == 0).alias("n_baskets"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
        .select(PATIENT, "episode_start", "episode_end", "n_baskets", "items")
    )


def unusual_changes(lab: DataFrame, share: tuple[int, int] = (99, 100)) -> DataFrame:
    """Readings that differ more from the patient's previous one than `share` of the test's do.

    A reading is the largest number of a patient's test at one order time. Only changes above
    the limit are listed, not those equal to it.
    """
    complete = lab.where(F.col(PATIENT).isNotNull() & F.col(ORDERED_AT).isNotNull() & F.col(TEST_CODE).isNotNull())
    readings = result_numbers(complete).groupBy(PATIENT, TEST_CODE, ORDERED_AT).agg(F.max("number").alias("value"))
    changes = (
        readings.withColumn("previous_datetime", _previous(ORDERED_AT))
        .withColumn("previous_value", _previous("value"))
        .where("previous_value is not null")
        .withColumn("change", F.col("value") - F.col("previous_value"))
        .withColumn("size", F.abs("change"))
    )
    limits = exact_quantiles(changes, TEST_CODE, "size", {"change_limit": share}).drop("n")
    return changes.join(limits, TEST_CODE).where("size > change_limit").select(
        PATIENT, TEST_CODE, ORDERED_AT, "value", "previous_datetime", "previous_value", "change", "change_limit"
    )


def _later_items(candidates: list[tuple[int, ...]], names: list[str]):
    """A function for `mapInArrow` that counts the patients in whose history candidates occur.

    Histories hold ascending `times` and, beside them, `codes`: places in `names`. Candidates
    are sorted and of one length, so each goes on from the beginning it shares with the last.
    """

    def counted(batches):
        totals = np.zeros(len(candidates), np.int64)
        for batch in batches:
            lengths = batch.column("codes").value_lengths().to_numpy()
            codes = batch.column("codes").flatten().to_numpy()
            times = batch.column("times").flatten().to_numpy(zero_copy_only=False)
            patient = np.repeat(np.arange(len(lengths)), lengths)
            # Baskets are numbered through the whole batch; the last number belongs to nobody.
            begins = np.r_[True, (patient[1:] != patient[:-1]) | (times[1:] != times[:-1])][: len(codes)]
            basket = np.cumsum(begins) - 1
            owner = np.r_[patient[begins], -1]
            by_code = np.argsort(codes, kind="stable")
            cuts = np.searchsorted(codes[by_code], np.arange(1, len(names)))
            places = [np.r_[held, len(owner) - 1] for held in np.split(basket[by_code], cuts)]

            # For each item of the current candidate: who has got that far, and in which basket.
            everyone = np.arange(len(lengths))
            reached, last = [(everyone, np.searchsorted(owner[:-1], everyone) - 1)], ()
            for k, candidate in enumerate(candidates):
                shared = next((i for i, (a, b) in enumerate(zip(candidate, last, strict=False)) if a != b), 0)
                del reached[shared + 1 :]
                for code in candidate[shared:]:
                    who, where = reached[-1]
                    following = places[code][np.searchsorted(places[code], where, side="right")]
                    own = owner[following] == who
                    reached.append((who[own], following[own]))
                totals[k] += len(reached[-1][0])
                last = candidate
        found = np.flatnonzero(totals)
        sequences = pa.array([[names[code] for code in candidates[k]] for k in found], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([sequences, pa.array(totals[found])], names=["sequence", "n"])

    return counted


def frequent_sequences(baskets_df: DataFrame, min_support: float = 0.05) -> DataFrame:
    """(sequence, n_patients, support): items that many patients get one after the other.

    A sequence occurs in a patient's history when ever later baskets hold its items in turn.
    It is frequent at `ceil(min_support * patients)` patients, in double precision.

    Each patient's history of frequent items is stored once, as one row. Sequences grow by one
    item per step, without a greatest length: a step reads the histories and counts the
    candidates, which are those whose beginning and end are frequent. Every task gets all
    candidates of a step; their number depends on the support, not on the number of patients.
    Only counts are shuffled, so the disk needed doesn't grow with the sequences of a patient.
    """
    spark = baskets_df.sparkSession
    ensure_checkpoint_dir(spark)
    min_support = check_support(min_support)
    # Beside its items, each basket gives a null, which counts the patients.
    marked = F.array_append("items", F.lit(None).cast("string"))
    held = baskets_df.where(F.size("items") > 0).select(PATIENT, F.explode(marked).alias("item")).distinct()
    counts = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    patients = (counts.where("item is null").first() or (None, 0))[1]
    enough = F.ceil(F.lit(min_support) * F.lit(float(patients)))

    def frequent(found: DataFrame) -> DataFrame:
        return found.groupBy("sequence").agg(F.sum("n").alias("n_patients")).where(F.col("n_patients") >= enough).checkpoint()

    levels = [frequent(counts.where("item is not null").select(F.array("item").alias("sequence"), "n"))]
    names = sorted(r["sequence"][0] for r in levels[0].collect())
    code_of = {name: code for code, name in enumerate(names)}
    # An item of a frequent sequence is frequent itself.
    codes = spark.createDataFrame([*code_of.items()], "item string, code int")
    items = baskets_df.select(PATIENT, ORDERED_AT, F.explode("items").alias("item")).join(F.broadcast(codes), "item")
    history = items.groupBy(PATIENT).agg(F.array_sort(F.collect_list(F.struct(F.col(ORDERED_AT).alias("time"), "code"))).alias("history"))
    histories = history.select(F.col("history.time").alias("times"), F.col("history.code").alias("codes")).checkpoint()
    last = [(code,) for code in code_of.values()]
    while last:
        endings = defaultdict(list)
        for sequence in last:
            endings[sequence[:-1]].append(sequence[-1])
        candidates = sorted((*sequence, code) for sequence in last for code in endings[sequence[1:]])
        levels.append(frequent(histories.mapInArrow(_later_items(candidates, names), "sequence array<string>, n long")))
        last = [tuple(code_of[name] for name in r["sequence"]) for r in levels[-1].collect()]
    whole = reduce(DataFrame.union, levels)
    return whole.select("sequence", "n_patients", (F.col("n_patients") / F.lit(float(patients or 1))).alias("support"))
