"""Jobs on histories and result messages against plain Python versions, on clean and dirty tables."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest

from labsift.functions import text as X
from labsift.operators import mining as M
from labsift.operators.histories import frequent_sequences
from labsift.operators.quantiles import exact_quantiles
from labsift.plans.tables import lab, table
from labsift.testing import normalized

WEEK = dt.timedelta(days=7)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    """Lab rows with value, class and number."""
    value = X.result_value("Result")
    return lab(spark, folder).select("*", value.alias("value"), X.value_class(value).alias("kind"), X.number(value).alias("number")).collect()


@pytest.fixture(scope="module")
def messages(spark, folder):
    value = X.result_value("Result")
    read = table(spark, folder, "result_messages")
    return read.select("*", X.has_positive(value).alias("pos"), X.has_negative(value).alias("neg")).collect()


def baskets_of(rows):
    found = defaultdict(set)
    for r in rows:
        item = r["Test_Name"] if r["Battery_Name"] in (None, "", "Electrolytes") else r["Battery_Name"]
        if None not in (r["Patient_MRN"], r["Ordered_Datetime"], item):
            found[r["Patient_MRN"], r["Ordered_Datetime"]].add(item)
    return found


def histories_of(rows):
    found = defaultdict(list)
    for (patient, at), items in sorted(baskets_of(rows).items()):
        found[patient].append((at, items))
    return found


def at_share(values, a, b):
    """The value at position ceil(a * n / b), none of none."""
    return sorted(values)[-(-a * len(values) // b) - 1] if values else None


def same(df, expected):
    assert normalized(df.collect()) == normalized(expected)


def test_numbers_of_all_forms(spark):
    forms = {
        " 4.20 ": 4.2, "5d": 5.0, "1e3": 1000.0, "0x1p3": 8.0, "\x01-7f\x1f": -7.0, "٤٢": 42.0, "-𝟎𝟓": -5.0, "-0": 0.0, "123456789012345678": 123456789012345678.0,
        "NaN": None, "Infinity": None, "1e999": None, "1,000": None, "": None, "inf": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in forms], "value string")
    assert {r[0]: r[1] for r in df.select("value", X.number("value")).collect()} == forms


def test_exact_quantiles_of_a_group_with_most_rows(spark):
    values = [(g, v * 7919 % 1000 / 8) for g, n in ((None, 3000), ("b", 1), ("c", 10)) for v in range(n)] + [("d", None)]
    found = exact_quantiles(spark.createDataFrame(values, "g string, v double"), "g", "v", {"low": (1, 3), "high": (99, 100)})
    by_group = defaultdict(list)
    for g, v in values[:-1]:
        by_group[g].append(v)
    same(found, [(g, len(v), at_share(v, 1, 3), at_share(v, 99, 100)) for g, v in by_group.items()])


def sequences_of(histories, need):
    """Frequent sequences by extending each one with every later item."""
    found, level = {}, {(): [(h, 0) for h in histories]}
    while level:
        longer = defaultdict(list)
        for sequence, ends in level.items():
            for history, start in ends:
                seen = set()
                for i in range(start, len(history)):
                    for item in history[i] - seen:
                        longer[(*sequence, item)].append((history, i + 1))
                    seen |= history[i]
        level = {s: ends for s, ends in longer.items() if len(ends) >= need}
        found |= {s: len(ends) for s, ends in level.items()}
    return found


def test_long_sequences_are_complete(spark):
    # Two patients get the same item thirteen times, a third one only once.
    rows = [(p, dt.datetime(2024, 1, 1 + i), ["a"]) for p in ("1", "2") for i in range(13)] + [("3", dt.datetime(2024, 1, 1), ["a"])]
    df = spark.createDataFrame(rows, "Patient_MRN string, Ordered_Datetime timestamp_ntz, items array<string>")
    found = {len(r["sequence"]): r["n_patients"] for r in frequent_sequences(df, 0.5).collect()}
    assert found == {1: 3} | dict.fromkeys(range(2, 14), 2)


def test_sequences_of_a_patient_are_not_stored(spark):
    # All 300 patients get the same eight items in turn, and so each of 255 sequences.
    days = [(dt.datetime(2024, 1, 1 + i), [item]) for i, item in enumerate("abcdefgh")]
    df = spark.createDataFrame([(str(p), *day) for p in range(300) for day in days], "Patient_MRN string, Ordered_Datetime timestamp_ntz, items array<string>")
    kept = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = {*kept.rglob("part-*")}
    found = {tuple(r["sequence"]): r["n_patients"] for r in frequent_sequences(df).collect()}
    assert found == {s: 300 for k in range(1, 9) for s in combinations("abcdefgh", k)}
    assert sum(f.stat().st_size for f in {*kept.rglob("part-*")} - before) < 100_000


def test_sequences_need_later_baskets(spark):
    # Baskets of one time count as one, whatever their order in the table.
    days = [(2, ["a"]), (1, ["b", "a"]), (1, ["c"]), (3, ["c"])]
    rows = [(p, dt.datetime(2024, 1, d), items) for p in ("1", "2") for d, items in days] + [("3", dt.datetime(2024, 1, 4), ["d"])]
    df = spark.createDataFrame(rows, "Patient_MRN string, Ordered_Datetime timestamp_ntz, items array<string>")
    found = {"".join(r["sequence"]): r["n_patients"] for r in frequent_sequences(df, 0.5).collect()}
    assert found == dict.fromkeys(["a", "b", "c", "aa", "ac", "ba", "bc", "ca", "cc", "aac", "bac", "cac"], 2)


def itemsets_of(baskets, min_support=0.05):
    need = math.ceil(min_support * len(baskets))
    counts = Counter(i for b in baskets for i in b)
    usual = {i for i, n in counts.items() if n >= need}
    found = Counter(c for b in baskets for own in [sorted(b & usual)] for k in range(1, len(own) + 1) for c in combinations(own, k))
    return {s: n for s, n in found.items() if n >= need}


def test_itemsets_that_never_occur_count_zero(spark):
    patterns = spark.createDataFrame([(["a", "b"], 3), (["b"], 2)], "items array<string>, weight long")
    sets = spark.createDataFrame([(["b"],), (["a", "b"],), (["b", "z"],), (["b"],)], "items array<string>")
    same(M.count_itemsets(patterns, sets), [(["b"], 5), (["a", "b"], 3), (["b", "z"], 0)])


def finals_of(messages):
    """First final message of each result, or None."""
    found = defaultdict(list)
    for m in messages:
        found[m["Order_Number"], m["Test_Code_Ordered"]] += [m] if m["result_status"] == "F" else []
    return {k: min(v, key=lambda m: (m["received_at"], m["message_id"]), default=None) for k, v in found.items()}


def current_of(messages):
    found = {}
    for m in messages:
        key = m["Order_Number"], m["Test_Code_Ordered"]
        rank = -m["result_version"], m["received_at"], m["message_id"]
        if key not in found or rank < found[key][0]:
            found[key] = rank, m
    return [tuple(m)[:14] for _, m in found.values() if m["result_status"] != "X"]
