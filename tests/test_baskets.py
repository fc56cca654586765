"""Baskets, order lists, histograms and item statistics."""

import itertools
from collections import Counter

from labsift.operators import baskets as B
from tests.rows import T1, T2, lab_row, physical_plan


def basket_map(df):
    return {(r.Patient_MRN, r.Ordered_Datetime): r.items for r in df.collect()}


def test_baskets(lab_df, basket_rows):
    got = basket_map(B.baskets(lab_df(basket_rows)))
    cbc = "CBC & Differential"
    assert got == {
        ("P1", T1): sorted([cbc, "Potassium", "Sodium"]),
        ("P1", T2): ["Potassium", "Sodium"],
        ("P2", T1): ["Glucose", "Potassium", "Sodium"],
        ("P3", T1): sorted([cbc, "Potassium", "Sodium"]),
        ("P4", T1): ["Sodium"],
        ("P5", T1): sorted([cbc, "Glucose"]),
        ("P6", T1): ["Urine C&S"],
        ("P7", T1): ["Glucose"],
        ("P8", T1): ["Potassium"],
        ("P9", T1): ["Cardiac Panel"],
    }


def test_histograms_and_counts(lab_df, basket_rows):
    df = lab_df(basket_rows)
    b = B.baskets(df)
    assert {r.size: r.n for r in B.order_size_histogram(df).collect()} == {1: 4, 2: 3, 3: 2, 4: 1}
    assert {r.size: r.n for r in B.basket_size_histogram(b).collect()} == {1: 5, 2: 2, 3: 3}
    assert B.basket_count(b).first().n_baskets == 10
    counts = {r.item: r.n for r in B.item_counts(b).collect()}
    assert counts["Sodium"] == 5 and counts["Potassium"] == 5 and counts["Glucose"] == 3


def test_allow_list_changes_only_unlisted_batteries(lab_df, basket_rows):
    got = basket_map(B.baskets_allow_list(lab_df(basket_rows)))
    assert got[("P9", T1)] == ["Troponin I"]
    assert got[("P1", T2)] == ["Potassium", "Sodium"]
    assert got[("P6", T1)] == ["Urine C&S"]


def test_listed_exclusions_match_exactly(spark, lab_df):
    rows = [lab_row("1", "Sodium", "Electrolytes"), lab_row("1", "ALT", "Liver Panel", patient="P2"), lab_row("1", "x", "Lipids", patient="P3")]
    lists = spark.createDataFrame(
        [("exclude", "Electrolytes"), ("exclude", "Electrolytes"), ("exclude", "liver panel"), ("allow", "Lipids")],
        "list_name string, battery_name string",
    )
    got = basket_map(B.baskets_listed_exclusions(lab_df(rows), lists))
    assert got[("P1", T1)] == ["Sodium"]
    assert got[("P2", T1)] == ["Liver Panel"]
    assert got[("P3", T1)] == ["Lipids"]


def test_nulls_and_rejects(lab_df):
    rows = [
        lab_row("1", "A", None, patient=None),
        lab_row("1", "A", None, at=None),
        lab_row("1", None, ""),
        lab_row("1", None, "Panel", patient="P2"),
        lab_row("1", "A", "", patient="P3 "),
        lab_row("1", "A", "", patient="P3"),
    ]
    df = lab_df(rows)
    got = basket_map(B.baskets(df))
    assert got == {("P2", T1): ["Panel"], ("P3 ", T1): ["A"], ("P3", T1): ["A"]}
    reasons = Counter(r.reason for r in B.basket_rejects(df).collect())
    assert reasons == {"no_patient": 1, "no_time": 1, "no_item": 1}
    assert sum(reasons.values()) + sum(1 for _ in B.basket_items(df).collect()) == len(rows)


def test_order_lists(lab_df):
    rows = [
        lab_row("1", "B", "Z", at=T2),
        lab_row("1", "A", None, at=T2),
        lab_row("1", None, None, at=T2),
        lab_row("1", "A", "Z", at=T2),
        lab_row("1", "A", "Z", at=T2),
    ]
    r = B.order_lists(lab_df(rows)).first()
    assert [(o.battery, o.test) for o in r.orders] == [(None, None), (None, "A"), ("Z", "A"), ("Z", "A"), ("Z", "B")]
    assert r.n_rows == 5
    assert r.basket_key == "P1::2024-03-05 09:15:30.12"
    r1 = B.order_lists(lab_df([lab_row("1", "A")])).first()
    assert r1.basket_key == "P1::2024-03-05 07:40:00.0"


def test_item_pairs_match_brute_force(spark, data_dir):
    from labsift.plans.tables import lab

    b = B.baskets(lab(spark, f"{data_dir}/sf0.001"))
    expected = Counter(p for r in b.collect() for p in itertools.combinations(r.items, 2))
    got = {(r.item_a, r.item_b): r.n for r in B.item_pair_counts(b).collect()}
    assert got == dict(expected)


def test_top_items_ties_by_name(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "item string, n bigint")
    got = [(r.rank, r.item, r.n) for r in B.top_items(counts, 3).collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]
    assert len(B.top_items(counts, 20).collect()) == 4


def test_hot_key_is_pre_aggregated(spark, data_dir):
    from labsift.plans.tables import lab

    rows = lab(spark, f"{data_dir}/sf0.001")
    # Repeated pairs are counted in the map tasks, before the first shuffle.
    assert "partial_count" in physical_plan(B.order_lists(rows)).split("Exchange")[-1]
    assert "partial_collect_set" in physical_plan(B.baskets(rows)).split("Exchange")[-1]


def test_number_of_shuffles(spark, data_dir):
    from labsift.plans.tables import lab

    rows = lab(spark, f"{data_dir}/sf0.001")
    assert physical_plan(B.baskets(rows)).count("Exchange hashpartitioning") == 1
    assert physical_plan(B.count_items(B.basket_items(rows))).count("Exchange hashpartitioning") == 2


def test_basket_key_text_ignores_the_session_zone(spark, lab_df):
    import datetime

    rows = lab_df([lab_row("1", "A", at=datetime.datetime(2024, 3, 10, 2, 30))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert B.order_lists(rows).first()["basket_key"].endswith("::2024-03-10 02:30:00.0")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_order_merges(lab_df):
    rows = [
        lab_row("1", "A", "", order="10"),
        lab_row("1", "B", "", order="11"),
        lab_row("1", "B", "", order="11"),
        lab_row("1", None, "", order="12", patient="P2"),
        lab_row("1", "C", "", order="13", patient="P3"),
    ]
    got = {(r.Patient_MRN, r.n_orders, r.n_rows) for r in B.basket_order_merges(lab_df(rows)).collect()}
    # P2 has no item, so it has no basket.
    assert got == {("P1", 2, 3), ("P3", 1, 1)}
