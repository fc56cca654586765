"""Frequent itemsets: thresholds, methods and groups."""

import pytest
from pyspark.sql import functions as F

from labsift.operators import baskets as B
from labsift.operators import mining as M


def itemsets(df, key=()):
    return {(tuple(r[k] for k in key), tuple(r.items)): r.freq for r in df.collect()}


@pytest.mark.parametrize("method", ["fpgrowth", "levelwise"])
def test_fixture_itemsets(lab_df, basket_rows, method):
    got = itemsets(M.frequent_itemsets(B.baskets(lab_df(basket_rows)), 0.2, method=method))
    cbc = "CBC & Differential"
    assert got == {
        ((), ("Sodium",)): 5, ((), ("Potassium",)): 5, ((), (cbc,)): 3, ((), ("Glucose",)): 3,
        ((), ("Potassium", "Sodium")): 4, ((), (cbc, "Potassium")): 2, ((), (cbc, "Sodium")): 2,
        ((), (cbc, "Potassium", "Sodium")): 2,
    }


@pytest.mark.parametrize("method", ["fpgrowth", "levelwise"])
def test_threshold_is_ceiling_in_doubles(spark, method):
    # 100 baskets; "x" is in 7, "y" in 8. With support 0.07 the threshold is 8.
    rows = [(["x"] if i < 7 else ["y"] if i < 15 else ["z"],) for i in range(100)]
    b = spark.createDataFrame(rows, "items array<string>")
    got = itemsets(M.frequent_itemsets(b, 0.07, method=method))
    assert ((), ("x",)) not in got and got[((), ("y",))] == 8


@pytest.mark.parametrize("method", ["fpgrowth", "levelwise"])
def test_empty_input_gives_no_itemsets(spark, method):
    b = spark.createDataFrame([], "items array<string>")
    assert M.frequent_itemsets(b, 0.05, method=method).count() == 0


def test_methods_agree_on_real_baskets(spark, data_dir):
    from labsift.plans.tables import lab

    b = B.baskets(lab(spark, f"{data_dir}/odd")).cache()
    results = [itemsets(M.frequent_itemsets(b, 0.03, method=m)) for m in ("fpgrowth", "levelwise")]
    assert results[0] == results[1]
    assert len(results[0]) > 20


def test_grouped_equals_each_group_alone(spark, data_dir):
    from labsift.plans.tables import lab

    rows = lab(spark, f"{data_dir}/sf0.001").withColumn("site", F.col("Resulting_Lab_Code")).where("site is not null")
    b = B.baskets(rows, key=["site", "Patient_MRN", "Ordered_Datetime"]).cache()
    for method in ("auto", "levelwise"):
        grouped = itemsets(M.frequent_itemsets(b, 0.05, group_cols=["site"], method=method), ("site",))
        sites = {k[0][0] for k in grouped}
        for site in sites:
            alone = itemsets(M.frequent_itemsets(b.where(F.col("site") == site).drop("site"), 0.05, method="fpgrowth"))
            assert {k[1]: v for k, v in grouped.items() if k[0][0] == site} == {k[1]: v for k, v in alone.items()}


def test_subsets_are_frequent(spark, data_dir):
    from labsift.plans.tables import lab

    got = itemsets(M.frequent_itemsets(B.baskets(lab(spark, f"{data_dir}/sf0.001")), 0.05))
    sets = {k[1]: v for k, v in got.items()}
    for items, freq in sets.items():
        for i in range(len(items)):
            sub = items[:i] + items[i + 1 :]
            if sub:
                assert sets[sub] >= freq


def test_bad_support_is_rejected(spark):
    b = spark.createDataFrame([(["a"],)], "items array<string>")
    for s in (0, -0.1, 1.5):
        with pytest.raises(ValueError):
            M.frequent_itemsets(b, s)


def test_sample_keeps_supports_close(spark, data_dir):
    from labsift.plans.tables import lab

    items = B.basket_items(lab(spark, f"{data_dir}/sf0.01"))
    b = B.baskets_from_items(items).cache()
    drawn = B.baskets_from_items(M.sample_basket_rows(items, 0.5, seed=3))
    # Every sampled basket is whole.
    assert drawn.exceptAll(b).isEmpty()
    assert 0.45 < drawn.count() / b.count() < 0.55
    full = {tuple(r.items): r.support for r in M.frequent_itemsets(b, 0.1).collect()}
    sample = {tuple(r.items): r.support for r in M.frequent_itemsets(drawn, 0.1).collect()}
    for items, support in full.items():
        if support > 0.12:
            assert items in sample
    for items, support in sample.items():
        if items in full:
            assert abs(full[items] - support) < 0.02
