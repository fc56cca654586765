"""Rules, their measures, supplied itemsets, gaps and recommendations."""

import math

import pytest
from pyspark.sql import functions as F

from labsift.operators import baskets as B
from labsift.operators import mining as M
from labsift.operators import rules as RU


@pytest.fixture(scope="module")
def fixture_sets(lab_df, basket_rows):
    return M.frequent_itemsets(B.baskets(lab_df(basket_rows)), 0.2)


def rule_map(df):
    return {(tuple(r.antecedent), tuple(r.consequent)): r for r in df.collect()}


def test_fixture_rules_and_measures(fixture_sets):
    cbc = "CBC & Differential"
    rules = rule_map(RU.association_rules(fixture_sets, 0.8, RU.MEASURES_ALL, n_baskets=10))
    expected = {
        (("Sodium",), ("Potassium",)): (0.4, 0.8, 1.6, 0.16, 3.0, 2.5),
        (("Potassium",), ("Sodium",)): (0.4, 0.8, 1.6, 0.16, 3.0, 2.5),
        ((cbc, "Potassium"), ("Sodium",)): (0.2, 1.0, 2.0, 0.2, -1.0, None),
        ((cbc, "Sodium"), ("Potassium",)): (0.2, 1.0, 2.0, 0.2, -1.0, None),
    }
    assert set(rules) == set(expected)
    for key, values in expected.items():
        r = rules[key]
        got = (r.support, r.confidence, r.lift, r.raw_lift, r.conviction, r.conviction_standard)
        for g, e in zip(got, values):
            assert (g is None and e is None) or math.isclose(g, e, rel_tol=1e-9), (key, got)
        assert not set(key[0]) & set(key[1])


def test_candidates_cover_every_item(fixture_sets):
    cands = {(tuple(r.antecedent), tuple(r.consequent)) for r in RU.rule_candidates(fixture_sets).collect()}
    assert len(cands) == 3 * 2 + 3  # three pairs and one triple
    assert all(len(a) >= 1 and len(c) == 1 for a, c in cands)


def test_confidence_threshold_inclusive_and_checked(fixture_sets):
    assert len(rule_map(RU.association_rules(fixture_sets, 0.8, ("confidence",)))) == 4
    assert len(rule_map(RU.association_rules(fixture_sets, 0.81, ("confidence",)))) == 2
    for bad in (-0.1, 1.1, float("nan")):
        with pytest.raises(ValueError):
            RU.association_rules(fixture_sets, bad, ("confidence",))
    for bad in (0, -5):
        with pytest.raises(ValueError):
            RU.rules_with_measures(fixture_sets, n_baskets=bad)


def test_supplied_itemsets_in_any_order_and_any_item_type(spark):
    sets = spark.createDataFrame(
        [(1, [2, 1], 4), (1, [1, 2], 4), (1, [1], 5), (1, [2], 5), (1, [3, 1, 2], 2), (1, [3], 2)],
        "run_id bigint, items array<int>, freq bigint",
    )
    totals = spark.createDataFrame([(1, 10)], "run_id bigint, n_baskets bigint")
    norm = RU.normalize_itemsets(sets, ["run_id"])
    rules = {
        (tuple(r.antecedent), tuple(r.consequent)): r.confidence
        for r in RU.rules_with_measures(norm, group_cols=["run_id"], totals=totals).collect()
    }
    # {1, 3} and {2, 3} are missing, so rules needing them as antecedent are dropped.
    # {1, 2} => {3} has confidence 0.5, below the threshold.
    assert rules == {((1,), (2,)): 0.8, ((2,), (1,)): 0.8}
    gaps = {(tuple(r.items), tuple(r.missing)) for r in RU.itemset_gaps(sets, ["run_id"]).collect()}
    assert gaps == {((1, 2, 3), (1, 3)), ((1, 2, 3), (2, 3))}


def test_run_with_no_baskets_is_rejected(spark):
    sets = spark.createDataFrame([(1, ["a", "b"], 4), (1, ["a"], 4), (1, ["b"], 4)], "run_id bigint, items array<string>, freq bigint")
    totals = spark.createDataFrame([(1, 0)], "run_id bigint, n_baskets bigint")
    with pytest.raises(ValueError):
        RU.check_group_totals(totals)


def test_cross_check_with_spark_ml_rules(spark, data_dir):
    from pyspark.ml.fpm import FPGrowth

    from labsift.plans.tables import lab

    b = B.baskets(lab(spark, f"{data_dir}/sf0.01")).cache()
    n = b.count()
    ours = rule_map(RU.rules_with_measures(M.frequent_itemsets(b, 0.05), n_baskets=n, min_confidence=0.8))
    model = FPGrowth(itemsCol="items", minSupport=0.05, minConfidence=0.8).fit(b)
    ml = {
        (tuple(sorted(r.antecedent)), tuple(r.consequent)): r
        for r in model.associationRules.collect()
    }
    assert set(ours) == set(ml)
    for key, r in ml.items():
        assert math.isclose(ours[key].confidence, r.confidence, rel_tol=1e-9)
        assert math.isclose(ours[key].lift, r.lift, rel_tol=1e-9)
        assert math.isclose(ours[key].support, r.support, rel_tol=1e-9)


def test_recommendations_match_brute_force(spark, data_dir):
    from labsift.plans.tables import lab

    b = B.baskets(lab(spark, f"{data_dir}/sf0.001")).cache()
    n = b.count()
    rules = RU.rules_with_measures(M.frequent_itemsets(b, 0.05), n_baskets=n).cache()
    rule_list = [(set(r.antecedent), r.consequent[0]) for r in rules.collect()]
    got = {(r.Patient_MRN, r.Ordered_Datetime): r.recommended for r in RU.recommendations(b, rules, ["Patient_MRN", "Ordered_Datetime"]).collect()}
    assert len(got) == n
    for r in b.collect():
        items = set(r.items)
        expected = sorted({c for a, c in rule_list if a <= items and c not in items})
        assert got[(r.Patient_MRN, r.Ordered_Datetime)] == expected


def test_top_rules_by_lift_order(spark):
    rules = spark.createDataFrame(
        [(["a"], ["b"], 2.0, 0.9), (["b"], ["a"], 2.0, 0.9), (["c"], ["a"], 3.0, 0.8), (["a"], ["c"], 2.0, 0.95)],
        "antecedent array<string>, consequent array<string>, lift double, confidence double",
    )
    got = [(r.rank, tuple(r.antecedent), tuple(r.consequent)) for r in RU.top_rules_by_lift(rules, 3).collect()]
    assert got == [(1, ("c",), ("a",)), (2, ("a",), ("c",)), (3, ("a",), ("b",))]


def test_empty_itemsets_give_no_rules(spark):
    empty = spark.createDataFrame([], "items array<string>, freq bigint")
    assert RU.rules_with_measures(empty, n_baskets=5).count() == 0
    assert RU.rules_with_measures(empty, n_baskets=5).where(F.col("lift") > 0).count() == 0


def test_one_group_totals_give_the_same_rules(spark, fixture_sets):
    totals = spark.createDataFrame([(10,)], "n_baskets bigint")
    a = rule_map(RU.rules_with_measures(fixture_sets, totals=totals))
    b = rule_map(RU.rules_with_measures(fixture_sets, n_baskets=10))
    assert {k: (r.support, r.lift) for k, r in a.items()} == {k: (r.support, r.lift) for k, r in b.items()}
    with pytest.raises(ValueError):
        RU.rules_with_measures(fixture_sets, totals=spark.createDataFrame([(0,)], "n_baskets bigint"))
