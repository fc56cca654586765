"""Class, negation and polarity summaries and test counts."""

from labsift.operators import summaries as S
from tests.rows import lab_row


def as_dict(df, key="label"):
    return {r[key]: r.n for r in df.collect()}


def test_empty_table_reports_every_metric_with_zero(lab_df):
    empty = lab_df([])
    assert as_dict(S.result_summary(empty)) == {
        f"{g}_{c}": 0 for g in ("resultOnly", "resultWithComment") for c in ("numeric", "posneg", "range", "unit", "other")
    }
    assert set(as_dict(S.class_summary(empty)).values()) == {0}
    assert len(as_dict(S.class_summary(empty))) == 5
    assert as_dict(S.negation_summary(empty)) == {f"all_{m}": 0 for m in S.NEGATION_METRICS}
    assert as_dict(S.polarity_summary(empty)) == {f"all_{m}": 0 for m in S.POLARITY_METRICS}


def test_unknown_test_gives_zeros(lab_df):
    df = lab_df([lab_row("Detected", "Flu A")])
    got = as_dict(S.negation_summary_for_test(df, "No Such Test"))
    assert got == {f"NoSuchTest_{m}": 0 for m in S.NEGATION_METRICS}
    got = as_dict(S.polarity_summary_for_test(df, "No Such Test"))
    assert got == {f"NoSuchTest_{m}": 0 for m in S.POLARITY_METRICS}


def test_result_summary_counts_groups_and_classes(lab_df):
    rows = [
        lab_row("4.2"), lab_row("4.2"), lab_row("neg"), lab_row("<5"), lab_row("5 mg/dL"), lab_row("x"),
        lab_row("4.2\\.br\\c"), lab_row("POS\\.br\\c"), lab_row("4.2\\.br\\"), lab_row(None),
    ]
    got = as_dict(S.result_summary(lab_df(rows)))
    assert got["resultOnly_numeric"] == 3
    assert got["resultOnly_posneg"] == 1
    assert got["resultOnly_range"] == 1
    assert got["resultOnly_unit"] == 1
    assert got["resultOnly_other"] == 1
    assert got["resultWithComment_numeric"] == 1
    assert got["resultWithComment_posneg"] == 1
    assert sum(got.values()) == 9


def test_keyword_summaries_overlap(lab_df):
    rows = [
        lab_row("None present, not detected", "A"),
        lab_row("Detected, pos and neg", "A"),
        lab_row("Present", "B b"),
        lab_row(None, "A"),
    ]
    df = lab_df(rows)
    neg = as_dict(S.negation_summary(df))
    assert neg == {"all_present": 2, "all_present_no": 1, "all_detect": 2, "all_detect_no": 1, "all_both": 1, "all_both_no": 1}
    pol = as_dict(S.polarity_summary(df))
    assert pol["all_total"] == 3 and pol["all_detect_pos"] == 1 and pol["all_detect_neg"] == 1
    by_test = {(r.Test_Name, r.metric): (r.result_group, r.label, r.n) for r in S.negation_summary_by_test(df).collect()}
    assert by_test[("B b", "present")] == ("Bb", "Bb_present", 1)
    assert by_test[("A", "both_no")] == ("A", "A_both_no", 1)


def test_by_test_equals_for_test_for_each_name(spark, data_dir):
    from labsift.plans.tables import lab

    df = lab(spark, f"{data_dir}/sf0.001")
    names = [r.Test_Name for r in df.select("Test_Name").distinct().where("Test_Name is not null").limit(6).collect()]
    by_test = S.polarity_summary_by_test(df)
    for name in names:
        one = {(r.metric, r.label, r.n) for r in S.polarity_summary_for_test(df, name).collect()}
        many = {(r.metric, r.label, r.n) for r in by_test.where(by_test.Test_Name == name).collect()}
        assert one == many, name


def test_summary_laws(spark, data_dir):
    from pyspark.sql import functions as F

    from labsift.plans.tables import lab

    df = lab(spark, f"{data_dir}/odd")
    non_null = df.where(F.col("Result").isNotNull()).count()
    assert sum(as_dict(S.result_summary(df)).values()) == non_null
    assert sum(as_dict(S.class_summary(df)).values()) == non_null
    neg = {r.metric: r.n for r in S.negation_summary(df).collect()}
    assert neg["both"] <= min(neg["present"], neg["detect"])
    for m in ("present", "detect", "both"):
        assert neg[f"{m}_no"] <= neg[m]


def test_test_type_counts_order_and_nulls(lab_df):
    rows = [lab_row("1", "B"), lab_row("1", "A"), lab_row("1", "A"), lab_row("1", None), lab_row("1", "B "), lab_row(None, "B")]
    got = [(r.Test_Name, r.n) for r in S.test_type_counts(lab_df(rows)).collect()]
    assert got == [("A", 2), ("B", 2), (None, 1), ("B ", 1)] or got == [("A", 2), ("B", 2), ("B ", 1), (None, 1)]
