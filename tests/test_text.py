"""Splitting, flagging and classifying result text."""

import pytest
from tests.rows import physical_plan

# Result, value, comment, class, flags of the whole text.
CASES = [
    ("12.5", "12.5", None, "numeric", set()),
    (" -3e2 ", " -3e2 ", None, "numeric", set()),
    ("5d", "5d", None, "numeric", set()),
    ("NaN", "NaN", None, "numeric", set()),
    ("0x1p3", "0x1p3", None, "numeric", set()),
    ("inf", "inf", None, "other", set()),
    ("1,000", "1,000", None, "other", set()),
    ("POSITIVE", "POSITIVE", None, "posneg", {"pos"}),
    ("Possible contaminant", "Possible contaminant", None, "posneg", {"pos"}),
    ("Rh-neg", "Rh-neg", None, "posneg", {"neg"}),
    ("nonnegative", "nonnegative", None, "other", {"negated"}),
    ("neg <0.1", "neg <0.1", None, "posneg", {"neg"}),
    ("<5 mmol/L", "<5 mmol/L", None, "range", set()),
    ("5 mg/dL", "5 mg/dL", None, "unit", set()),
    ("5  mg/dL", "5  mg/dL", None, "other", set()),
    ("12 %", "12 %", None, "other", set()),
    ("", "", None, "other", set()),
    ("Not detected", "Not detected", None, "other", {"detect", "negated"}),
    ("Undetectable", "Undetectable", None, "other", {"detect", "negated"}),
    ("Antibody present, pos", "Antibody present, pos", None, "posneg", {"present", "pos"}),
    ("None present, not detected", "None present, not detected", None, "other", {"present", "detect", "negated"}),
    ("Representative sample", "Representative sample", None, "other", {"present"}),
    ("Detected: pos and neg", "Detected: pos and neg", None, "posneg", {"detect", "pos", "neg"}),
    ("7.1\\.br\\Repeat", "7.1", "Repeat", "numeric", set()),
    ("Negative\\.br\\Not detected\\.br\\Final", "Negative", "Not detected\\.br\\Final", "posneg", {"detect", "negated", "neg"}),
    ("8\\.br\\", "8", None, "numeric", set()),
    ("\\.br\\See note", "", "See note", "other", set()),
    ("9\\xbr\\a\\ybr\\b", "9", "a\\.br\\b", "numeric", set()),
    ("4\\.br\\\\.br\\late", "4", "\\.br\\late", "numeric", set()),
    ("\\.br\\\\.br\\", "", None, "other", set()),
    ("7\\.BR\\note", "7\\.BR\\note", None, "other", set()),
    ("\\.br\\.br\\x", "", ".br\\x", "other", set()),
    # Letters of any script are word characters: no word starts at "pos" here.
    ("épos", "épos", None, "other", set()),
    # Digits of any script count as digits.
    ("١٢", "١٢", None, "numeric", set()),
    ("Négatif", "Négatif", None, "other", set()),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(c[0], "T") for c in CASES] + [(None, "T")]
    return spark.createDataFrame(rows, "Result string, Test_Name string")


def test_text_plan_has_no_python_and_one_scan(spark, data_dir):
    from labsift.operators.summaries import result_summary
    from labsift.plans.tables import lab

    plan = physical_plan(result_summary(lab(spark, f"{data_dir}/sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("FileScan") == 1
