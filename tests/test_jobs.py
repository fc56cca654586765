"""The whole jobs: argument checks, written outputs, and a hot key."""

import os

import pytest

from labsift.operators import baskets as B
from labsift.operators import mining as M
from labsift.operators import summaries as S
from labsift.plans.mining_job import run_order_mining_job
from labsift.plans.summary_job import run_result_summary_job
from labsift.plans.tables import lab
from labsift.sources.lab_table import parquet_source
from tests.rows import T1, T2, lab_row


def test_result_summary_job_writes_counts_and_residuals(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    got = run_result_summary_job(spark, parquet_source(folder), "lab_results", str(tmp_path))
    expected = {r.label: r.n for r in S.result_summary(lab(spark, folder)).collect()}
    assert {r.label: r.n for r in got.collect()} == expected
    residual = tmp_path / "lab_results" / "unclassified"
    groups = {p.name for p in residual.iterdir() if p.is_dir()}
    assert groups <= {"result_group=resultOnly", "result_group=resultWithComment"} and groups
    back = spark.read.parquet(str(residual))
    counts = {r.result_group: r["count"] for r in back.groupBy("result_group").count().collect()}
    for g, n in counts.items():
        assert n == expected[f"{g}_other"]


def test_mining_job_checks_arguments_before_work(spark, tmp_path):
    missing = parquet_source(str(tmp_path / "nowhere"))
    for bad in (-0.1, 1.5):
        with pytest.raises(ValueError):
            run_order_mining_job(spark, missing, "lab_results", str(tmp_path), min_confidence=bad)


def test_mining_job_writes_both_reports(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    rules = run_order_mining_job(spark, parquet_source(folder), "lab_results", str(tmp_path))
    base = tmp_path / "lab_results"
    rule_lines = spark.read.text(str(base / "rules_measures")).count()
    item_lines = spark.read.text(str(base / "freq_itemsets")).count()
    assert rule_lines == rules.count() > 0
    b = B.baskets(lab(spark, folder))
    assert item_lines == M.frequent_itemsets(b, 0.05).count()
    assert os.path.exists(base / "freq_itemsets" / "_SUCCESS")


def test_hot_key_gives_whole_results(lab_df):
    # One patient-time key holds a third of the rows, with many repeats.
    hot = [lab_row("1", f"T{i % 7}", "", patient="HOT", order=str(i)) for i in range(300)]
    cold = [lab_row("1", f"T{i % 3}", "", patient=f"P{i}", at=T2 if i % 2 else T1) for i in range(600)]
    df = lab_df(hot + cold)
    baskets = {(r.Patient_MRN, r.Ordered_Datetime): r.items for r in B.baskets(df).collect()}
    assert baskets[("HOT", T1)] == [f"T{i}" for i in range(7)]
    lists = {r.Patient_MRN: r for r in B.order_lists(df).collect()}
    assert lists["HOT"].n_rows == 300 and len(lists["HOT"].orders) == 300
    sizes = {r.size: r.n for r in B.order_size_histogram(df).collect()}
    assert sizes[300] == 1 and sizes[1] == 600
