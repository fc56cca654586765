"""Text reports, the lab table reader and the landing job."""

import json
import math
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from labsift.operators import baskets as B
from labsift.operators import mining as M
from labsift.operators import rules as RU
from labsift.plans.landing import land_lab_results
from labsift.plans.tables import lab
from labsift.schema import SchemaError
from labsift.sinks import reports as REP
from labsift.sources.lab_table import LabSource, jdbc_options, jdbc_source, read_lab_table, results_for_test
from tests.rows import physical_plan


def test_itemset_and_rule_reports_round_trip(spark, data_dir, tmp_path):
    b = B.baskets(lab(spark, f"{data_dir}/sf0.001")).cache()
    n = b.count()
    sets = M.frequent_itemsets(b, 0.05)
    rules = RU.rules_with_measures(sets, n_baskets=n)
    REP.write_lines(REP.itemset_lines(sets), str(tmp_path / "sets"))
    REP.write_lines(REP.rule_lines(rules), str(tmp_path / "rules"))
    back = {}
    for r in REP.read_lines(spark, str(tmp_path / "sets")).collect():
        items, support = r.line.split("\t")
        back[tuple(items[1:-1].split("::"))] = float(support)
    for r in sets.collect():
        assert math.isclose(back[tuple(r.items)], r.freq / n, rel_tol=1e-12)
    expected = {(tuple(r.antecedent), tuple(r.consequent)): r for r in rules.collect()}
    lines = REP.read_lines(spark, str(tmp_path / "rules")).collect()
    assert len(lines) == len(expected)
    for r in lines:
        a, arrow, c, *measures = r.line.split("\t")
        assert arrow == "==>"
        rule = expected[(tuple(a[1:-1].split("::")), tuple(c[1:-1].split("::")))]
        for got, name in zip(measures, ("support", "confidence", "lift", "conviction")):
            assert math.isclose(float(got), rule[name], rel_tol=1e-9)


def test_count_report_partitions(spark, tmp_path):
    counts = spark.createDataFrame([(1, 4), (2, 3)], "size bigint, n bigint")
    lines = REP.count_lines(counts, "size", "n", "order_sizes")
    REP.write_lines(lines, str(tmp_path / "c"), partition_by="report")
    assert (tmp_path / "c" / "report=order_sizes").is_dir()
    assert sorted(r.line for r in REP.read_lines(spark, str(tmp_path / "c")).collect()) == ["1\t4", "2\t3"]


def test_reader_checks_declared_columns(spark, tmp_path):
    spark.createDataFrame([("x", "y")], "Result string, Test_Name string").write.parquet(str(tmp_path / "lab_results.parquet"))
    with pytest.raises(SchemaError):
        read_lab_table(spark, LabSource(location=str(tmp_path)))


def test_reader_casts_timestamps(spark, tmp_path, lab_df):
    from tests.rows import lab_row

    df = lab_df([lab_row("1", "A")]).withColumn("Ordered_Datetime", F.col("Ordered_Datetime").cast("timestamp"))
    df.write.parquet(str(tmp_path / "t.parquet"))
    back = read_lab_table(spark, LabSource(location=str(tmp_path)), "t")
    assert dict(back.dtypes)["Ordered_Datetime"] == "timestamp_ntz"


def test_jdbc_options_split_the_read():
    opts = jdbc_options("jdbc:x://h/db", "lab.results_10k", "u", "p", partition_column="Ordered_Datetime",
                        lower_bound="2023-01-01", upper_bound="2025-01-01", num_partitions=16)
    assert opts["numPartitions"] == "16" and opts["partitionColumn"] == "Ordered_Datetime"
    assert opts["dbtable"] == "lab.results_10k"
    assert opts["preferTimestampNTZ"] == "true"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db", "t", partition_column="a", num_partitions=4)
    source = jdbc_source("jdbc:x://h/db", "lab.results_", user="u", password="p",
                         partition_column="Order_Number", lower_bound=0, upper_bound=10**12, num_partitions=8)
    assert source.table_ref("10k") == "lab.results_10k"
    assert source.options["numPartitions"] == "8" and "dbtable" not in source.options


def test_test_filter_reaches_the_scan(spark, data_dir):
    df = results_for_test(lab(spark, f"{data_dir}/sf0.001"), "Glucose")
    plan = physical_plan(df)
    assert "PushedFilters: [IsNotNull(Test_Name), EqualTo(Test_Name,Glucose)]" in plan
    assert df.where(F.col("Test_Name") != "Glucose").count() == 0


def test_summary_reads_only_needed_columns(spark, data_dir):
    from labsift.operators.summaries import result_summary

    plan = physical_plan(result_summary(lab(spark, f"{data_dir}/sf0.001")))
    assert "ReadSchema: struct<Result:string>" in plan


def test_landing_is_partitioned_and_rerun_replaces(spark, data_dir, tmp_path):
    rows = lab(spark, f"{data_dir}/sf0.001")
    n = rows.count()
    path = str(tmp_path / "landed")
    land_lab_results(rows, path)
    landed = land_lab_results(rows, path)
    assert landed.count() == n
    months = {r.order_month for r in landed.select("order_month").distinct().collect()}
    assert all(m is None or m.day == 1 for m in months)
    assert any(p.name.startswith("order_month=") for p in (tmp_path / "landed").iterdir())


LANDING = """
import sys
from pyspark.sql import functions as F
from labsift.plans.landing import OPEN_FILES_CONF, land_lab_results
from labsift.schema import LAB_SCHEMA, ORDERED_AT
from labsift.session import build_session

log, out = sys.argv[1:]
spark = build_session("local[1]", **{"spark.eventLog.enabled": "true", "spark.eventLog.dir": log, "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false", "spark.checkpoint.dir": out})
time = F.expr("timestamp_ntz'2024-01-05 00:00:00' + make_ym_interval(0, cast(id % 12 as int))")
rows = spark.range(1200).select(*[(time if c == ORDERED_AT else F.col("id").cast("string")).alias(c) for c in LAB_SCHEMA.names])
before = spark.conf.get(OPEN_FILES_CONF)
landed = land_lab_results(rows, out + "/landed")
assert spark.conf.get(OPEN_FILES_CONF) == before
spark.stop()
"""


def test_landing_holds_no_rows_to_sort_them(tmp_path):
    # The months of the rows alternate. A session of its own logs the memory of its tasks.
    log = tmp_path / "log"
    log.mkdir()
    root = str(Path(__file__).resolve().parents[1])
    subprocess.run([sys.executable, "-c", LANDING, str(log), str(tmp_path)], check=True, cwd=root, timeout=120)
    assert len([*(tmp_path / "landed").glob("order_month=*/*.parquet")]) == 12
    events = [json.loads(line) for f in log.iterdir() if not f.name.startswith(".") for line in f.read_text().splitlines()]
    tasks = [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) == 1200
    assert {t["Peak Execution Memory"] for t in tasks} == {0}


def test_landed_table_is_managed(spark, data_dir):
    from labsift.plans import catalog

    for _ in range(2):
        landed = catalog.lab_results_landing(spark, f"{data_dir}/sf0.001")
    assert landed.count() == catalog.lab_results_scan(spark, f"{data_dir}/sf0.001").count()
    tables = [t for t in spark.catalog.listTables() if t.name.startswith("lab_results_sf0_001")]
    assert [t.tableType for t in tables] == ["MANAGED"]
