"""Every job of the library as a function of (spark, folder).

`folder` holds the tables as Parquet: `lab_results` (one row per resulted test),
`battery_lists` (curated allow / exclude lists), `mining_runs` and `mined_itemsets`
(exports of earlier mining runs). Jobs that write (reports, quarantine, landed tables,
stream state) write under the session's shared output root (`labsift.output.dir`, else
beside `spark.checkpoint.dir`) and return what they wrote, read back.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsift.operators import approx as A
from labsift.operators import baskets as B
from labsift.operators import mining as M
from labsift.operators import results as R
from labsift.operators import rules as RU
from labsift.operators import summaries as S
from labsift.plans.landing import land_lab_results
from labsift.plans.mining_job import mine_rules, run_order_mining_job
from labsift.plans.summary_job import run_result_summary_job, write_unclassified
from labsift.plans.tables import LAB_TABLE, dataset_label, lab, table
from labsift.schema import BASKET_KEY, LAB_CODE, LAB_COLUMNS
from labsift.session import run_folder
from labsift.sinks import reports as REP
from labsift.sources.lab_table import parquet_source, results_for_test as _results_for_test
from labsift.streaming import lab_stream as ST

MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.8
TOP_K = 20
SAMPLE_FRACTION = 0.2

# ---------------------------------------------------------------- result text


def split_result(spark: SparkSession, folder: str) -> DataFrame:
    """Value line, comment and result group of every row."""
    return R.split_result(lab(spark, folder))


def result_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's text tests on every row's value."""
    return R.result_flags(lab(spark, folder))


def classify_results(spark: SparkSession, folder: str) -> DataFrame:
    """Value class of every row: numeric, posneg, range, unit or other."""
    return R.classify_results(lab(spark, folder))


def keyword_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword, negation and polarity flags of every whole result."""
    return R.keyword_flags(lab(spark, folder))


def unclassified_results(spark: SparkSession, folder: str) -> DataFrame:
    """Residual rows, written one folder per result group and returned as written."""
    path = run_folder(spark, "unclassified_results")
    write_unclassified(lab(spark, folder), path)
    written = "Result string, Test_Name string, value string, comment string, result_group string"
    return spark.read.schema(written).parquet(path)


def unclassified_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each unclassified value text occurs."""
    return R.unclassified_value_counts(lab(spark, folder))


def result_units_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """Unit strings per test name, with their row counts."""
    return R.result_units_by_test(lab(spark, folder))


def duplicate_result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return R.duplicate_result_rows(lab(spark, folder))


def results_for_test(spark: SparkSession, folder: str, test_name: str = "Glucose") -> DataFrame:
    """Rows of one test, filtered in the scan."""
    return _results_for_test(lab(spark, folder), test_name)


# ---------------------------------------------------------------- summaries


def class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value class over the whole table, zeros included."""
    return S.class_summary(lab(spark, folder))


def class_summary_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value class for every test name."""
    return S.class_summary_by_test(lab(spark, folder))


def result_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The ten counts: with and without comment, by value class."""
    return S.result_summary(lab(spark, folder))


def result_summary_by_lab(spark: SparkSession, folder: str) -> DataFrame:
    """The ten counts for every resulting lab."""
    return S.result_summary_by_lab(lab(spark, folder))


def result_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten counts for every order month."""
    return S.result_summary_by_month(lab(spark, folder))


def negation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Results mentioning present / detect, and how many are negated."""
    return S.negation_summary(lab(spark, folder))


def polarity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Results mentioning present / detect, how many read positive or negative, and the total."""
    return S.polarity_summary(lab(spark, folder))


def negation_summary_for_test(spark: SparkSession, folder: str, test_name: str = "MRSA Screen") -> DataFrame:
    """The negation summary of one test."""
    return S.negation_summary_for_test(lab(spark, folder), test_name)


def polarity_summary_for_test(spark: SparkSession, folder: str, test_name: str = "Urine Culture") -> DataFrame:
    """The polarity summary of one test."""
    return S.polarity_summary_for_test(lab(spark, folder), test_name)


def negation_summary_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """The negation summary of every test name."""
    return S.negation_summary_by_test(lab(spark, folder))


def polarity_summary_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """The polarity summary of every test name."""
    return S.polarity_summary_by_test(lab(spark, folder))


def test_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per test name, most frequent first."""
    return S.test_type_counts(lab(spark, folder))


# ---------------------------------------------------------------- baskets


def order_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every (battery, test) pair per patient and order time, duplicates kept."""
    return B.order_lists(lab(spark, folder))


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One basket of distinct items per patient and order time."""
    return B.baskets(lab(spark, folder))


def baskets_allow_list(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets where only allow-listed batteries stay one item."""
    return B.baskets_allow_list(lab(spark, folder))


def baskets_listed_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets with the exclude list from the battery list table."""
    return B.baskets_listed_exclusions(lab(spark, folder), table(spark, folder, "battery_lists"))


def basket_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of baskets, the denominator of support."""
    return B.basket_count(B.baskets(lab(spark, folder)))


def order_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Patient-time keys by their number of raw rows."""
    return B.order_size_histogram(lab(spark, folder))


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets by their number of distinct items."""
    return B.basket_size_histogram(B.baskets(lab(spark, folder)))


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets containing each item."""
    return B.count_items(B.basket_items(lab(spark, folder)))


def top_items(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k items in the most baskets."""
    return B.top_items(B.count_items(B.basket_items(lab(spark, folder))), k)


def item_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets containing each pair of items ordered together."""
    return B.item_pair_counts(B.baskets(lab(spark, folder)))


def basket_order_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Per basket, the distinct order numbers and raw rows it merges."""
    return B.basket_order_merges(lab(spark, folder))


def basket_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that cannot join a basket, with the reason, written to a quarantine folder."""
    path = run_folder(spark, "basket_rejects")
    B.basket_rejects(lab(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*LAB_COLUMNS, "reason")


# ---------------------------------------------------------------- sketches


def approx_basket_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of baskets, from a HyperLogLog sketch."""
    return A.approx_basket_count(lab(spark, folder))


def approx_patients_per_test(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per test name."""
    return A.approx_patients_per_test(lab(spark, folder))


def approx_basket_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9 and 0.99 of basket size."""
    return A.approx_basket_size_quantiles(B.baskets(lab(spark, folder)))


def approx_top_items(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Estimated top items, from a frequent-items sketch."""
    return A.approx_top_items(B.baskets(lab(spark, folder)), k)


# ---------------------------------------------------------------- itemsets and rules


def _grouped_baskets(rows: DataFrame, group: str) -> DataFrame:
    return B.baskets(rows, key=[group, *BASKET_KEY])


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent itemsets of every size, with counts and support."""
    return M.frequent_itemsets(B.baskets(lab(spark, folder)), min_support)


def sampled_frequent_itemsets(
    spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, min_support: float = MIN_SUPPORT, seed: int = 17
) -> DataFrame:
    """Itemsets mined from a sample of whole baskets: support is measured in the
    sample; `freq_est` scales the sample count to the whole table."""
    sample = B.baskets_from_items(M.sample_basket_rows(B.basket_items(lab(spark, folder)), fraction, seed))
    sets = M.frequent_itemsets(sample, min_support)
    return sets.select(
        "items",
        F.col("freq").alias("freq_sample"),
        "support",
        (F.col("freq").cast("double") / F.lit(float(fraction))).alias("freq_est"),
    )


def _monthly_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets with the month of their order time. The month is a function of the basket
    key, so the baskets are built once by patient and time and the month added after."""
    return B.baskets(lab(spark, folder)).withColumn("month", B.order_month())


def frequent_itemsets_by_month(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent itemsets per calendar month of order time."""
    return M.frequent_itemsets(_monthly_baskets(spark, folder), min_support, group_cols=["month"])


def _mined(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    sets, _, n = mine_rules(lab(spark, folder), MIN_SUPPORT, MIN_CONFIDENCE)
    return sets, n


def rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rules with a single-item consequent, before any confidence test."""
    sets, _ = _mined(spark, folder)
    return RU.rule_candidates(sets)


def rules_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Rules with their confidence, at the confidence threshold."""
    sets, _ = _mined(spark, folder)
    return RU.association_rules(sets, MIN_CONFIDENCE, ("confidence",))


def rules_raw_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Rules with confidence and the lift that omits N."""
    sets, _ = _mined(spark, folder)
    return RU.association_rules(sets, MIN_CONFIDENCE, ("confidence", "raw_lift"))


def rules_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Rules with support, confidence, lift and the project's conviction."""
    _, rules, _ = mine_rules(lab(spark, folder), MIN_SUPPORT, MIN_CONFIDENCE)
    return rules


def rules_standard_conviction(spark: SparkSession, folder: str) -> DataFrame:
    """Measured rules plus the textbook conviction."""
    sets, n = _mined(spark, folder)
    if n == 0:
        return RU.rules_with_measures(sets, n_baskets=1, standard_conviction=True)
    return RU.rules_with_measures(sets, n_baskets=n, min_confidence=MIN_CONFIDENCE, standard_conviction=True)


def top_rules_by_lift(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k rules of highest lift."""
    return RU.top_rules_by_lift(rules_measures(spark, folder), k)


def test_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Per basket, items the rules predict but that were not ordered."""
    b = M.stored(B.baskets(lab(spark, folder)))
    n = b.count()
    if n == 0:
        return b.withColumn("recommended", F.array().cast("array<string>"))
    sets = M.frequent_itemsets(b, MIN_SUPPORT, n_baskets=n)
    rules = RU.rules_with_measures(sets, n_baskets=n, min_confidence=MIN_CONFIDENCE)
    return RU.recommendations(b, rules, BASKET_KEY)


def rules_allow_list(spark: SparkSession, folder: str) -> DataFrame:
    """Measured rules from baskets built with the battery allow list."""
    b = M.stored(B.baskets_allow_list(lab(spark, folder)))
    n = b.count()
    if n == 0:
        return spark.createDataFrame([], ST.RULE_SCHEMA)
    sets = M.frequent_itemsets(b, MIN_SUPPORT, n_baskets=n)
    return RU.rules_with_measures(sets, n_baskets=n, min_confidence=MIN_CONFIDENCE)


def _grouped_rules(b: DataFrame, group: str) -> DataFrame:
    b = M.stored(b)
    totals = M.group_totals(b, [group])
    sets = M.frequent_itemsets(b, MIN_SUPPORT, group_cols=[group], totals=totals)
    return RU.rules_with_measures(sets, min_confidence=MIN_CONFIDENCE, group_cols=[group], totals=totals)


def rules_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Measured rules per calendar month, each month with its own N."""
    return _grouped_rules(_monthly_baskets(spark, folder), "month")


def rules_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """A basket's rows may come from several labs, so sites key the baskets themselves."""
    rows = lab(spark, folder).where(F.col(LAB_CODE).isNotNull()).withColumn("site", F.col(LAB_CODE))
    return _grouped_rules(_grouped_baskets(rows, "site"), "site")


def _supplied(spark: SparkSession, folder: str) -> DataFrame:
    return RU.normalize_itemsets(table(spark, folder, "mined_itemsets"), ["run_id"])


def rules_from_supplied_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Measured rules from exported itemsets, each run with its own N."""
    runs = RU.check_group_totals(table(spark, folder, "mining_runs").select("run_id", F.col("n_baskets").cast("bigint")))
    return RU.rules_with_measures(_supplied(spark, folder), min_confidence=MIN_CONFIDENCE, group_cols=["run_id"], totals=runs)


def supplied_itemset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Exported itemsets with a one-smaller subset that is not listed."""
    return RU.itemset_gaps(table(spark, folder, "mined_itemsets"), ["run_id"])


# ---------------------------------------------------------------- reports and whole jobs


def _report_dir(spark: SparkSession, folder: str, name: str) -> str:
    return f"{run_folder(spark, name)}/{dataset_label(folder)}"


def itemset_report(spark: SparkSession, folder: str) -> DataFrame:
    """The itemset report, written and read back."""
    sets, _ = _mined(spark, folder)
    path = _report_dir(spark, folder, "itemset_report")
    REP.write_lines(REP.itemset_lines(sets), path)
    return REP.read_lines(spark, path)


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """The rule report, written and read back."""
    path = _report_dir(spark, folder, "rule_report")
    REP.write_lines(REP.rule_lines(rules_measures(spark, folder)), path)
    return REP.read_lines(spark, path)


def count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order size, basket size and top item reports, written and read back."""
    rows = lab(spark, folder)
    b = B.baskets(rows).persist(StorageLevel.MEMORY_AND_DISK)
    lines = (
        REP.count_lines(B.order_size_histogram(rows), "size", "n", "order_sizes")
        .unionByName(REP.count_lines(B.basket_size_histogram(b), "size", "n", "basket_sizes"))
        .unionByName(REP.count_lines(B.top_items(B.item_counts(b), TOP_K), "item", "n", "top_items"))
    )
    path = _report_dir(spark, folder, "count_report")
    REP.write_lines(lines, path, partition_by="report")
    b.unpersist()
    return REP.read_lines(spark, path, "report").select("report", "line")


def result_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole result-summary job over the folder's lab table."""
    return run_result_summary_job(spark, parquet_source(folder), LAB_TABLE, run_folder(spark, "result_summary_job"))


def order_mining_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole mining job over the folder's lab table."""
    return run_order_mining_job(spark, parquet_source(folder), LAB_TABLE, run_folder(spark, "order_mining_job"))


def lab_results_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The lab table with its declared schema."""
    return lab(spark, folder)


def lab_results_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the table as a managed one with a name per data set, so a rerun replaces it.

    A catalog that ends with the session would find its own earlier files in the way, so the
    name then has the session's, too.
    """
    lasting = spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory"
    name = f"lab_results_{dataset_label(folder)}" + ("" if lasting else f"_{spark.sparkContext.applicationId}")
    return land_lab_results(lab(spark, folder), table_name=re.sub(r"\W+", "_", name).lower())


# ---------------------------------------------------------------- streams

def _stream(spark: SparkSession, folder: str) -> DataFrame:
    # A pattern lets a stream read the table as one file or as a folder of part files.
    return ST.read_lab_stream(spark, f"{folder.rstrip('/')}/{LAB_TABLE}.parque[t]")


def result_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ten counts, kept current over arriving files."""
    run = run_folder(spark, "result_summary_stream")
    return ST.result_summary_stream(spark, _stream(spark, folder), f"{run}/out", f"{run}/checkpoint")


def test_type_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per test name, kept current over arriving files."""
    run = run_folder(spark, "test_type_counts_stream")
    return ST.test_type_counts_stream(spark, _stream(spark, folder), f"{run}/out", f"{run}/checkpoint")


def keyword_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Negation and polarity counts, kept current over arriving files."""
    run = run_folder(spark, "keyword_summary_stream")
    return ST.keyword_summary_stream(spark, _stream(spark, folder), f"{run}/out", f"{run}/checkpoint")


def item_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets per item, kept current over arriving files."""
    run = run_folder(spark, "item_counts_stream")
    return ST.item_counts_stream(spark, _stream(spark, folder), f"{run}/out", f"{run}/checkpoint")


def baskets_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored basket table, extended as files arrive."""
    run = run_folder(spark, "baskets_stream")
    return ST.baskets_stream(spark, _stream(spark, folder), f"{run}/baskets", f"{run}/checkpoint")


def rules_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Measured rules, recomputed as files arrive."""
    run = run_folder(spark, "rules_refresh_stream")
    return ST.rules_refresh_stream(
        spark, _stream(spark, folder), f"{run}/baskets", f"{run}/rules", f"{run}/checkpoint",
        MIN_SUPPORT, MIN_CONFIDENCE,
    )
