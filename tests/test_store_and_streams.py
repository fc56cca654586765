"""The stored basket table and the streaming jobs, including restarts."""

import pyarrow.parquet as pq
import pytest

from labsift.operators import baskets as B
from labsift.operators import summaries as S
from labsift.plans.tables import lab
from labsift.sinks.basket_store import basket_store, merge_baskets, read_baskets
from labsift.streaming import lab_stream as ST


def as_set(df, cols):
    from collections import Counter

    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.collect())


@pytest.fixture(scope="module")
def arriving(tmp_path_factory, data_dir):
    """sf0.001 lab rows cut into four files in arrival order, in a fresh folder."""
    src = tmp_path_factory.mktemp("source")
    table = pq.read_table(f"{data_dir}/sf0.001/lab_results.parquet")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    for i in range(4):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), str(src / f"part-{i}.parquet"))
    return src


def stage(arriving, tmp_path, files):
    """A landing folder holding the first `files` arriving files."""
    import shutil

    landing = tmp_path / "landing"
    landing.mkdir(exist_ok=True)
    for i in range(files):
        target = landing / f"part-{i}.parquet"
        if not target.exists():
            shutil.copy(arriving / f"part-{i}.parquet", target)
    return str(landing)


def test_merge_extends_and_is_idempotent(spark, data_dir, tmp_path):
    rows = lab(spark, f"{data_dir}/sf0.001")
    first, second = rows.randomSplit([0.5, 0.5], seed=5)
    first, second = first.cache(), second.cache()
    store = str(tmp_path / "store")
    merge_baskets(spark, store, B.baskets(first))
    merge_baskets(spark, store, B.baskets(second))
    cols = ["Patient_MRN", "Ordered_Datetime", "items"]
    whole = as_set(B.baskets(rows), cols)
    assert as_set(read_baskets(spark, store), cols) == whole
    merge_baskets(spark, store, B.baskets(second))
    assert as_set(read_baskets(spark, store), cols) == whole


def test_summary_stream_survives_restart(spark, data_dir, arriving, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing = stage(arriving, tmp_path, 2)
    ST.result_summary_stream(spark, ST.read_lab_stream(spark, landing, max_files_per_trigger=1), out, ckpt)
    landing = stage(arriving, tmp_path, 4)
    got = ST.result_summary_stream(spark, ST.read_lab_stream(spark, landing, max_files_per_trigger=1), out, ckpt)
    # A third run with no new files changes nothing.
    again = ST.result_summary_stream(spark, ST.read_lab_stream(spark, landing), out, ckpt)
    expected = as_set(S.result_summary(lab(spark, f"{data_dir}/sf0.001")), ["label", "n"])
    assert as_set(got, ["label", "n"]) == expected
    assert as_set(again, ["label", "n"]) == expected


def test_count_streams(spark, data_dir, arriving, tmp_path):
    landing = stage(arriving, tmp_path, 4)
    whole = lab(spark, f"{data_dir}/sf0.001")
    tests = ST.test_type_counts_stream(
        spark, ST.read_lab_stream(spark, landing, max_files_per_trigger=2), str(tmp_path / "t"), str(tmp_path / "tc")
    )
    assert as_set(tests, ["Test_Name", "n"]) == as_set(S.test_type_counts(whole), ["Test_Name", "n"])
    items = ST.item_counts_stream(
        spark, ST.read_lab_stream(spark, landing, max_files_per_trigger=1), str(tmp_path / "i"), str(tmp_path / "ic")
    )
    assert as_set(items, ["item", "n"]) == as_set(B.item_counts(B.baskets(whole)), ["item", "n"])
    kw = ST.keyword_summary_stream(
        spark, ST.read_lab_stream(spark, landing, max_files_per_trigger=3), str(tmp_path / "k"), str(tmp_path / "kc")
    )
    neg = {r.metric: r.n for r in S.negation_summary(whole).collect()}
    pol = {r.metric: r.n for r in S.polarity_summary(whole).collect()}
    got = {(r.summary, r.metric): r.n for r in kw.collect()}
    assert got == {**{("negation", m): v for m, v in neg.items()}, **{("polarity", m): v for m, v in pol.items()}}


def test_basket_stream_with_late_rows_and_restart(spark, data_dir, arriving, tmp_path):
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    landing = stage(arriving, tmp_path, 3)
    ST.baskets_stream(spark, ST.read_lab_stream(spark, landing, max_files_per_trigger=1), store, ckpt)
    landing = stage(arriving, tmp_path, 4)
    got = ST.baskets_stream(spark, ST.read_lab_stream(spark, landing, max_files_per_trigger=1), store, ckpt)
    cols = ["Patient_MRN", "Ordered_Datetime", "items"]
    assert as_set(got, cols) == as_set(B.baskets(lab(spark, f"{data_dir}/sf0.001")), cols)


def test_rules_refresh_stream(spark, data_dir, arriving, tmp_path):
    from labsift.plans.mining_job import mine_rules

    landing = stage(arriving, tmp_path, 4)
    got = ST.rules_refresh_stream(
        spark, ST.read_lab_stream(spark, landing, max_files_per_trigger=2),
        str(tmp_path / "store"), str(tmp_path / "rules"), str(tmp_path / "ckpt"), refresh_every=2,
    )
    _, expected, _ = mine_rules(lab(spark, f"{data_dir}/sf0.001"))
    cols = ["antecedent", "consequent", "freq_union", "freq_antecedent", "freq_consequent"]
    assert as_set(got, cols) == as_set(expected, cols)


def test_running_stream_returns_its_query(spark, arriving, tmp_path):
    landing = stage(arriving, tmp_path, 1)
    query = ST.test_type_counts_stream(
        spark, ST.read_lab_stream(spark, landing), str(tmp_path / "o"), str(tmp_path / "c"),
        trigger={"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
        assert spark.read.parquet(str(tmp_path / "o")).count() > 0
    finally:
        query.stop()


def test_merge_ignores_what_stopped_merges_left(spark, data_dir, tmp_path):
    rows = lab(spark, f"{data_dir}/sf0.001")
    store, cols = tmp_path / "store", ["Patient_MRN", "Ordered_Datetime", "items"]
    # A first write that stopped early, and one that stopped before its switch.
    (store / "versions" / "_temporary").mkdir(parents=True)
    left = store / "data" / "left"
    left.mkdir(parents=True)
    B.baskets(rows).limit(5).write.mode("overwrite").parquet(str(left))
    assert read_baskets(spark, str(store)).count() == 0
    merge_baskets(spark, str(store), B.baskets(rows))
    assert as_set(read_baskets(spark, str(store)), cols) == as_set(B.baskets(rows), cols)


def test_unused_folders_can_be_deleted(spark, data_dir, tmp_path):
    import shutil

    rows, path = lab(spark, f"{data_dir}/sf0.001"), str(tmp_path / "store")
    # One merge more than are joined to a larger folder; the first one has the oldest orders.
    parts = [rows.where(f"pmod(hash(Order_Number), 9) = {i}") for i in range(9)]
    for part in parts:
        merge_baskets(spark, path, B.baskets(part))
    unused = basket_store(spark, path).unused_folders()
    assert len(unused) == 7
    for folder in unused:
        shutil.rmtree(folder.removeprefix("file:"))
    cols = ["Patient_MRN", "Ordered_Datetime", "items"]
    assert as_set(read_baskets(spark, path), cols) == as_set(B.baskets(rows), cols)
    assert basket_store(spark, path).unused_folders() == []


def test_rules_of_a_stopped_run_are_refreshed(spark, data_dir, arriving, tmp_path):
    from labsift.plans.mining_job import mine_rules

    landing, paths = stage(arriving, tmp_path, 2), [str(tmp_path / x) for x in ("store", "rules", "ckpt")]
    ST.rules_refresh_stream(spark, ST.read_lab_stream(spark, landing), *paths)
    # As if a run had stopped after it merged everything else and before its refresh.
    merge_baskets(spark, paths[0], B.baskets(lab(spark, f"{data_dir}/sf0.001")))
    got = ST.rules_refresh_stream(spark, ST.read_lab_stream(spark, landing), *paths, refresh_every=5)
    cols = ["antecedent", "consequent", "freq_union", "freq_antecedent", "freq_consequent"]
    assert as_set(got, cols) == as_set(mine_rules(lab(spark, f"{data_dir}/sf0.001"))[1], cols)


def test_jobs_leave_nothing_cached(spark, data_dir):
    from labsift.plans import catalog

    spark.catalog.clearCache()
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for job in (catalog.test_recommendations, catalog.rules_allow_list, catalog.rules_by_site, catalog.order_mining_job):
        job(spark, f"{data_dir}/sf0.001").count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_rules_are_mined_once_per_interval(spark, arriving, tmp_path, monkeypatch):
    mined = []
    mine = ST.frequent_itemsets
    monkeypatch.setattr(ST, "frequent_itemsets", lambda *a, **k: mined.append(1) or mine(*a, **k))
    landing, paths = stage(arriving, tmp_path, 4), [str(tmp_path / x) for x in ("store", "rules", "ckpt")]
    ST.rules_refresh_stream(spark, ST.read_lab_stream(spark, landing, max_files_per_trigger=1), *paths, refresh_every=2)
    assert len(mined) == 2
    ST.rules_refresh_stream(spark, ST.read_lab_stream(spark, landing), *paths, refresh_every=2)
    assert len(mined) == 2
