"""Sketch estimates against exact counts."""

from pyspark.sql import functions as F

from labsift.operators import approx as A
from labsift.operators import baskets as B
from labsift.plans.tables import lab


def test_sketches_stay_within_bounds(spark, data_dir):
    rows = lab(spark, f"{data_dir}/sf0.01")
    b = B.baskets(rows).cache()
    n = b.count()
    est = A.approx_basket_count(rows).first().n_est
    assert abs(est - n) <= 0.05 * n

    exact = {
        r.Test_Name: r.c
        for r in rows.where("Test_Name is not null and Patient_MRN is not null")
        .groupBy("Test_Name").agg(F.countDistinct("Patient_MRN").alias("c")).collect()
    }
    approx = {r.Test_Name: r.patients_est for r in A.approx_patients_per_test(rows).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())

    sizes = sorted(r.s for r in b.select(F.size("items").alias("s")).collect())
    for r in A.approx_basket_size_quantiles(b).collect():
        ranks = [i for i, s in enumerate(sizes, 1) if s == r.size]
        assert ranks and min(ranks) - 0.01 * n <= r.q * n <= max(ranks) + 0.01 * n

    counts = {r.item: r.n for r in B.item_counts(b).collect()}
    top = {r.item: r.n_est for r in A.approx_top_items(b).collect()}
    assert len(top) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for item, e in top.items():
        assert abs(e - counts[item]) <= 0.01 * n
        assert counts[item] >= twentieth - 0.02 * n
    for item, c in counts.items():
        if c > twentieth + 0.02 * n:
            assert item in top
