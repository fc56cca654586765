"""Catalog jobs on a table of several part files, and on an empty one."""

import inspect
import os
from collections import Counter

import pytest

from labsift.plans import catalog

TABLES = ("battery_lists", "mining_runs", "mined_itemsets")
JOBS = [
    f
    for name, f in inspect.getmembers(catalog, inspect.isfunction)
    if f.__module__ == catalog.__name__ and not name.startswith("_") and [*inspect.signature(f).parameters][:2] == ["spark", "folder"]
]
STREAMS = {
    catalog.result_summary_stream: catalog.result_summary,
    catalog.test_type_counts_stream: catalog.test_type_counts,
    catalog.item_counts_stream: catalog.item_counts,
    catalog.baskets_stream: catalog.baskets,
    catalog.rules_refresh_stream: catalog.rules_measures,
}


def tables(spark, data_dir, out, write):
    for name in TABLES:
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", f"{out}/{name}.parquet")
    write(spark.read.parquet(f"{data_dir}/sf0.001/lab_results.parquet"), f"{out}/lab_results.parquet")
    return str(out)


@pytest.fixture(scope="module")
def parts(spark, data_dir, tmp_path_factory):
    return tables(spark, data_dir, tmp_path_factory.mktemp("parts"), lambda df, at: df.repartition(2).write.parquet(at))


@pytest.fixture(scope="module")
def empty(spark, data_dir, tmp_path_factory):
    return tables(spark, data_dir, tmp_path_factory.mktemp("none"), lambda df, at: df.limit(0).write.parquet(at))


def rows(df):
    return Counter(repr(sorted(r.asDict(recursive=True).items())) for r in df.collect())


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_reads_all_part_files(spark, parts, job):
    found = rows(job(spark, parts))
    assert found and found == rows(STREAMS[job](spark, parts))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_table(spark, empty, job):
    result = job(spark, empty)
    result.collect()
    assert result.columns
