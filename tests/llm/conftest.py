import os
from pathlib import Path

import pytest

#: Texts made up for the tests: none, nothing, white space, odd characters, repeats, and long ones.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One",
    "one two three four",
    "\x1c a\x1fb \x85x​ y  z  q İstanbul 's don't ½ 3½ª",
    "日本語テキスト😀" * 40,
    "same words come again and " * 30,
    "line one is here\nline one is here\n\n \nline two\nline one is here",
    "a" * 5000 + "@" + "b" * 5000,
    "1" * 3000,
    "x@y.z%q@w.e a@b c@d..e mail me.at@ex-ample.org, 1.2.3.4.5.6.7.8 256.1.1.1 010.020.030.004",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 5500005555555559, tel +1 (017) 555-7713 +12 34",
    "ends with <|endoftext|> and <s> ▁ <0x41> ",
    " " * 70_000 + "x",
    "WHY IS ALL OF THIS SO LOUD AND SO LONG HERE!! NO!! YES!! STOP!!",
]


@pytest.fixture(scope="session")
def folder(spark, data_dir, tmp_path_factory) -> str:
    """The smallest tables with odd and repeated texts added, and a column named as a result."""
    small = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = [(10_000 + i, t, "en" if i % 2 else None, None if i % 3 else "odd", 0) for i, t in enumerate(ODD_TEXTS * 2)]
    out = tmp_path_factory.mktemp("corpus")
    docs.union(spark.createDataFrame(odd, docs.schema)).write.parquet(f"{out}/documents.parquet")
    for name in ("embeddings", "benchmark"):
        (Path(out) / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    return str(out)


@pytest.fixture(scope="session")
def docs(spark, folder) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="session")
def empty(spark, folder, tmp_path_factory) -> str:
    out = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{out}/{name}.parquet")
    return str(out)
