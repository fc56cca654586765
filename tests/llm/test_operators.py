"""Operators on small tables that the tests build."""

import random

import numpy as np
from pyspark.sql import functions as F

from labsift.llm import pii, quality, sharding, simhash
from labsift.llm.quotes import conversations


def test_replies_follow_their_originals(spark):
    rows = [
        (1, "user", "Where is it?"),
        (2, "assistant", "On the desk.\n> Where is it?"),
        (3, "user", "> On the DESK.\n> > Where is it?\nThanks"),
        (4, "user", "> On the desk.\nWhich one?"),
        (5, "user", "> never said\nHello"),
        (6, "user", None),
    ]
    found = conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    got = {r["message_id"]: (r["conversation_id"], r["position"], r["parent_id"], r["text"]) for r in found}
    assert got == {
        1: (1, 0, None, "Where is it?"),
        2: (1, 1, 1, "On the desk."),
        3: (1, 2, 2, "Thanks"),
        4: (1, 2, 2, "Which one?"),
        5: (5, 0, None, "Hello"),
        6: (6, 0, None, ""),
    }


def test_of_equal_messages_the_latest_is_the_original(spark):
    # Made-up messages: three conversations with the same first reply.
    rows = []
    for i in (10, 20, 30):
        rows += [(i, "user", f"Question {i}"), (i + 1, "assistant", f"Thanks\n> Question {i}"), (i + 2, "user", "> Thanks\nBye")]
    found = conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert {r["message_id"]: r["conversation_id"] for r in found} == {i + k: i for i in (10, 20, 30) for k in range(3)}


def test_quoted_parts_lead_to_their_messages(spark):
    rows = [
        # Made-up messages; the one that 4 answers is missing.
        (1, "user", "First point\nin two lines.\n\nSecond point."),
        (2, "assistant", "> Second point.\nI agree."),
        (3, "user", "> I agree.\nGood.\n> First point\n> in two lines.\nAnd this?"),
        (4, "assistant", "> Never seen.\n>> And this?\nYes."),
        (5, "user", "> Unknown.\nNew."),
    ]
    found = conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in found} == {1: None, 2: 1, 3: 1, 4: 3, 5: None}


def test_copies_share_a_shard_when_all_texts_have_one(spark):
    df = spark.range(4000).selectExpr("id as doc_id", "cast(id div 2 as string) as text")
    rows = sharding.shard(df).collect()
    shards = {r["doc_id"]: r["shard"] for r in rows}
    sizes = [sum(s == k for s in shards.values()) for k in range(8)]
    assert sizes == [500] * 8
    assert sum(shards[i] != shards[i + 1] for i in range(0, 4000, 2)) <= 16


def test_propagation_brings_groups_together(spark):
    # Groups of two to seven rows, each row in a shard of its own hash at first.
    df = spark.range(9000).selectExpr("id div (2 + id % 6) as g", "id as cell", "1L as n", "cast(pmod(xxhash64(id), 8) as int) as shard")
    cells = df.select(F.col("g").cast("string").cast("binary").alias("group"), "cell", "shard", "n")
    split = lambda c: c.groupBy("group").agg(F.count_distinct("shard").alias("k")).where("k > 1").count()
    moved = sharding.propagate(cells, 8, int(sharding.SLACK * 9000 / 8))
    assert split(moved) < 0.2 * split(cells)
    assert moved.groupBy("shard").count().agg(F.max("count")).first()[0] < 1.25 * 9000 / 8


def test_filters_keep_columns_and_rows(spark):
    # Made-up prose; the extra column has the name of a measure.
    text = "This is a plain text with enough different words to be kept by all rules."
    rows = [(1, text, "a"), (1, text, "b"), (None, text, "c"), (2, None, "d"), (3, "too short", "e")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    kept = quality.keep(df)
    assert kept.columns == df.columns
    assert sorted(r["n_words"] for r in kept.collect()) == ["a", "b", "c"]
    single = simhash.drop_near_duplicates(kept).collect()
    assert [(r["doc_id"], r["text"]) for r in single] == [(1, text)]


def test_redaction(spark):
    # Made-up address and numbers.
    text = "é a.b@c.example.org, 10.0.0.1 or +1 (017) 555-7713"
    df = spark.createDataFrame([(1, text, "x"), (2, None, None)], "doc_id long, text string, exact_spans string")
    rows = {r["doc_id"]: r for r in pii.redact(df).collect()}
    assert rows[1]["text"] == "é <email>, <ip> or <phone>"
    assert rows[1]["exact_spans"] == "x"
    assert rows[2]["text"] is None


def test_long_texts_are_searched_whole(spark):
    # Made-up addresses, many pieces long; positions count code points.
    words = [f"é😀 w{i} a{i}@b.example.org, 10.0.{i % 256}.{i % 99} or" for i in range(20_000)]
    text = " ".join(words)
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = pii.find(df, pii.Selector()).first()
    assert [text[x["start"] : x["end"]] for x in found["exact_spans"]] == [y for i in range(20_000) for y in (f"a{i}@b.example.org", f"10.0.{i % 256}.{i % 99}")]
    assert pii.redact(df).first()["text"] == " ".join(f"é😀 w{i} <email>, <ip> or" for i in range(20_000))


def test_kinds_that_few_texts_have_are_calibrated_on_all_texts(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    # Made-up addresses, in one text of ten.
    text = lambda i: f"{word()} {word()}@{word()}.org {word()}" if i % 10 == 0 else f"{word()} @{word()} {word()} id{i}@ {word()}@{i}"
    df = spark.createDataFrame([(text(i),) for i in range(1500)], "text string")
    assert pii.fit_selector(df, sample_texts=300).thresholds[0] < float("inf")


def test_personal_data_outside_exact_formats_is_redacted(spark):
    rng = random.Random(6)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    # Made-up addresses and numbers; the dates and keys are no personal data.
    texts = []
    for _ in range(900):
        date = f"20{number(2)}-01-1{number(1)} 12:3{number(1)}:{number(2)}"
        phone = f"+1 ({number(3)}) 555-{number(4)}"
        texts.append(f"{word()} {word()}@{word()}.org {word()} {phone} {word()} {date} {word()} key{number(12)}x")
    other = {
        "write to jane.roe (at) host.org today": "write to <email> today",
        "you reach 1 (323) 555-9830 now": "you reach <phone> now",
        "it was 2024-01-15 12:30:45 then": "it was 2024-01-15 12:30:45 then",
    }
    rows = [*enumerate(texts), *enumerate(other, 1000)]
    redacted = pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000")
    assert [r["text"] for r in redacted.orderBy("doc_id").collect()] == [*other.values()]
