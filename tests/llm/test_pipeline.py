"""Documents made up for the test, through all stages from raw texts to tokens."""

import os
import random
from collections import Counter

import corpus_pipeline
from labsift.llm import bpe, jobs, mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng):
    word = lambda: "".join(rng.choices("abcdefghijklmno", k=6))
    return " ".join(f"the {word()} of a {word()} is {word()}" for _ in range(12))


def test_each_stage_does_its_part(spark, tmp_path, monkeypatch):
    rng = random.Random(11)
    texts = {i: prose(rng) for i in range(120)}
    source = lambda i: [None, "books", "web", "web"][i % 4]
    rejected = {200: None, 201: "", 202: "too short", 203: "BUY NOW!!! " * 20, 204: "the same five words again " * 20}
    copies = {300: texts[7], 301: texts[7].upper()[:3] + texts[7][3:], 302: texts[50]}
    texts[3] += " write to jane.roe@host.example.org or 10.1.2.3"
    rows = [(i, t, None, source(i), 1) for i, t in (texts | rejected | copies).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    kept = []

    def noted(stage):
        def run(spark, docs, folder):
            kept.append(docs.collect())
            return stage(spark, docs, folder)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, noted(stage)) for name, stage in corpus_pipeline.STAGES])
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    raw, good, single, redacted, mixed = kept
    ids = lambda rows: sorted(r["doc_id"] for r in rows)

    assert ids(raw) == sorted(texts | rejected | copies)
    assert ids(good) == sorted(texts | copies)
    assert len(single) == len(texts) and {r["text"] for r in single} == set(texts.values())

    hidden = texts[3].replace("jane.roe@host.example.org", "<email>").replace("10.1.2.3", "<ip>")
    assert {r["text"] for r in redacted} == {*texts.values()} - {texts[3]} | {hidden}
    assert all(r.asDict().keys() == raw[0].asDict().keys() for r in mixed)

    words, taken = Counter(), Counter()
    for rows, count in ((redacted, words), (mixed, taken)):
        for r in rows:
            count[r["source"]] += len(r["text"].split())
    # Books weigh 5, the web 2, and texts without a source 1; books stop at twice their size.
    left = 1.5 * words.total() - 2 * words["books"]
    assert taken["books"] == 2 * words["books"]
    assert abs(taken["web"] - left * 2 / 3) <= 60 and abs(taken[None] - left / 3) <= 60

    pieces = {rank: token for token, rank in bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE)).items()}
    decoded = Counter(b"".join(pieces[i] for i in r["token_ids"]).decode() for r in tokens)
    assert decoded == Counter(r["text"] for r in mixed)


def test_no_text_is_taken_more_often_than_the_most_epochs(spark):
    # The small source reaches its limit; its empty texts have the same limit.
    rows = [(i, "" if i % 3 else "some words here", "a", 0) for i in range(30)]
    rows += [(100 + i, "many more words than the other source has", "b", 0) for i in range(200)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, size int")).collect()
    count = Counter(r["doc_id"] for r in mixed)
    assert max(count.values()) == 2
    assert all(count[i] == 2 for i in range(30))


def test_better_texts_are_taken_first(spark):
    # Half of one source is taken. Texts of letters weigh 1, those of digits 1 / 6, so a draw is
    # above t with chance 1 - t or 1 - t ** (1 / 6). Together that is one at t = 0.222.
    rows = [(i, "plain words in a row" if i % 2 else "1234 5678 9012 3456 7890", "a") for i in range(2000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), total_share=0.5).collect()
    letters = sum(r["doc_id"] % 2 for r in mixed)
    assert len(mixed) == 1000 and len({r["doc_id"] for r in mixed}) == 1000
    assert abs(letters - 778) < 50
