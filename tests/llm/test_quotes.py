"""Linked conversations against replies whose originals are known. All messages are made up."""

import random

from labsift.llm.quotes import conversations

SCHEMA = "message_id long, role string, text string"


def quoted(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_many_replies_find_their_originals(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    texts, said, parents = {}, {}, {}
    for i in range(1, 501):
        said[i] = f"{word()} {word()}\n{word()} {word()}?"
        if i <= 25 or rng.random() < 0.05:
            texts[i], parents[i] = said[i], None
            continue
        original = rng.randrange(max(1, i - 60), i)
        # A third of all replies say the same; what they quote tells them apart.
        if rng.random() < 0.33:
            said[i] = "Thanks"
        # Some replies leave out what their original quotes.
        cut = said[original] != "Thanks" and rng.random() < 0.3
        quote = quoted(said[original] if cut else texts[original])
        texts[i] = f"{said[i]}\n{quote}" if rng.random() < 0.5 else f"{quote}\n\n{said[i]}"
        # Of equal messages the latest counts.
        parents[i] = original if cut else max(j for j in range(1, i) if texts[j] == texts[original])
    found = {r["message_id"]: r for r in conversations(spark.createDataFrame([(i, "user", t) for i, t in texts.items()], SCHEMA)).collect()}
    assert {i: r["parent_id"] for i, r in found.items()} == parents
    for i, r in found.items():
        first, steps = i, 0
        while parents[first] is not None:
            first, steps = parents[first], steps + 1
        assert (r["conversation_id"], r["position"], r["text"]) == (first, steps, said[i])


def test_no_messages_and_rows_without_a_key(spark):
    assert conversations(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, "user", "A question?"), (1, "user", "A question?"), (None, "user", "> A question?\nYes"), (2, None, "> A question?\nNo")]
    found = conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: (r["message_id"] or 0, r["parent_id"] or 0, r["text"])
    assert sorted(map(key, found)) == [(0, 0, "Yes"), (1, 0, "A question?"), (1, 0, "A question?"), (2, 1, "No")]
