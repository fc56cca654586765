"""Aligned tokenizers and packed sequences against the public tokenizers' own results."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from labsift.llm import alignment, jobs, packing
from labsift.llm.vocabularies import ByteVocabulary, PieceVocabulary


def tokenizer(special: bool) -> Tokenizer:
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_FILE))
    made.encode_special_tokens = not special
    return made


@pytest.fixture(scope="module")
def vocabularies():
    path = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    return ByteVocabulary.read(path(jobs.BYTE_FILE)), PieceVocabulary.read(path(jobs.PIECE_FILE))


def token_pairs(text, first, second, first_bytes):
    """Ids of both tokenizers and where each token ends, or nothing if the bytes differ."""
    whole = (" " + text).encode()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    a_bytes, b_bytes = [first_bytes[i] for i in a], [piece(i) for i in b]
    if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return None
    return a, [*accumulate(map(len, a_bytes))], b, [*accumulate(map(len, b_bytes))]


def test_aligned_tokenizers(spark, folder, docs, vocabularies):
    first, first_bytes = tokenizer(special=False), vocabularies[0].encoder.token_bytes
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_FILE))
    found, links = {}, Counter()
    for doc, text in docs.items():
        pairs = token_pairs(text or "", first, second, first_bytes)
        if pairs is None:
            found[doc] = (0, 0, [], "")
            continue
        a, a_ends, b, b_ends = pairs
        groups, own, i, j = [], [], 0, 0
        for end in sorted({*a_ends} & {*b_ends}):
            x, y = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
            own.append((a[x - 1], b[y - 1]))
            i, j = x, y
        links.update(own)
        found[doc] = (len(a), len(b), own, hashlib.sha256(";".join(groups).encode()).hexdigest())
    highest = defaultdict(int)
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    expected = {
        (doc, n_a, n_b, len(own), len(own), sum(links[x] == highest[x[1]] for x in own), sum(links[x] for x in own), digest)
        for doc, (n_a, n_b, own, digest) in found.items()
    }
    rows = jobs.aligned_tokenizers(spark, folder).collect()
    assert len(rows) == len(docs)
    assert {tuple(r) for r in rows} == expected


def test_shared_ends_are_all_found():
    rng = np.random.default_rng(2)
    for _ in range(50):
        text_ends = np.unique(rng.integers(1, 400, 5))
        a, b = (np.union1d(rng.choice(400, rng.integers(0, 200)) + 1, text_ends) for _ in range(2))
        a, b = a[a <= text_ends[-1]], b[b <= text_ends[-1]]
        cuts = alignment.shared_ends(a, b, np.searchsorted(a, text_ends))
        assert a[cuts].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_alignment_keeps_rows_without_keys(spark, vocabularies):
    rows = [(None, "a word", 1), (None, "a word", 1), (5, None, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, links int")
    found = alignment.with_link_counts(alignment.aligned(df, *vocabularies), *vocabularies).collect()
    assert [r["doc_id"] for r in found].count(None) == 2
    assert sorted(r["n_groups"] for r in found) == [0, found[0]["n_a"], found[0]["n_a"]]
    assert {r["count_sum"] for r in found if r["n_groups"]} == {2 * found[0]["n_a"]}


def test_packed_sequences(spark, folder, docs):
    encode = tokenizer(special=True).encode
    ids = {d: np.array([*encode(t or "", add_special_tokens=False).ids, 1], "<u4") for d, t in docs.items()}
    pieces, places = defaultdict(list), defaultdict(list)
    for doc, start, length, crc, tokens, sequence, offset in jobs.packed_sequences(spark, folder).collect():
        assert tokens == len(ids[doc])
        assert crc == zlib.crc32(ids[doc][start : start + length].tobytes())
        pieces[doc].append((start, length))
        places[sequence].append((offset, length))
    gapless = lambda parts: all(end == start for end, (start, _) in zip(accumulate((n for _, n in sorted(parts)), initial=0), sorted(parts), strict=False))
    assert pieces.keys() == docs.keys()
    assert all(gapless(p) and sum(n for _, n in p) == len(ids[d]) for d, p in pieces.items())
    assert all(gapless(p) and sum(n for _, n in p) <= 2048 for p in places.values())
    # Each task leaves less than one sequence empty.
    assert len(places) < sum(map(len, ids.values())) / 2048 + len({s >> 33 for s in places})


def test_sequences_have_about_equal_costs():
    lengths = np.random.default_rng(1).integers(1, 1500, 2000)
    placed = packing.assign(lengths)
    costs = np.bincount(placed[:, 3], packing.cost(placed[:, 2]))
    assert placed[:, 2].sum() == lengths.sum()
    assert costs.std() / costs.mean() < 0.01
    assert len(packing.assign(np.array([], np.int64))) == 0


def test_packing_keeps_repeated_rows_and_rows_without_keys(spark, vocabularies):
    rows = [("a", "one two", 1), ("a", "one two", 1), (None, None, 2)]
    df = spark.createDataFrame(rows, "name string, body string, length int")
    found = packing.pack(df, vocabularies[0], "name", "body", end_id=9, capacity=2).collect()
    assert Counter(r["name"] for r in found for _ in range(r["length"])) == {"a": 6, None: 1}
    assert {r["length"] for r in found} <= {1, 2}
