"""The corpus jobs against plain Python versions of what they promise."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from labsift.llm import bpe, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
JOBS = [
    jobs.language_mixture,
    jobs.balanced_shards,
    jobs.quality_verdicts,
    jobs.source_mix,
    jobs.token_digests,
    jobs.nearest_vectors,
    jobs.personal_data,
    jobs.near_duplicate_texts,
    jobs.repeated_passages,
    jobs.aligned_tokenizers,
    jobs.packed_sequences,
    jobs.ranked_documents,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_language_is_right_on_held_out_texts(spark, folder, docs):
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.language_mixture(spark, folder).collect()
    assert len(rows) == len(docs)
    right = []
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1)
        has_letter = any(c.isalpha() for c in docs[r["doc_id"]] or "")
        assert (r["lang_pred"] == "und") == (not has_letter)
        assert 0 <= r["score"] <= 1
        if r["held_out"] and r["doc_id"] < 10_000:
            right.append(r["lang_pred"] == langs[r["doc_id"]])
    assert np.mean(right) > 0.95


def test_shards_are_even_and_keep_copies_together(spark, folder, docs):
    rows = jobs.balanced_shards(spark, folder).collect()
    assert len(rows) == len(docs)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        text = docs[r["doc_id"]]
        assert r["size"] == len((text or "").encode()) + 1
        assert r["text_crc32"] == zlib.crc32((text or "").encode())
        slots[r["shard"]].append(r["slot"])
        homes[text].add(r["shard"])
    counts = [len(slots[s]) for s in range(8)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) - 1 for h in homes.values()) <= 8


def repeat_words(words):
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)})


def test_quality_measures(spark, folder, docs):
    rows = jobs.quality_verdicts(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r["doc_id"]] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            repeat_words(words),
        )
        assert tuple(r)[1:6] == expected, r["doc_id"]
        failed = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        assert r["base_failed"] == failed
        assert not (failed and r["kept"])


def test_source_targets_and_taken_words(spark, folder):
    rows = jobs.source_mix(spark, folder).collect()
    sources = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    size, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        s = sources[r["doc_id"]]
        size[s] += r["size"]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
        target[s] = r["target"]
        assert r["taken"] <= 2 * r["size"]
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, total, full = set(names), 1.5 * sum(size.values()), {}
    while True:
        share = {s: total * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s for s in left if share[s] > 2 * size[s]}
        if not over:
            break
        full |= {s: 2.0 * size[s] for s in over}
        total -= sum(full[s] for s in over)
        left -= over
    for s in names:
        assert target[s] == pytest.approx((full | share)[s])
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1
    assert sorted(rows) == sorted(jobs.source_mix(spark, folder).collect())


def test_tokens_are_those_of_a_public_encoder(spark, folder, docs):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE))
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    rows = jobs.token_digests(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r["doc_id"]] or ""
        ids = known.encode_ordinary(text)
        assert tuple(r)[1:] == (len(ids), sha(" ".join(map(str, ids)).encode()), sha(text.encode()))


def test_encoded_documents_have_their_tokens(spark, folder):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE))
    pieces = {rank: token for token, rank in ranks.items()}
    texts = {1: "Tokens of a text, 123 of them", 2: ""}
    df = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    rows = corpus_pipeline.encode(spark, df, folder).collect()
    assert {r["doc_id"]: b"".join(pieces[i] for i in r["token_ids"]).decode() for r in rows} == texts


def test_nearest_vectors(spark, folder):
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ids = np.array([r["vec_id"] for r in vectors])
    whole = np.floor(64 * np.array([r["embedding"] for r in vectors])).astype(int)
    expected = set()
    for i in np.flatnonzero(ids % 20 == 0):
        best = sorted((-int(s), int(v)) for s, v in zip(whole @ whole[i], ids, strict=True) if v != ids[i])[:20]
        expected |= {(int(ids[i]), rank, v, -s) for rank, (s, v) in enumerate(best, 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, folder).collect()} == expected


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def exact_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0]))


def test_personal_data(spark, folder, docs):
    names = ("email", "ip", "card", "phone")
    rows = jobs.personal_data(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        spans = exact_spans(docs[r["doc_id"]] or "")
        written = [f"{names[k]}:{a}:{b}" for a, k, b in spans]
        counts = Counter(k for _, k, _ in spans)
        assert tuple(r)[1:5] == tuple(counts[k] for k in range(4)), (r, written)
        assert r["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(r["spans"].split(",")) | {""}


def fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder, docs):
    prints = {d: fingerprint(t or "") for d, t in docs.items()}
    least = {d: d for d in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if least[b] < least[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    least[a], changed = least[b], True
    rows = jobs.near_duplicate_texts(spark, folder).collect()
    assert {tuple(r) for r in rows} == {(d, f"{prints[d]:016x}", least[d]) for d in docs}
    assert len(rows) == len(docs)
