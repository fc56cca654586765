"""Near-duplicate texts by SimHash fingerprints.

A text's 64-bit fingerprint has a bit set if more than half of the hashes of its word
shingles have it set, so texts that share most shingles differ in few bits. Two
fingerprints at most `max_bits` apart meet in the middle: among the variants of one, with up
to half as many bits flipped, is a variant of the other. Each fingerprint therefore stands
for all its variants, and fingerprints that share a variant are linked.

A fingerprint has about 2,000 variants for four bits. They aren't shuffled one by one: a
cell is the share of all variants that begin with the same bits, and a fingerprint is sent
once to each cell that holds variants of it. The task of a cell makes the variants that lie
there, finds those that two fingerprints share and returns a few links that connect the same
fingerprints as all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsift.llm.common import settle
from labsift.llm.components import components, forest

BITS = 64

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 4
MAX_BITS = 4

#: Seed of the shingle hash, XXH64.
SEED = 42

#: Fingerprints per cell, on average at most; sets the number of cells.
CELL_ROWS = 5_000

#: Shingles whose bits are counted, or variants that are sorted, at once.
AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 if it has no word."""
    # Of bytes, lower() changes A-Z only, and split() knows ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    digest, n, counts = xxhash.xxh64_digest, 0, np.zeros(BITS, np.int64)
    hashes = np.frombuffer(b"".join([digest(b" ".join(run), SEED) for run in runs]), np.uint8)
    for start in range(0, len(hashes), AT_ONCE):
        bits = np.unpackbits(hashes[start : start + AT_ONCE]).reshape(-1, BITS)
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
        n += len(bits)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def with_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows with a column `fingerprint`; null texts count as empty ones."""

    @F.arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return df.withColumn("fingerprint", of_texts(F.col(text).cast("string")))


@lru_cache(maxsize=256)
def _flips(bits: int, most: int) -> np.ndarray:
    """Masks that flip up to `most` of the lowest `bits` bits."""
    sets = (c for k in range(most + 1) for c in combinations(range(bits), k))
    return np.array([sum(1 << b for b in c) for c in sets], np.uint64)


def _shared(rest: np.ndarray, left: np.ndarray, owner: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Pairs of owners that share a variant.

    `rest` has the last `bits` bits of the fingerprints, `left` how many of them may be
    flipped. Too many variants for one sort are halved by the next bit.
    """
    masks = [_flips(bits, k) for k in range(int(left.max(initial=0)) + 1)]
    if bits and sum(int((left == k).sum()) * len(m) for k, m in enumerate(masks)) > AT_ONCE:
        top = np.uint64(1 << (bits - 1))
        for half in (np.uint64(0), top):
            after = left - ((rest & top) != half)
            stay = after >= 0
            if stay.sum() > 1:
                yield from _shared(rest[stay] & (top - np.uint64(1)), after[stay], owner[stay], bits - 1)
        return
    variants, owners = [], []
    for k, mask in enumerate(masks):
        own = left == k
        variants.append((rest[own, None] ^ mask).ravel())
        owners.append(np.repeat(owner[own], len(mask)))
    variant, by = np.concatenate(variants), np.concatenate(owners)
    in_order = np.sort(variant)
    twice = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if not len(twice):
        return
    place = np.minimum(np.searchsorted(twice, variant), len(twice) - 1)
    hit = twice[place] == variant
    place, by = place[hit], by[hit]
    first = np.full(len(twice), np.iinfo(np.int64).max)
    np.minimum.at(first, place, by)
    pairs = np.unique(np.stack([first[place], by], 1), axis=0)
    yield pairs[pairs[:, 0] != pairs[:, 1]]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links that connect all fingerprints at most `max_bits` apart, and no others.

    `fingerprints` has one column of distinct longs. `max_bits` is even.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError(f"max_bits is {max_bits}; variants of half the distance need an even number")
    radius, n = max_bits // 2, fingerprints.count()
    head = 8
    while n * len(_flips(head, radius)) >> head > CELL_ROWS and head < BITS // 2:
        head += 1
    tail = BITS - head
    name = fingerprints.columns[0]

    def links(cell: pa.Table) -> pa.Table:
        all_bits = np.unique(cell["fingerprint"].to_numpy()).view(np.uint64)
        prefix = np.uint64(cell["cell"][0].as_py())
        used = np.bitwise_count((all_bits >> np.uint64(tail)) ^ prefix).astype(np.int64)
        rest = all_bits & np.uint64((1 << tail) - 1)
        found = [*_shared(rest, radius - used, np.arange(len(rest)), tail)]
        pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
        near = np.bitwise_count(all_bits[pairs[:, 0]] ^ all_bits[pairs[:, 1]]) <= max_bits
        root = forest(pairs[near], len(rest))
        own = np.flatnonzero(root != np.arange(len(rest)))
        signed = all_bits.view(np.int64)
        return pa.table({"a": signed[own], "b": signed[root[own]]})

    cells = F.explode(F.lit([int(m) for m in _flips(head, radius)]).cast("array<long>"))
    return (
        fingerprints.select(F.col(name).alias("fingerprint"), cells.alias("flip"))
        .select("fingerprint", F.shiftrightunsigned("fingerprint", tail).bitwiseXOR(F.col("flip")).alias("cell"))
        .groupBy("cell")
        .applyInArrow(links, "a long, b long")
    )


def _classes(df: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """(key, text_hash, fingerprint, component, component_id) per row."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = with_fingerprints(df.select(F.col(key).alias("key"), whole.alias("text")), "text", shingle_words)
    rows = settle(rows.select("key", F.xxhash64("text").alias("text_hash"), "fingerprint"))
    least = rows.groupBy("fingerprint").agg(F.min("key").alias("least"))
    parts = components(linked_fingerprints(least.select("fingerprint"), max_bits))
    parts = parts.withColumnRenamed("node", "fingerprint")
    grouped = least.join(parts, "fingerprint", "left")
    grouped = settle(grouped.withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return rows.join(classes, "fingerprint")


def near_duplicates(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(key, fingerprint, component_id) per row; near-duplicates share a component.

    `component_id` is the smallest key that links lead to, the own one included. Rows with a
    repeated or null key are rows of their own; null keys are never the smallest. All texts
    without a word have fingerprint 0 and are linked like any others.
    """
    found = _classes(df, key, text, shingle_words, max_bits)
    return found.select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row of each group of near-duplicates, with its columns as they are.

    The row with the smallest key stays, null keys last; among rows with that same key, the
    one with the smallest hash of its text, and one of them if the texts are equal, too.
    """
    found = _classes(df, key, text, shingle_words, max_bits)
    copies = found.groupBy("component", "key", "text_hash").agg(F.count("*").alias("copies"))
    best = F.min(F.struct(F.col("key").isNull(), "key", "text_hash", "copies"))
    kept = settle(copies.groupBy("component").agg(best.alias("best")).select("best.*").drop("col1"))

    text_hash = F.xxhash64(F.coalesce(df[text].cast("string"), F.lit("")))
    same = df[key].eqNullSafe(kept["key"]) & (text_hash == kept["text_hash"])
    once = df.join(kept.where("copies = 1"), same, "left_semi")
    if kept.where("copies > 1").isEmpty():
        return once
    return once.union(df.join(kept.where("copies > 1"), same, "left_semi").dropDuplicates([key, text]))
