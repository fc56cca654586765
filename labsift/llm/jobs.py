"""The corpus operators over a folder of Parquet tables, each as a function of (spark, folder).

Results are digests that are easy to compare: the operators' texts, spans and tokens are
hashed or counted here, but for `training_tokens`, which has the tokens. `documents` has doc_id, text, lang and source, `embeddings` has
vec_id and embedding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labsift.llm import alignment, bpe, language, lexical, mixing, packing, paragraphs, pii, quality, sharding, simhash, topk
from labsift.llm.common import settle
from labsift.llm.vocabularies import ByteVocabulary, PieceVocabulary

#: Vocabularies within the folder that TOKENIZER_DIR names.
RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each text and its proportion, learned from two thirds of the texts."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    model = language.fit(docs.where("not held_out"))
    found = language.with_languages(docs.select("doc_id", "held_out", "text"), model)
    main = F.get("languages", F.lit(0))
    return found.select(
        "doc_id",
        "held_out",
        F.coalesce(main["language"], F.lit("und")).alias("lang_pred"),
        F.coalesce(main["proportion"], F.lit(0.0)).alias("score"),
        F.size("languages").alias("n_languages"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each text; equal texts stay together, shards have equally many rows."""
    return sharding.shard(documents(spark, folder)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each text, and whether the cascade of rules keeps it."""
    docs = documents(spark, folder).select("doc_id", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return quality.assess(docs).select("doc_id", *columns, base_failed.alias("base_failed"), "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of sources by weight takes from each text."""
    docs = documents(spark, folder).select("doc_id", "text", F.col("source").cast("string").alias("source"))
    rows = settle(mixing.drawn(docs).select("doc_id", "source", "size", "draw"))
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    planned = mixing.with_copies(rows, mixing.plan_sources(rows))
    return planned.select("doc_id", "size", "source_size", "target", taken)


def _tokens(docs: DataFrame, ranks_file: str | None) -> DataFrame:
    ranks = bpe.read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    tokens = bpe.encode(docs, ranks).select("doc_id", "token_ids")
    decoded = F.sha2(bpe.decoded(F.col("token_ids"), ranks), 256)
    return tokens.select("doc_id", "token_ids", decoded.alias("decoded_sha256"))


def token_digests(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Number and hash of each text's tokens, and hash of the text decoded from them."""
    tokens = _tokens(documents(spark, folder).select("doc_id", "text"), ranks_file)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        "decoded_sha256",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(F.floor(64 * x.cast("double")).cast("double")))
    return topk.top_products(vectors.select("vec_id", whole.alias("vector")), "vec_id % 20 = 0")


def _span_digest(spans: Column) -> Column:
    names = F.lit(list(pii.KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number of spans of personal data per kind, and where they are."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = pii.find(docs, pii.fit_selector(docs)).select("doc_id", "exact_spans", "pii_spans")
    count = lambda i: F.size(F.filter("exact_spans", lambda x: x["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)],
        F.sha2(_span_digest(F.col("exact_spans")), 256).alias("base_sha256"),
        _span_digest(F.col("pii_spans")).alias("spans"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each text, and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that repeat within or across texts, and which of them can be removed."""
    return paragraphs.repeated_paragraphs(documents(spark, folder))


def _vocabulary_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in each text."""
    first = ByteVocabulary.read(_vocabulary_path(tokenizers, BYTE_FILE))
    second = PieceVocabulary.read(_vocabulary_path(tokenizers, PIECE_FILE))
    found = alignment.aligned(documents(spark, folder), first, second)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    digests = found.select("doc_id", "n_a", "n_b", "n_groups", digest, "links")
    counted = alignment.with_link_counts(digests, first, second)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the pieces of each text stand in training sequences."""
    vocabulary = ByteVocabulary.read(_vocabulary_path(tokenizers, BYTE_FILE))
    packed = packing.pack(documents(spark, folder), vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten texts that match the words of each benchmark item best."""
    return lexical.rank(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_tokens(docs: DataFrame) -> DataFrame:
    """Token ids of texts that are ready for training, and the hash of the text they decode to."""
    return _tokens(docs, None)
