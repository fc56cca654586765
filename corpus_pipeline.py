"""From raw documents to tokens: filter, deduplicate, redact, mix, encode.

Each stage is a function of (spark, docs, folder) and works on all rows that the one before
it kept; `run` writes its result and reads it again. All but the last keep the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labsift.llm import jobs, mixing, pii, quality, simhash
from labsift.session import run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality.keep(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents so that sources have their share of the words."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the mixed documents."""
    return jobs.training_tokens(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the `documents` of a folder."""
    docs = jobs.documents(spark, folder)
    out = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
