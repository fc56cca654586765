"""Keeping summaries, counts and baskets current while lab results arrive as files.

Every stream reads new files of a folder with the declared schema (no inference) and
keeps its progress and aggregation state in a checkpoint folder, so a restart resumes
after the last committed batch: no file is read twice into the state and none is lost.
Outputs are written from `foreachBatch`:

- aggregates run in complete mode and each batch overwrites the output with the full
  current result, so replaying a batch rewrites the same rows;
- baskets are merged into a stored basket table by key (see `basket_store`), a set
  union that is idempotent under replay.

No watermark is set: results may arrive weeks after their order and none may be dropped,
so state covers all keys. Large state belongs in the RocksDB state store, which
`use_rocksdb_state` selects when the session has not chosen one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from labsift.functions import text as X
from labsift.operators.baskets import basket_items, baskets
from labsift.operators.mining import frequent_itemsets
from labsift.operators.rules import rules_with_measures
from labsift.operators.summaries import NEGATION_METRICS, POLARITY_METRICS, result_summary
from labsift.schema import LAB_SCHEMA, RESULT, TEST_NAME
from labsift.sinks.basket_store import basket_store, merge_baskets, read_baskets
from labsift.sinks.result_store import merge_results, read_results
from labsift.session import path_exists

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

RULE_SCHEMA = (
    "antecedent array<string>, consequent array<string>, freq_union bigint, freq_antecedent bigint, "
    "freq_consequent bigint, support double, confidence double, lift double, conviction double"
)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already names one."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def read_lab_stream(
    spark: SparkSession,
    source: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType | str = LAB_SCHEMA,
) -> DataFrame:
    """New Parquet files of `source` (optionally only names matching `file_pattern`) as a
    stream of lab rows, or of rows with another declared schema."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _run(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    mode: str,
    trigger: dict | None,
) -> StreamingQuery | None:
    """Start the query. Without a trigger, process what has arrived and stop (a job run
    on a schedule); with one (e.g. `{"processingTime": "5 minutes"}`), keep running and
    return the query handle."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if trigger:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return None


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(path)

    return handler


def result_summary_stream(
    spark: SparkSession, stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """The ten result counts, rewritten after each batch; returns the written table."""
    running = _run(result_summary(stream), checkpoint, _overwrite(output), "complete", trigger)
    return running or spark.read.parquet(output)


def test_type_counts_stream(
    spark: SparkSession, stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Rows per test name (null is its own name), rewritten after each batch."""
    counts = stream.groupBy(F.col(TEST_NAME).alias("Test_Name")).agg(F.count(F.lit(1)).alias("n"))
    running = _run(counts, checkpoint, _overwrite(output), "complete", trigger)
    return running or spark.read.parquet(output)


def keyword_summary_stream(
    spark: SparkSession, stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Negation then polarity keyword counts as (summary, metric, n) rows."""
    flags = X.keyword_flags(F.col(RESULT))
    present, detect, negated, pos, neg = (flags[k] for k in ("present", "detect", "negated", "pos", "neg"))
    both = present & detect
    conditions = {
        "present": present,
        "present_no": present & negated,
        "detect": detect,
        "detect_no": detect & negated,
        "both": both,
        "both_no": both & negated,
        "present_pos": present & pos,
        "present_neg": present & neg,
        "detect_pos": detect & pos,
        "detect_neg": detect & neg,
    }
    names = sorted(set(NEGATION_METRICS) | set(POLARITY_METRICS))
    wide = stream.where(F.col(RESULT).isNotNull()).agg(
        *[(F.count(F.lit(1)) if m == "total" else F.count_if(conditions[m])).alias(m) for m in names]
    )
    entries = [
        F.struct(F.lit(s).alias("summary"), F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("n"))
        for s, metrics in (("negation", NEGATION_METRICS), ("polarity", POLARITY_METRICS))
        for m in metrics
    ]
    rows = wide.select(F.inline(F.array(*entries)))
    running = _run(rows, checkpoint, _overwrite(output), "complete", trigger)
    return running or spark.read.parquet(output)


def item_counts_stream(
    spark: SparkSession, stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Baskets per item: each (basket, item) pair counts once, whenever its rows arrive."""
    use_rocksdb_state(spark)
    pairs = basket_items(stream).dropDuplicates(["Patient_MRN", "Ordered_Datetime", "item"])
    counts = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    running = _run(counts, checkpoint, _overwrite(output), "complete", trigger)
    return running or spark.read.parquet(output)


def baskets_stream(
    spark: SparkSession, stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Merge each batch's baskets into the stored basket table; returns the stored table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_baskets(spark, store, baskets(batch))

    running = _run(stream, checkpoint, upsert, "append", trigger)
    return running or read_baskets(spark, store)


def current_results_stream(
    spark: SparkSession, stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Merge each batch of result messages into the stored results; returns the current ones."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_results(spark, store, batch)

    running = _run(stream, checkpoint, upsert, "append", trigger)
    return running or read_results(spark, store)


def rules_refresh_stream(
    spark: SparkSession,
    stream: DataFrame,
    store: str,
    output: str,
    checkpoint: str,
    min_support: float = 0.05,
    min_confidence: float = 0.8,
    refresh_every: int = 1,
    trigger: dict | None = None,
) -> DataFrame | StreamingQuery:
    """Merge each batch into the basket store and recompute itemsets and measured rules over
    all stored baskets every `refresh_every` batches, and at the end for the batches since.

    The written rules have the number of merges they cover in `merges`. So rules that a stopped
    run left behind are recomputed by the next one, also if nothing new arrived.
    """
    if refresh_every < 1:
        raise ValueError("refresh_every must be at least 1")
    baskets_so_far = basket_store(spark, store)

    def covered() -> int:
        if not path_exists(spark, output):
            return 0
        return spark.read.schema("merges long").parquet(output).agg(F.max("merges")).first()[0] or 0

    def refresh() -> None:
        merges, stored = baskets_so_far.version, baskets_so_far.read()
        n = stored.count()
        if n == 0:
            return
        sets = frequent_itemsets(stored, min_support, n_baskets=n)
        rules = rules_with_measures(sets, n_baskets=n, min_confidence=min_confidence)
        rules.withColumn("merges", F.lit(merges)).repartition(1).write.mode("overwrite").parquet(output)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_baskets(spark, store, baskets(batch))
        if baskets_so_far.version - covered() >= refresh_every:
            refresh()

    running = _run(stream, checkpoint, upsert, "append", trigger)
    if running:
        return running
    if baskets_so_far.version > covered():
        refresh()
    if not path_exists(spark, output):
        return spark.createDataFrame([], RULE_SCHEMA)
    return spark.read.schema(RULE_SCHEMA).parquet(output)
