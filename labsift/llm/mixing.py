"""Mixing text sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. A source that is smaller than its budget is taken whole
as often as it fits; what is left of the budget goes to its texts with the best keys. A key
is u ** (1 / w) for a uniform number u, drawn from a hash of the text's id, and the text's
quality weight w (Efraimidis and Spirakis): better texts come first more often.

Keys are put into equal ranges whose sizes are summed per source, so only texts in the range
where a budget ends are sorted, however many texts a source has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labsift.llm.common import settle, word_count

#: Ranges of keys per source.
RANGES = 4096

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

#: Words the mix has for each word of the corpus, and most times that a source is used.
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2


def letter_share(text: Column) -> Column:
    """Quality weight of a text: the share of letters and spaces in it, at least 0.05."""
    whole = F.coalesce(text, F.lit(""))
    kept = F.length(F.regexp_replace(whole, r"[^\p{L} ]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(kept, F.length(whole)), F.lit(0.0)))


def targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_epochs: int = MOST_EPOCHS,
) -> DataFrame:
    """`sizes` (source, source_size), one row per source, with the source's `target`.

    Sources take the weights in the order of their names, null last, and share
    `total_share` of all words by weight. No target is above `most_epochs` times its source;
    what is too much for one source goes to the others by weight. That is: every target is
    the same multiple of the weight, or the most its source allows if that is less. Sources
    are few beside texts; one task puts them in order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    # Sources reach their limit in this order as the common multiple grows.
    filling = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    multiple = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        sizes.withColumn("weight", F.get(F.lit([float(w) for w in weights]), turn))
        .withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("limit_per_weight", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(total_share))
        .withColumn("multiple", multiple)
        .withColumn("free", F.when(F.col("limit_per_weight") > F.col("multiple"), F.col("multiple")))
        .withColumn("multiple", F.max("free").over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("multiple") * F.col("weight"), "most")))
        .select("source", "source_size", "target")
    )


def drawn(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """The rows with `size`, their number of words, and `draw`, their key between 0 and 1.

    `quality` is the weight of a text, above 0; by default its share of letters. Rows with
    the same `key` and text have the same draw, in every run.
    """
    weight = letter_share(F.col(text).cast("string")) if quality is None else quality
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    return df.withColumns({"size": word_count(F.col(text).cast("string")), "draw": F.pow(uniform, 1 / weight)})


def _range(draw: Column) -> Column:
    """Range of a draw; the best draws are in range 0."""
    return F.least(F.lit(RANGES - 1), F.floor((1 - draw) * RANGES)).cast("int")


def plan_sources(
    rows: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_epochs: int = MOST_EPOCHS,
) -> DataFrame:
    """(source, source_size, target, epochs, cut) for rows with `source`, `size` and `draw`.

    A source is taken `epochs` times whole, and once more where the draw is at least `cut`;
    if whole epochs meet the target, no text is taken once more, not even an empty one.
    Its taken words miss the target by half a text at most, or half the rows of one draw.
    """
    rows = rows.select("source", "size", "draw", _range(F.col("draw")).alias("range"))
    ranges = settle(rows.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budgets = settle(
        targets(sizes, weights, total_share, most_epochs)
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)).cast("int"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    by = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("by")
    budgets = budgets.select("*", by)
    up_to = Window.partitionBy("source").orderBy("range")
    reached = ranges.select(by, "range", "range_size", F.sum("range_size").over(up_to).alias("reached"))
    ends = (
        reached.join(budgets.select("by", "rest"), "by")
        .where("rest > 0 and reached > rest")
        .groupBy("by")
        .agg(F.min_by(F.struct("range", (F.col("reached") - F.col("range_size")).alias("before"), "rest"), "range").alias("end"))
        .select("by", "end.*")
    )
    best_first = Window.partitionBy("by").orderBy(F.desc("draw"))
    middle = F.col("before") + F.sum("size").over(best_first) - F.col("size") / 2
    cuts = (
        rows.select(by, "size", "draw", "range")
        .join(ends, ["by", "range"])
        .withColumn("middle", middle)
        .groupBy("by")
        .agg(
            F.min(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("cut"),
            F.max("draw").alias("first"),
        )
    )
    # Without a taken text in its last range, a source's cut lies just above that range.
    cut = F.coalesce("cut", F.col("first") + F.lit(2.0**-53), F.lit(2.0))
    return budgets.join(cuts, "by", "left").select("source", "source_size", "target", "epochs", cut.alias("cut"))


def with_copies(rows: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Rows of `drawn` with `source_size`, `target` and `copies`, how often each is taken."""
    plan = plan.withColumnRenamed("source", "__source")
    copies = F.col("epochs") + (F.col("draw") >= F.col("cut")).cast("int")
    joined = rows.join(plan, rows[source].cast("string").eqNullSafe(plan["__source"]))
    return joined.withColumn("copies", copies).drop("__source", "epochs", "cut")


def mix(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_epochs: int = MOST_EPOCHS,
) -> DataFrame:
    """The mix: each row as often as it is taken, with its columns as they are.

    Null is a source of its own. A null or empty text has no words: it changes no sum, and
    is taken like others of its source. An empty table gives an empty mix.
    """
    bare = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"))
    sizes = settle(drawn(bare, "key", "text").select("source", "size", "draw"))
    plan = plan_sources(sizes, weights, total_share, most_epochs)
    whole = df.select(F.struct(*df.columns).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).alias("source"))
    taken = with_copies(drawn(whole, "key", "text"), plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
