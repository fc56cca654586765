"""Conversations from messages that quote each other.

A line's quote level is the number of `>` signs before it. What a message quotes, one level
taken off, is the text of the message it answers, with the quotes that one had. Both are
normalised and hashed, and equal hashes link a reply to its original. A message that cuts
older quotes away is found by the text at its first quote level alone, and one that quotes
parts of messages, or only older ones that are known, by single passages. Links lead up to
the message that began the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labsift.llm.common import let, settle

_MARKS = r"^(\s*>)+"


def _level(line: Column) -> Column:
    """Number of quote signs before a line's text."""
    marks = F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[^>]+", "")
    return F.when(line.contains(">"), F.length(marks)).otherwise(0)


def _normal(lines: Column) -> Column:
    """Hash of lines without regard to case, white space and empty lines; null if none is left."""
    joined = F.trim(F.regexp_replace(F.lower(F.array_join(lines, " ")), r"[\s>]+", " "))
    return let(joined, lambda x: F.when(x != "", F.unhex(F.sha2(x, 256))))


def _passages(lines: Column) -> Column:
    """(level, shorter, hash) of each run of lines of one level without an empty line.

    `shorter` is the negative length, so that longer passages of a level come first.
    """

    def marked(x: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)
        goes_on = F.coalesce(before["said"] & (before["level"] == x["level"]), F.lit(False))
        begin = F.concat(F.lit("\n"), x["level"].cast("string"), F.lit(":"), x["line"])
        return F.when(~x["said"], "").when(goes_on, F.concat(F.lit(" "), x["line"])).otherwise(begin)

    runs = F.filter(F.split(F.array_join(F.transform(lines, marked), ""), "\n"), lambda x: x != "")
    return F.transform(
        runs,
        lambda x: F.struct(
            F.substring_index(x, ":", 1).cast("int").alias("level"),
            (-F.length(x)).alias("shorter"),
            _normal(F.array(F.regexp_replace(x, "^[0-9]+:", ""))).alias("hash"),
        ),
    )


def parsed(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows with the text without quotes, `body`, and hashes of what it says and quotes.

    `own_whole` and `own_body` are of the message with and without its quotes, `quoted_whole`
    and `quoted_body` the same of the message it quotes. `passages` are of both.
    """
    lines = F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n")
    placed = df.withColumn("__lines", F.transform(lines, lambda x: F.struct(_level(x).alias("level"), x.rlike(r"[^\s>]").alias("said"), x.alias("line"))))
    at = lambda keep: F.transform(F.filter("__lines", lambda x: keep(x["level"])), lambda x: x["line"])
    # Levels stay in the hash, so a quote isn't taken for something the author wrote.
    depths = lambda least: F.transform(
        F.filter("__lines", lambda x: (x["level"] >= least) & x["said"]),
        lambda x: F.concat((x["level"] - least).cast("string"), F.lit(" "), x["line"]),
    )
    return placed.withColumns(
        {
            "body": F.trim(F.array_join(at(lambda level: level == 0), "\n"), F.lit(" \t\r\n")),
            "own_whole": _normal(depths(0)),
            "own_body": _normal(at(lambda level: level == 0)),
            "quoted_whole": _normal(depths(1)),
            "quoted_body": _normal(at(lambda level: level == 1)),
            "passages": _passages(F.col("__lines")),
        }
    ).drop("__lines")


def latest_before(originals: DataFrame, quotes: DataFrame) -> DataFrame:
    """(id, rank, original) for `quotes` (hash, id, rank) that an earlier original answers to.

    `original` is the latest of `originals` (hash, id) with the quote's hash and a smaller id.
    Both are sorted into ranges of hash and id, so a hash that very many messages have is
    spread over many tasks; what earlier ranges end with is looked up.
    """
    known = originals.select("hash", "id", F.lit(None).cast(quotes.schema["rank"].dataType).alias("rank"), F.col("id").alias("original"))
    events = known.union(quotes.select("hash", "id", "rank", F.lit(None).cast(originals.schema["id"].dataType)))
    placed = settle(events.repartitionByRange("hash", "id").withColumn("range", F.spark_partition_id()))
    ends = placed.groupBy("hash", "range").agg(F.max("original").alias("last"))
    ranges_before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("hash", "range", F.max("last").over(ranges_before).alias("carried")).where("carried is not null")
    # Of equal ids, quotes come first: no message is its own original.
    up_to = Window.partitionBy("hash", "range").orderBy("id", F.col("original").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = placed.withColumn("within", F.max("original").over(up_to)).where("rank is not null")
    found = within.join(carried, ["hash", "range"], "left")
    return found.select("id", "rank", F.coalesce("within", "carried").alias("original")).where("original is not null")


def conversations(df: DataFrame, key: str = "message_id", text: str = "text", role: str = "role") -> DataFrame:
    """(conversation_id, position, message_id, parent_id, role, text) per message.

    `key` grows with time: an original is an earlier message. Of several with the same text,
    the latest one counts. A message that quotes no whole message is linked by the
    longest known passage of its lowest quote level that has one. `conversation_id` is the message that began the conversation and
    `position` the number of replies that lead from it to this one, so position and key put
    replies in order. `text` has no quotes left. A message that quotes nothing known begins
    a conversation; null and empty texts do so, too, and are never an original. Rows without a
    key have no conversation; repeated rows stay.
    """
    rows = parsed(df.select(F.col(key).alias("id"), F.col(role).alias("role"), F.col(text).alias("text")))
    rows = settle(rows.drop("text"))
    texts = lambda whole, body: F.explode(F.array(*[F.struct(F.lit(i).alias("rank"), F.col(c).alias("hash")) for i, c in enumerate((whole, body))]))
    hashes = lambda whole, body: rows.where("id is not null").select("id", texts(whole, body).alias("x")).select("id", "x.*").where("hash is not null")
    found = latest_before(hashes("own_whole", "own_body"), hashes("quoted_whole", "quoted_body"))
    best = lambda found: found.groupBy("id").agg(F.min(F.struct("rank", "original")).alias("best")).select("id", F.col("best.original").alias("parent"))
    links = settle(best(found))

    passages = rows.where("id is not null").select("id", F.explode("passages").alias("x"))
    rest = passages.where("x.level > 0").join(links, "id", "left_anti")
    rest = settle(rest.select("x.hash", "id", F.struct("x.level", "x.shorter").alias("rank")))
    if not rest.isEmpty():
        own = passages.where("x.level = 0").select("x.hash", "id").join(rest.select("hash").distinct(), "hash", "left_semi")
        links = links.union(best(latest_before(own, rest)))

    # Each step doubles the number of replies that a link leads over.
    paths = settle(links.select("id", F.col("parent").alias("top"), F.lit(1).alias("steps"), "parent"))
    while True:
        above = paths.select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("steps").alias("more"))
        longer = paths.join(above, "top", "left")
        if longer.where("higher is not null").isEmpty():
            break
        paths = settle(
            longer.select("id", F.coalesce("higher", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), "parent")
        )
    return rows.join(paths, "id", "left").select(
        F.coalesce("top", "id").alias("conversation_id"),
        F.coalesce("steps", F.lit(0)).alias("position"),
        F.col("id").alias("message_id"),
        F.col("parent").alias("parent_id"),
        "role",
        F.col("body").alias("text"),
    )
