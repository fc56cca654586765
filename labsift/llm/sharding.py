"""Shards of equal size that keep linked rows together, by balanced label propagation.

Rows of the same group are linked. Every row starts in the shard of its own hash. In each round,
the rows of a group look where most of their group is and move there, as far as that shard has
room: small groups first, and of the last ones that fit, a share. Shards may grow a little
beyond their size meanwhile, so that moves don't block each other. Groups that are still split
when no move gains any more, though a shard could hold them, are put into one. A group too
large for one shard fills several. Shards with too many linked rows then pass whole groups on.
At the end, shards above their size give rows away, rows without a link first, so that the
numbers of rows differ by one at most.

Groups move in cells of rows with the same hash, so a group with very many rows is spread
over many tasks like any other data.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labsift.llm.common import settle

SHARDS = 8

#: Cells per group at most.
CELLS = 4096

#: Groups of more than this part of a shard are large: few, and placed one by one.
LARGE = 1 / 64

#: How much larger than its size a shard may be while rows move.
SLACK = 1.1

#: Rounds in a row that may fail to bring shards closer to their size before groups stay.
TRIES = 4

#: Ranges in which the rows of a shard are numbered.
RANGES = 1024


def _uniform(*columns: Column | str) -> Column:
    """A number from 0 to below 1 that depends on the columns only."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _loads(state: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["n"] for r in state.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _moves(cells: DataFrame, room: list[int]) -> DataFrame:
    """Cells with the shard they want to move to, `wants`, and the size class of their group."""
    votes = cells.groupBy("group", "shard").agg(F.sum("n").alias("votes"))
    order = F.struct("votes", F.xxhash64("group", "shard"))
    free = F.get(F.lit(room), F.col("shard")) > 0
    best = votes.groupBy("group").agg(
        F.max(F.when(free, F.struct(order.alias("order"), "shard"))).alias("best"),
        F.floor(F.log2(F.sum("votes"))).cast("int").alias("size_class"),
    )
    # A shard without room keeps its rows if it has more of the group than the best other one.
    gains = F.col("best.order") > order
    wishes = votes.join(best, "group").where(gains)
    return cells.join(wishes.select("group", "shard", F.col("best.shard").alias("wants"), "size_class"), ["group", "shard"])


def propagate(cells: DataFrame, shards: int, quota: int) -> DataFrame:
    """`cells` (group, cell, shard, n) with each cell in its final shard.

    No shard gets more than `quota` rows by moves, but for the rounding of the last share.
    """
    for turn in count():
        room = [max(0, quota - load) for load in _loads(cells, shards)]
        moves = settle(_moves(cells, room))
        asked = moves.groupBy("wants", "size_class").agg(F.sum("n").alias("n")).collect()
        if not asked:
            break
        share = {}
        for r in sorted(asked, key=lambda r: (r["wants"], r["size_class"])):
            share[r["wants"], r["size_class"]] = min(1.0, room[r["wants"]] / r["n"])
            room[r["wants"]] = max(0, room[r["wants"]] - r["n"])
        shares = F.lit([[share.get((s, c), 0.0) for c in range(64)] for s in range(shards)])
        goes = _uniform("group", "cell", F.lit(turn)) < F.get(F.get(shares, F.col("wants")), F.col("size_class"))
        moved = settle(moves.where(goes).select("group", "cell", F.col("wants").alias("to")))
        if moved.isEmpty():
            break
        cells = settle(
            cells.join(moved, ["group", "cell"], "left").select(
                "group", "cell", F.coalesce("to", "shard").alias("shard"), "n"
            )
        )
    return cells


def started(cells: DataFrame, shards: int, quota: int) -> DataFrame:
    """`cells` with each group that fits a shard whole in one; large groups fill the emptiest."""
    sizes = settle(cells.groupBy("group").agg(F.sum("n").alias("rows")))
    large = sizes.where((F.col("rows") > LARGE * quota) & (F.col("rows") <= quota)).collect()
    loads, homes = [0] * shards, {}
    for r in sorted(large, key=lambda r: (-r["rows"], bytes(r["group"]))):
        home = loads.index(min(loads))
        homes[bytes(r["group"]).hex().upper()] = home
        loads[home] += r["rows"]
    home = F.pmod(F.xxhash64("group"), F.lit(shards)).cast("int")
    if homes:
        placed = F.element_at(F.map_from_arrays(F.lit([*homes]), F.lit([*homes.values()])), F.hex("group"))
        home = F.when(F.col("rows") > LARGE * quota, placed).otherwise(home)
    start = F.when(F.col("rows") <= quota, home).otherwise(F.col("shard"))
    return cells.join(sizes, "group").select("group", "cell", start.cast("int").alias("shard"), "n")


def mended(cells: DataFrame, shards: int, quota: int) -> DataFrame:
    """`cells` with the groups that are split but fit a shard put into one each."""
    apart = cells.groupBy("group").agg(F.min("shard").alias("least"), F.max("shard").alias("most")).where("least < most")
    apart = settle(apart.select("group"))
    if apart.isEmpty():
        return cells
    return settle(started(cells.join(apart, "group", "left_semi"), shards, quota).unionByName(cells.join(apart, "group", "left_anti")))


def levelled(cells: DataFrame, shards: int, quota: int) -> DataFrame:
    """`cells` after shards above `quota` passed whole groups on to those below, small ones first."""
    best, least, failed = cells, None, 0
    for turn in count():
        loads = _loads(cells, shards)
        over, room = [max(0, n - quota) for n in loads], [max(0, quota - n) for n in loads]
        if least is None or sum(over) < least:
            best, least, failed = cells, sum(over), 0
        else:
            cells, failed = best, failed + 1
            loads = _loads(cells, shards)
            over, room = [max(0, n - quota) for n in loads], [max(0, quota - n) for n in loads]
        if not least or not sum(room) or failed == TRIES:
            return best
        groups = cells.groupBy("group").agg(F.min("shard").alias("shard"), F.max("shard").alias("other"), F.sum("n").alias("n"))
        groups = groups.where("shard = other").withColumn("size_class", F.floor(F.log2("n")).cast("int"))
        share = [[0.0] * 64 for _ in range(shards)]
        found = groups.groupBy("shard", "size_class").agg(F.sum("n").alias("n")).collect()
        for r in sorted(found, key=lambda r: (r["shard"], r["size_class"])):
            share[r["shard"]][r["size_class"]] = min(1.0, over[r["shard"]] / r["n"])
            over[r["shard"]] = max(0, over[r["shard"]] - r["n"])
        goes = _uniform("group", F.lit(turn)) < F.get(F.get(F.lit(share), F.col("shard")), F.col("size_class"))
        ends = [sum(room[: s + 1]) / sum(room) for s in range(shards)]
        to = F.size(F.filter(F.lit(ends), lambda end: end <= _uniform("group", F.lit(-1 - turn))))
        moved = groups.where(goes).select("group", to.alias("to"))
        cells = settle(cells.join(moved, "group", "left").select("group", "cell", F.coalesce("to", "shard").alias("shard"), "n"))


def _evened(rows: DataFrame, shards: int) -> DataFrame:
    """Rows with `shard` and `slot`, numbers of rows at most one apart."""
    order = F.floor(_uniform("key", "group") * RANGES).cast("int") + F.when(F.col("linked"), 0).otherwise(RANGES)
    rows = settle(rows.withColumn("range", order))
    by_shard = Window.partitionBy("shard").orderBy("range")
    sizes = settle(rows.groupBy("shard", "range").agg(F.count("*").alias("n")))
    before = sizes.select("shard", "range", (F.sum("n").over(by_shard) - F.col("n")).alias("before"))
    loads = _loads(sizes, shards)
    total = sum(loads)
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    # Rows above a shard's size are numbered through and fill the free slots of the others.
    over = [max(0, n - q) for n, q in zip(loads, quotas, strict=True)]
    under = [max(0, q - n) for n, q in zip(loads, quotas, strict=True)]
    first_over = [sum(over[:s]) for s in range(shards)]
    first_free = [sum(under[:s]) for s in range(shards)]
    in_range = Window.partitionBy("shard", "range").orderBy("key", "group")
    placed = rows.join(before, ["shard", "range"]).withColumn(
        "slot", F.col("before") + F.row_number().over(in_range) - 1
    )
    of = lambda values, s: F.get(F.lit(values).cast("array<long>"), s)
    extra = F.when(F.col("slot") >= of(quotas, F.col("shard")), F.col("slot") - of(quotas, F.col("shard")) + of(first_over, F.col("shard")))
    target = F.lit(None).cast("int")
    for s in range(shards):
        target = F.when((F.col("extra") >= first_free[s]) & (F.col("extra") < first_free[s] + under[s]), s).otherwise(target)
    free_slot = of(loads, F.col("target")) + F.col("extra") - of(first_free, F.col("target"))
    return (
        placed.withColumn("extra", extra)
        .withColumn("target", target)
        .withColumn("slot", F.coalesce(free_slot, "slot").cast("long"))
        .withColumn("shard", F.coalesce("target", "shard"))
    )


def shard(df: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """(key, size, text_crc32, shard, slot) per row; rows with equal texts are a group.

    `size` is the text's bytes plus 1, 1 for null. Slots count from 0 in each shard without a
    gap. Null texts are equal to each other and differ from the empty text. Equal rows may
    swap their slots between runs, nothing else changes.
    """
    whole = F.col(text).cast("string")
    rows = settle(
        df.select(
            F.col(key).alias("key"),
            (F.coalesce(F.octet_length(whole), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(whole, F.lit("")).cast("binary")).alias("text_crc32"),
            F.unhex(F.coalesce(F.md5(whole.cast("binary")), F.lit(""))).alias("group"),
        )
        .withColumn("cell", F.pmod(F.xxhash64("key", "group"), F.lit(CELLS)).cast("int"))
        .withColumn("shard", F.pmod(F.xxhash64("group", "cell"), F.lit(shards)).cast("int"))
    )
    cells = rows.groupBy("group", "cell", "shard").agg(F.count("*").alias("n"))
    linked = cells.groupBy("group").agg(F.sum("n").alias("rows")).where("rows > 1").select("group")
    quota = rows.count() // shards
    cells = propagate(settle(cells.join(linked, "group", "left_semi")), shards, int(SLACK * quota))
    cells = levelled(mended(cells, shards, quota), shards, quota)
    cells = cells.select("group", "cell", F.col("shard").alias("final"))
    placed = rows.join(cells, ["group", "cell"], "left").select(
        "key", "size", "text_crc32", "group", F.coalesce("final", "shard").alias("shard"), F.col("final").isNotNull().alias("linked")
    )
    return _evened(placed, shards).select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
