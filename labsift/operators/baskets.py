"""Baskets of lab orders: what was ordered together by one patient at one time.

A basket is keyed by patient and exact order time (order numbers are ignored, so orders
placed together merge). Each row contributes one item, its battery name or its test
name, and a basket holds its distinct items in ascending order.

Scale notes. Basket building collects the distinct items of a key, partially in every map
task, so a hot key (one patient-time holding
a large share of the rows) reaches the shuffle as at most one row per item and task; a
basket's items are bounded by the item vocabulary (battery and test names), which does
not grow with the data. Statistics
over baskets first collapse identical baskets into weighted patterns, again with partial
aggregation, so a pattern shared by a third of all baskets is summed map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labsift.functions import patterns as P
from labsift.schema import BASKET_KEY, BATTERY_NAME, ORDER_NUMBER, ORDERED_AT, PATIENT, TEST_NAME


def excluded_battery_item(
    battery: Column | str = BATTERY_NAME,
    test: Column | str = TEST_NAME,
    exclude: list[str] | None = None,
) -> Column:
    """The battery name, unless it is null, empty or excluded; then the test name."""
    b = F.col(battery) if isinstance(battery, str) else battery
    t = F.col(test) if isinstance(test, str) else test
    ex = P.DEFAULT_EXCLUDE if exclude is None else list(exclude)
    fallback = b.isNull() | (b == F.lit(""))
    if ex:
        fallback = fallback | b.isin(ex)
    return F.when(fallback, t).otherwise(b)


def allowed_battery_item(
    battery: Column | str = BATTERY_NAME,
    test: Column | str = TEST_NAME,
    allow: list[str] | None = None,
) -> Column:
    """The battery name only when it is on the allow list; otherwise the test name."""
    b = F.col(battery) if isinstance(battery, str) else battery
    t = F.col(test) if isinstance(test, str) else test
    al = P.DEFAULT_ALLOW if allow is None else list(allow)
    return F.when(b.isin(al), b).otherwise(t) if al else t


def keyed_rows(lab: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Rows that can join a basket: patient and order time both present."""
    cols = key or BASKET_KEY
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return lab.where(cond)


def basket_items(lab: DataFrame, item: Column | None = None, key: list[str] | None = None) -> DataFrame:
    """(key..., item) for every row that yields an item."""
    cols = key or BASKET_KEY
    it = excluded_battery_item() if item is None else item
    return keyed_rows(lab, cols).select(*cols, it.alias("item")).where(F.col("item").isNotNull())


def listed_exclusion_items(lab: DataFrame, battery_lists: DataFrame, key: list[str] | None = None) -> DataFrame:
    """(key..., item) with the exclude list read from a battery list table.

    Names match exactly. The list is joined rather than collected; Spark broadcasts it
    while it is small.
    """
    cols = key or BASKET_KEY
    excluded = (
        battery_lists.where(F.col("list_name") == F.lit("exclude"))
        .select(F.col("battery_name").alias("_excluded"))
        .distinct()
        .withColumn("_is_excluded", F.lit(True))
    )
    rows = keyed_rows(lab, cols).join(
        excluded, F.col(BATTERY_NAME) == F.col("_excluded"), "left"
    )
    b = F.col(BATTERY_NAME)
    fallback = b.isNull() | (b == F.lit("")) | F.col("_is_excluded").isNotNull()
    item = F.when(fallback, F.col(TEST_NAME)).otherwise(b)
    return rows.select(*cols, item.alias("item")).where(F.col("item").isNotNull())


def baskets_from_items(items: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per key with its ascending distinct items.

    One shuffle on the key: each map task reduces a key to its distinct items first.
    """
    cols = key or BASKET_KEY
    return items.groupBy(*cols).agg(F.array_sort(F.collect_set("item")).alias("items"))


def baskets(
    lab: DataFrame,
    exclude: list[str] | None = None,
    key: list[str] | None = None,
) -> DataFrame:
    """Baskets with the battery name as item unless excluded (default `Electrolytes`)."""
    return baskets_from_items(basket_items(lab, excluded_battery_item(exclude=exclude), key), key)


def baskets_allow_list(lab: DataFrame, allow: list[str] | None = None, key: list[str] | None = None) -> DataFrame:
    """Baskets where only allow-listed batteries stay one item."""
    return baskets_from_items(basket_items(lab, allowed_battery_item(allow=allow), key), key)


def baskets_listed_exclusions(lab: DataFrame, battery_lists: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Baskets with the exclude list kept in a battery list table."""
    return baskets_from_items(listed_exclusion_items(lab, battery_lists, key), key)


def basket_key_text(patient: Column | str = PATIENT, ordered_at: Column | str = ORDERED_AT) -> Column:
    """`patient::yyyy-MM-dd HH:mm:ss.f`, the fraction without trailing zeros but at
    least one digit."""
    ts = F.col(ordered_at) if isinstance(ordered_at, str) else ordered_at
    p = F.col(patient) if isinstance(patient, str) else patient
    # The cast of a zone-free time doesn't depend on the session's zone, and drops zeros.
    text = ts.cast("timestamp_ntz").cast("string")
    return F.concat(p, F.lit("::"), text, F.when(text.contains("."), "").otherwise(".0"))


def order_lists(lab: DataFrame) -> DataFrame:
    """Every (battery, test) pair of each patient-time key, duplicates kept and sorted.

    Pairs are first counted per key (a partial aggregate, so repeats shrink before the
    shuffle); the list is then rebuilt by repeating each distinct pair by its count.
    Only the distinct pairs travel through the shuffle; the repeated list exists only in
    the output row, whose length is by definition that key's row count.
    """
    keyed = keyed_rows(lab)
    pairs = keyed.groupBy(*BASKET_KEY, F.col(BATTERY_NAME).alias("battery"), F.col(TEST_NAME).alias("test")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    grouped = pairs.groupBy(*BASKET_KEY).agg(
        F.array_sort(F.collect_list(F.struct("battery", "test", "copies"))).alias("_pairs"),
        F.sum("copies").alias("n_rows"),
    )
    orders = F.flatten(
        F.transform(
            "_pairs",
            lambda p: F.array_repeat(F.struct(p["battery"].alias("battery"), p["test"].alias("test")), p["copies"].cast("int")),
        )
    )
    return grouped.select(
        *BASKET_KEY,
        basket_key_text().alias("basket_key"),
        orders.alias("orders"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def basket_order_merges(lab: DataFrame) -> DataFrame:
    """Per basket, how many distinct order numbers and raw rows it merges.

    A basket is keyed by patient and time, not by order, so orders placed together become
    one basket. Distinct (key, order) pairs are found by a partial aggregate first, so a
    hot key reaches the shuffle as one row per order and task.
    """
    items = basket_items(lab).select(*BASKET_KEY).distinct()
    keyed = keyed_rows(lab)
    orders = (
        keyed.groupBy(*BASKET_KEY, ORDER_NUMBER)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(*BASKET_KEY)
        .agg(F.count(F.col(ORDER_NUMBER)).alias("n_orders"), F.sum("_rows").alias("n_rows"))
    )
    return orders.join(items, BASKET_KEY, "left_semi").select(
        *BASKET_KEY, F.col("n_orders").cast("bigint"), F.col("n_rows").cast("bigint")
    )


def basket_rejects(lab: DataFrame, item: Column | None = None) -> DataFrame:
    """Rows left out of baskets, with why: no patient, no order time, or no item."""
    it = excluded_battery_item() if item is None else item
    reason = (
        F.when(F.col(PATIENT).isNull(), F.lit("no_patient"))
        .when(F.col(ORDERED_AT).isNull(), F.lit("no_time"))
        .when(it.isNull(), F.lit("no_item"))
    )
    return lab.withColumn("reason", reason).where(F.col("reason").isNotNull())


def basket_count(baskets_df: DataFrame) -> DataFrame:
    """One row: the number of baskets (0 for none)."""
    return baskets_df.agg(F.count(F.lit(1)).cast("bigint").alias("n_baskets"))


def order_size_histogram(lab: DataFrame) -> DataFrame:
    """Keys by their number of raw rows (repeats and item-less rows included)."""
    sizes = keyed_rows(lab).groupBy(*BASKET_KEY).agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("size").cast("bigint"), F.col("n").cast("bigint")
    )


def basket_patterns(baskets_df: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Identical baskets collapsed into (items, weight), summed map-side first."""
    g = list(group_cols or [])
    return baskets_df.groupBy(*g, "items").agg(F.count(F.lit(1)).alias("weight"))


def basket_size_histogram(baskets_df: DataFrame) -> DataFrame:
    """Baskets by their number of distinct items."""
    return baskets_df.groupBy(F.size("items").cast("bigint").alias("size")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def count_items(items: DataFrame, key: list[str] | None = None) -> DataFrame:
    """For every item, the baskets that contain it, from the items of `basket_items`.

    Repeats within a basket are removed in one shuffle, without building any basket.
    """
    distinct = items.select(*(key or BASKET_KEY), "item").distinct()
    return distinct.groupBy("item").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def item_counts(baskets_df: DataFrame) -> DataFrame:
    """For every item, the baskets that contain it, from baskets already built."""
    patterns = basket_patterns(baskets_df)
    return (
        patterns.select(F.explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(F.sum("weight").cast("bigint").alias("n"))
    )


def item_pair_counts(baskets_df: DataFrame) -> DataFrame:
    """For every pair of items ordered together, the baskets holding both.

    Pairs are emitted per distinct basket pattern, not per basket, and each pattern's
    items are distinct and bounded by the vocabulary.
    """
    patterns = basket_patterns(baskets_df).where(F.size("items") >= 2)
    firsts = patterns.select("items", "weight", F.posexplode("items").alias("pos", "item_a"))
    pairs = firsts.select(
        "item_a",
        F.explode(F.slice("items", (F.col("pos") + 2).cast("int"), (F.size("items") - F.col("pos") - 1).cast("int"))).alias("item_b"),
        "weight",
    )
    return pairs.groupBy("item_a", "item_b").agg(F.sum("weight").cast("bigint").alias("n"))


def top_items(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k items in the most baskets; ties by item in binary order; rank 1..k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top = counts.orderBy(F.desc("n"), F.asc("item")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("item")))
    return top.select(rank.cast("bigint").alias("rank"), "item", "n")


def order_month(ordered_at: Column | str = ORDERED_AT) -> Column:
    """First day of the calendar month of an order time, as a date."""
    ts = F.col(ordered_at) if isinstance(ordered_at, str) else ordered_at
    return F.trunc(F.to_date(ts), "month")
