"""Landing the lab order table as a table partitioned by order month.

The write replaces the whole table (static overwrite), so a rerun after a stop replaces
what an earlier attempt wrote instead of adding to it; the commit protocol only exposes
completed files. Partitioning by month lets later reads of a period prune to its folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsift.operators.baskets import order_month
from labsift.schema import LAB_COLUMNS

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"

#: Months that a task writes side by side; only the rows of further months are sorted first.
OPEN_MONTHS = 60

#: Bytes of a month that a task holds, encoded, before it writes them out.
ROW_GROUP_BYTES = 16 << 20

#: Bytes of a column's distinct values up to which an open file keeps a dictionary of them.
DICTIONARY_BYTES = 128 << 10


def with_order_month(lab: DataFrame) -> DataFrame:
    return lab.select(*LAB_COLUMNS, order_month().alias("order_month"))


def land_lab_results(
    lab: DataFrame,
    path: str | None = None,
    table_name: str | None = None,
    max_records_per_file: int = 5_000_000,
) -> DataFrame:
    """Write every row (repeats kept), partitioned by `order_month`; returns the landed table.

    With `table_name` alone the catalog manages the table and its files; with `path` the
    files are there, registered under `table_name` if that is given, too.
    """
    if not (path or table_name):
        raise ValueError("a landed table needs a path or a name")
    spark: SparkSession = lab.sparkSession
    rows = with_order_month(lab)
    # No shuffle: each task writes the months it holds. Rows arrive roughly in order
    # time, so a task touches few months; the record cap bounds file sizes instead of
    # sending a whole month through one task. By default, Spark sorts all rows of a task by
    # month in memory; with a file open for each month, it holds only encoded row groups.
    writer = (
        rows.write.mode("overwrite")
        .partitionBy("order_month")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.dictionary.page.size", DICTIONARY_BYTES)
        .format("parquet")
    )
    open_files = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, OPEN_MONTHS)
    try:
        if table_name:
            (writer.option("path", path) if path else writer).saveAsTable(table_name)
        else:
            writer.save(path)
    finally:
        spark.conf.set(OPEN_FILES_CONF, open_files)
    landed = spark.table(table_name) if table_name else spark.read.schema(rows.schema).parquet(path)
    return landed.select(*LAB_COLUMNS, F.col("order_month").cast("date").alias("order_month"))
