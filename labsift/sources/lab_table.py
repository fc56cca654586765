"""Reading the lab order table from files or a database.

A `LabSource` says where the table lives; `read_lab_table` returns it with the ten declared
columns, failing when one is missing. Filters and projections applied afterwards reach
the source: Parquet scans prune columns and push predicates, JDBC reads push them into
the database query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsift.schema import LAB_SCHEMA, TEST_NAME, check_columns


@dataclass(frozen=True)
class LabSource:
    """Where lab tables live.

    `kind` is a Spark data source name ("parquet", "orc", "jdbc", ...). For files, a data
    set name maps to `{location}/{dataset}{suffix}`; for JDBC, to the table
    `{table_prefix}{dataset}` on the database at `location` (a JDBC URL). Connection
    options, including the login, come from the caller in `options` and are never stored
    in code.
    """

    kind: str = "parquet"
    location: str = ""
    suffix: str = ".parquet"
    table_prefix: str = ""
    options: dict[str, str] = field(default_factory=dict)

    def table_ref(self, dataset: str) -> str:
        if self.kind == "jdbc":
            return f"{self.table_prefix}{dataset}"
        return f"{self.location.rstrip('/')}/{dataset}{self.suffix}"


def jdbc_options(
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
    fetch_size: int | None = None,
) -> dict[str, str]:
    """Options of a JDBC read, split into `num_partitions` ranges of a numeric, date or
    timestamp column when bounds are given."""
    # Order times have no zone; without this they would be read in the zone of the JVM.
    opts = {"url": url, "dbtable": table, "preferTimestampNTZ": "true"}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver:
        opts["driver"] = driver
    bounds = (partition_column, lower_bound, upper_bound, num_partitions)
    if any(b is not None for b in bounds):
        if not all(b is not None for b in bounds):
            raise ValueError("a split read needs partition_column, both bounds and num_partitions")
        if int(num_partitions) < 1:
            raise ValueError("num_partitions must be at least 1")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(int(num_partitions)),
        )
    if fetch_size:
        opts["fetchsize"] = str(int(fetch_size))
    return opts


def jdbc_source(
    url: str,
    table_prefix: str = "",
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
    fetch_size: int | None = None,
) -> LabSource:
    """A database source whose data set `x` is the table `{table_prefix}x`."""
    opts = jdbc_options(
        url, "", user, password, driver, partition_column, lower_bound, upper_bound, num_partitions, fetch_size
    )
    opts.pop("dbtable")
    return LabSource(kind="jdbc", location=url, table_prefix=table_prefix, options=opts)


def read_table(spark: SparkSession, source: LabSource, dataset: str) -> DataFrame:
    """Any table of a source, as stored."""
    if source.kind == "jdbc":
        opts = dict(source.options)
        opts.setdefault("url", source.location)
        opts["dbtable"] = source.table_ref(dataset)
        return spark.read.format("jdbc").options(**opts).load()
    return spark.read.format(source.kind).options(**source.options).load(source.table_ref(dataset))


def read_lab_table(spark: SparkSession, source: LabSource, dataset: str = "lab_results") -> DataFrame:
    """The lab order table with its ten declared columns and types."""
    return check_columns(read_table(spark, source, dataset), LAB_SCHEMA)


def parquet_source(folder: str) -> LabSource:
    return LabSource(kind="parquet", location=folder)


def results_for_test(lab: DataFrame, test_name: str) -> DataFrame:
    """Rows of one test, matched exactly (case and blanks matter); null never matches.

    The equality is a plain predicate, so the scan receives it: Parquet skips row groups
    by their statistics and JDBC sends it in the WHERE clause.
    """
    return lab.where(F.col(TEST_NAME) == F.lit(test_name))
