"""A stored table that batches of rows update by key, kept as a log of folders.

Every merge writes what its batch says about each key to a folder of its own. Reading combines
the rows of a key over all folders, so batches may come in any order, and twice. Once eight
folders of about one size are there, the next merge joins them to a larger one: a row is
rewritten a few times only, and few folders are read, however many batches arrive.

`versions` has the folders in use after each merge. A merge adds one small file there as its
last step, which appears whole or not at all; a stop before it changes nothing. One merge runs
at a time.

Replaced folders stay, as a reader may still use them. `unused_folders` names those that can be
deleted. Their age doesn't tell: a folder that is in use may be the oldest one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsift.session import path_exists

#: Folders of one size that are joined.
JOINED_FOLDERS = 8

_VERSIONS = "version long, folder string, level int"


class MergeLog:
    """The table at `path` with rows of `schema`.

    `combine` makes one row per key of rows that may have several; its result for some rows and
    more rows must be that for all of them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.combine = spark, path.rstrip("/"), schema, combine

    def _in_use(self) -> tuple[int, list[tuple[str, int]]]:
        """The last version and its (folder, level); a few dozen folders at most."""
        if not path_exists(self.spark, f"{self.path}/versions"):
            return 0, []
        rows = self.spark.read.schema(_VERSIONS).parquet(f"{self.path}/versions")
        last = rows.agg(F.max("version")).first()[0] or 0
        return last, [(r["folder"], r["level"]) for r in rows.where(F.col("version") == last).collect()]

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{f}" for f in folders])

    @property
    def version(self) -> int:
        """Number of merges so far."""
        return self._in_use()[0]

    def read(self) -> DataFrame:
        """One row per key; none before the first merge."""
        return self.combine(self._rows([f for f, _ in self._in_use()[1]]))

    def merge(self, batch: DataFrame) -> None:
        """Update the table with the rows of a batch."""
        version, folders = self._in_use()
        level, joined = 0, []
        while len(same := [f for f, own in folders if own == level]) >= JOINED_FOLDERS - 1:
            joined += same
            level += 1
        new = uuid.uuid4().hex
        self.combine(self._rows(joined).unionByName(batch)).write.parquet(f"{self.path}/data/{new}")
        kept = [(version + 1, f, own) for f, own in folders if f not in joined] + [(version + 1, new, level)]
        self.spark.createDataFrame(kept, _VERSIONS).repartition(1).write.mode("append").parquet(f"{self.path}/versions")

    def unused_folders(self) -> list[str]:
        """Folders that merges replaced or that stopped merges left.

        They can be deleted while no merge runs and no reader is older than the last merge.
        """
        if not path_exists(self.spark, f"{self.path}/data"):
            return []
        files = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(f"{self.path}/data").inputFiles()
        used = {f for f, _ in self._in_use()[1]}
        return sorted({folder for folder in (f.rsplit("/", 1)[0] for f in files) if folder.rsplit("/", 1)[-1] not in used})
