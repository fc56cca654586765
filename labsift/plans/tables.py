"""Reading a folder of tables: the lab order table and the mining exports beside it."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession

from labsift.sources.lab_table import parquet_source, read_lab_table, read_table

LAB_TABLE = "lab_results"


def lab(spark: SparkSession, folder: str, dataset: str = LAB_TABLE) -> DataFrame:
    """The lab order table of a folder, with its declared schema."""
    return read_lab_table(spark, parquet_source(folder), dataset)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Another table of the folder, as stored."""
    return read_table(spark, parquet_source(folder), name)


def dataset_label(folder: str) -> str:
    """A name for the data set held in a folder: its last path part and a hash of its path."""
    path = folder.rstrip("/")
    return f"{os.path.basename(path) or 'data'}-{zlib.crc32(path.encode()):08x}"
