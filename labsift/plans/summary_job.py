"""The result-summary job: read a lab order table, split and classify every result, report
the ten counts and keep the unclassified rows for review.

The ten counts come from one conditional aggregate, i.e. one pass over the table. The
unclassified rows are written in a second, narrow pass, partitioned by result group so
each group lands in its own folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from labsift.operators.results import unclassified_results
from labsift.operators.summaries import result_summary
from labsift.sources.lab_table import LabSource, read_lab_table


@dataclass(frozen=True)
class SummaryOutputs:
    summary: str
    unclassified: str


def summary_outputs(output_dir: str, dataset: str) -> SummaryOutputs:
    base = f"{output_dir.rstrip('/')}/{dataset}"
    return SummaryOutputs(summary=f"{base}/result_summary", unclassified=f"{base}/unclassified")


def write_unclassified(lab: DataFrame, path: str) -> None:
    """Residual rows of class `other`, one folder per result group."""
    unclassified_results(lab).write.mode("overwrite").partitionBy("result_group").parquet(path)


def run_result_summary_job(spark: SparkSession, source: LabSource, dataset: str, output_dir: str) -> DataFrame:
    """Run the whole job and return the ten summary rows as written."""
    lab = read_lab_table(spark, source, dataset)
    out = summary_outputs(output_dir, dataset)
    result_summary(lab).coalesce(1).write.mode("overwrite").parquet(out.summary)
    write_unclassified(lab, out.unclassified)
    return spark.read.parquet(out.summary)
