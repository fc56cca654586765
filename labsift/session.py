"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "labsift.output.dir"


def build_session(master: str | None = None, app_name: str = "labsift", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Settings the cluster already has (master, checkpoint folder, partitions) are kept;
    keyword arguments override or add to them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if (master or "").startswith("local"):
        # Local mode runs everything in the driver JVM.
        defaults["spark.driver.memory"] = "8g"
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The reliable checkpoint folder of the session.

    The cluster names a shared folder in `spark.checkpoint.dir`; that setting wins. Only
    when it is unset (a local test session) is `fallback` used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not configured:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Folder for written tables and reports.

    `labsift.output.dir` when set, else a folder beside the session's checkpoints, which
    the cluster places on shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/labsift"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on the file system that Spark finds it on."""
    try:
        # Resolving a file source checks that its path exists; nothing is read.
        spark.read.format("text").load(path)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise
