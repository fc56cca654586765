import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    spark.conf.set("labsift.output.dir", str(tmp_path_factory.mktemp("out")))
    yield spark
    spark.stop()


@pytest.fixture(autouse=True)
def nothing_stays_cached(spark):
    """What one test caches doesn't show in the plans of the next."""
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def lab_df(spark):
    from labsift.schema import LAB_SCHEMA

    def make(rows):
        return spark.createDataFrame(rows, LAB_SCHEMA)

    return make


@pytest.fixture(scope="session")
def basket_rows():
    """Twenty rows in ten baskets; every row has its own order number."""
    from tests.rows import T1, T2, lab_row

    cbc, e = "CBC & Differential", "Electrolytes"
    spec = [
        ("P1", T1, [(e, "Sodium"), (e, "Potassium"), (cbc, "Hemoglobin"), (cbc, "Platelets")]),
        ("P1", T2, [(e, "Sodium"), (e, "Potassium")]),
        ("P2", T1, [(e, "Sodium"), (e, "Potassium"), ("", "Glucose")]),
        ("P3", T1, [(e, "Sodium"), (e, "Potassium"), (cbc, "Hemoglobin")]),
        ("P4", T1, [(e, "Sodium"), (e, "Sodium")]),
        ("P5", T1, [(cbc, "Hemoglobin"), (None, "Glucose")]),
        ("P6", T1, [("Urine C&S", "Urine Culture")]),
        ("P7", T1, [("", "Glucose")]),
        ("P8", T1, [(e, "Potassium")]),
        ("P9", T1, [("Cardiac Panel", "Troponin I")]),
    ]
    rows = []
    for patient, at, pairs in spec:
        for battery, test in pairs:
            rows.append(lab_row("1", test, battery, patient, at, order=str(len(rows))))
    return rows
