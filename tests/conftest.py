import os
import uuid

import pytest
from pyspark.sql import SparkSession

from sightlake.plans.classify import DetectionSettings
from sightlake.sources.models import build_color_key_detector
from sightlake.sources.warehouse import TableNames, Warehouse
from tests.support import media, odd_rows, rows

# The tests run thousands of tiny jobs, so startup overhead dominates their runtime.
SHORT_JOB_SETTINGS = {
    "spark.default.parallelism": "3",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SHORT_JOB_SETTINGS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def configure(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def data_dir(tables_root, tmp_path_factory):
    """Return the path to a copy of the sf0.01 tables with edge-case rows added to each."""
    folder = tmp_path_factory.mktemp("tables")
    odd_rows.copy_tables_with_edge_cases(os.path.join(tables_root, "sf0.01"), folder)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    names = TableNames(database=f"test_{uuid.uuid4().hex}")
    return Warehouse.open(spark, str(tmp_path / "ware house"), names)


@pytest.fixture(scope="session")
def settings(spark):
    classes_df = rows.make_df(spark, media.CLASSES, media.CLASS_SCHEMA)
    return DetectionSettings(build_color_key_detector(classes_df), clock=rows.TIMESTAMP)
