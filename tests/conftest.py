import os

import pytest
from pyspark.sql import SparkSession

from featureworks.schema import INPUT_SCHEMAS
from tests import odd_tables
from tests.support import write_input


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(set_conf):
    """Disable partition coalescing and automatic broadcast joins to get the query plans used for large data."""
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def supplied(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.TABLES.items():
        write_input(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        write_input(folder, name, [])
    return str(folder)


@pytest.fixture(params=["supplied", "odd", "empty"])
def folder(request):
    """Parametrize a test over the supplied, edge-case and empty input folders."""
    return request.getfixturevalue(request.param)
