import os

import pytest

from tests.awkward import write_edge_case_tables, write_empty_tables
from vacantia.session import create_session

# The test tables are tiny, so the optimising JIT compiler would only add CPU overhead.
JVM_OPTIONS = ("-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a zone far from UTC with daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    root_dir = os.environ.get("TEST_DATA_DIR")
    if not root_dir:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(root_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(output_dir)
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(output_dir)
    return output_dir


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def tables(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
