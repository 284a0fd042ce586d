import os
from pathlib import Path

import pytest

from martwork.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import ALL_SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST; results must not depend on the time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("martwork-tests", spark_conf)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=1, size=900)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(ALL_SCHEMAS, ())
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize tests over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
