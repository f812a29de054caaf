import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from docfolio import Warehouse
from docfolio.session import configure, session_builder
from tests import awkward
from tests.support import write_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone far from UTC to expose any dependence on the session time zone."""
    session = (
        session_builder("docfolio-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_database() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_database(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_database(tmp_path_factory.mktemp("awkward"), **awkward.COLLECTIONS)


@pytest.fixture(scope="session")
def empty_database(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_database(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward.COLLECTIONS, [])
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def database(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty databases."""
    return request.getfixturevalue(f"{request.param}_database")


@pytest.fixture(params=["sample", "awkward"])
def filled_database(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the non-empty databases."""
    return request.getfixturevalue(f"{request.param}_database")


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark: SparkSession, target: str) -> Warehouse:
    return Warehouse(spark, target)
