"""Shared test fixtures."""

import os
import uuid

import pytest

from obslake.session import get_session
from obslake.sources.catalog import create_database
from obslake.sources.tables import SCHEMAS
from tests.awkward_tables import generate_edge_case_rows, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session whose time zone has DST and a half-hour offset, to expose time-zone-dependent results."""
    session = get_session(
        "obslake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def realistic_tables():
    """Return the directory of generated tables for a mid-sized data lake."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    """Write the edge-case tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_rows().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """Write empty tables, each as a directory rather than a single file, and return their parent directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [], part="only")
    return str(data_dir)


@pytest.fixture(params=["realistic", "awkward", "empty"])
def tables(request):
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def database(spark, tmp_path):
    """Create an empty catalog database and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "warehouse"))
    return name


@pytest.fixture
def small_partitions(spark):
    """Disable AQE partition coalescing so small inputs follow the same execution path as large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
