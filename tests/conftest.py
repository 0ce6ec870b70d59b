"""Shared fixtures: the Spark session, sample tables and temporary output locations."""

import os
from pathlib import Path
from shutil import copytree

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.tiny_hospital import land_tiny_hospital
from wardmart import Warehouse, full_build, get_session
from wardmart.scratch import ScratchSpace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(sample_tables, tmp_path_factory):
    """Return a directory containing the smallest sample tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_tables / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def built_hospital(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("hospital")
    return full_build(
        spark, land_tiny_hospital(base_dir / "landing"), str(base_dir / "warehouse")
    )


@pytest.fixture
def hospital(spark, built_hospital, tmp_path):
    """Return a per-test copy of the warehouse built from the tiny hospital dataset."""
    return Warehouse(spark, str(copytree(built_hospital.root, tmp_path / "hospital")))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
