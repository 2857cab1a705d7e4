"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing the sample warehouses."""

import os

import pytest

from callveil.session import build_session
from callveil.sinks.outputs import Outputs
from callveil.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import write_warehouse


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The sample data spans the start of DST in this zone, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task, since tasks are retried on a cluster.
    session = build_session("local[8,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample warehouses sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def large_sample(spark, samples_root):
    return Warehouse(spark, os.path.join(samples_root, "sf0.1"))


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Warehouse(spark, sample_dir)


@pytest.fixture(scope="session")
def rules(sample):
    return sample.rules()


@pytest.fixture(scope="session")
def awkward_dir(spark, sample_dir, tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), sample_dir, **awkward.tables()
    )


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))


@pytest.fixture
def warehouse(spark, sample_dir, tmp_path):
    """Return a factory that builds a warehouse from the given rows. Other tables are empty, except rules and lexicon."""
    return lambda **tables: Warehouse(
        spark, write_warehouse(tmp_path / "in", sample_dir, **tables)
    )


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session that mimics large-data plans by disabling auto broadcast joins and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session
