import os
from dataclasses import replace
from pathlib import Path

import pytest

from stakebook.session import create_spark_session
from stakebook.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny queries, for which the JVM's optimising compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Retry failed tasks, as on a cluster.
    session = create_spark_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory):
    """Return the input directories for the ordinary, edge-case and empty datasets."""
    edge_case_tables = generate_edge_case_tables(seed=1)
    return {
        "ordinary": str(data_root / "sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(edge_case_tables, [])
        ),
    }


@pytest.fixture
def warehouse(spark):
    return replace(Warehouse.sandbox(spark), buckets=3)


@pytest.fixture
def cluster(spark):
    """Return a session that mimics cluster-scale plans by disabling auto broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
