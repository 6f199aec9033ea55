import os

import pytest

from gistmill.cluster.session import build_session
from tests.brute_force.data import ReferenceDataset
from tests.odd_tables import write_edge_case_tables

SPARK_CONF = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}


@pytest.fixture(scope="session")
def spark():
    session = build_session("gistmill-tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Generate a small dataset of edge-case tables."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return ReferenceDataset(data_dir)


def _load_sample_dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return ReferenceDataset(os.path.join(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample():
    return _load_sample_dataset("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return _load_sample_dataset("sf0.1")
