"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tabulary.session import build_session
from tests import awkward_tables
from tests.support import get_sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small tables dominated by edge cases and skewed keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the edge-case and sample data directories."""
    return request.getfixturevalue(request.param)
