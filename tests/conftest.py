"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from tercet.session import build_session
from tercet.sources.feeds import SCHEMAS
from tests.awkward import generate_edge_case_feeds
from tests.support import settings, write_feeds


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone with daylight saving time, since no result may depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing so queries are planned as they would be at scale."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, cluster_conf):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_feeds()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize over realistic feeds, skewed edge-case feeds with cluster-style query plans, and empty feeds."""
    if request.param == "awkward_dir":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
