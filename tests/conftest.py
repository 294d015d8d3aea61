"""Shared fixtures: the SparkSession, sample tables, and small- and large-scale planning modes."""

import os

import pytest

from tests.messy_tracker import write_messy_tracker
from tests.support import LARGE_SCALE_SETTINGS
from trackmill.session import build_session, scoped_settings


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to catch arithmetic that depends on the session time zone.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Skip checksum and _SUCCESS files, which would dominate the thousands of tiny tables the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    """Force large-scale plans on small test data: no broadcasts, staged inputs, salted and sliced hot keys."""
    with scoped_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_plan(request):
    """Parametrize a test over the small-scale and large-scale plans."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_messy_tracker(tmp_path_factory.mktemp("messy"), seed=1)
