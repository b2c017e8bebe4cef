import os
from pathlib import Path

import pytest

from rowlog.operators.timeline import HOT_KEY_ROWS_SETTING
from rowlog.session import local_session, session_settings
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Allow one retry per task, since a cluster also retries failed tasks.
        "spark.master": "local[4, 2]",
        # A time zone with DST exposes arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    }
    session = local_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return str(samples_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples_root):
    return str(samples_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    return write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    return write_empty_tables(sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_slices(spark):
    """Lower the hot key threshold to a few rows."""
    settings = {HOT_KEY_ROWS_SETTING: "3", "spark.sql.shuffle.partitions": "16"}
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize over sample tables, edge-case tables with hot key splitting, and empty tables."""
    if request.param == "odd":
        request.getfixturevalue("small_slices")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def log_dir(tmp_path):
    folder = tmp_path / "log"
    folder.mkdir()
    return str(folder)
