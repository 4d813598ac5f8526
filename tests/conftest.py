import os

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from flowlens.session import build_session, default_settings

pytest.register_assert_rewrite("tests.comparison")
# Disable Hypothesis timing checks, which are unreliable while Spark is loading the machine.
hypothesis_settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
hypothesis_settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("flowlens-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_data):
    return os.path.join(sample_data, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_data):
    return os.path.join(sample_data, "sf0.01")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as large ones do."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
