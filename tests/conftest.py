import os
from functools import partial
from pathlib import Path

import pytest

from lapsecast.session import build_session
from tests.awkward_wallet import write_edge_case_wallet


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Beirut's DST transition skips 00:00 on the default cutoff date. Results must not depend on the time zone.
        "spark.sql.session.timeZone": "Asia/Beirut",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def shuffle_partitions(spark):
    """Yield a setter that overrides the shuffle partition count for one test, to simulate other cluster sizes."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    yield partial(spark.conf.set, config_key)
    spark.conf.set(config_key, original_value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic wallet dataset of about 700 accounts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return the path to a small wallet dataset in which nearly every row is an edge case."""
    return write_edge_case_wallet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
