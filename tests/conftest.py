import os
from pathlib import Path

import pytest

from factweave.plans.joins import UNFILTERED_BYTES_SETTING
from factweave.plans.ordering import HOT_GROUP_ROWS_SETTING
from factweave.search.matching import BROADCAST_BYTES_SETTING
from factweave.session import configure, get_session
from tests.support.graphs import build_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """A session that forces large-scale code paths on tiny tables and uses an unusual time zone."""
    session = configure(spark.newSession())
    settings = {
        HOT_GROUP_ROWS_SETTING: "3",
        BROADCAST_BYTES_SETTING: "0",
        UNFILTERED_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def graph(spark):
    return build_snapshot(spark).named()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
