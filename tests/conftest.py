import os

import pytest

from nextoffer import build_session
from nextoffer.operators.joins import BROADCAST_LIMIT_SETTING

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving exposes any step that treats naive timestamps as instants.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small tables are partitioned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def nothing_broadcast(configure):
    """Treat every lookup table as too large to broadcast."""
    configure(BROADCAST_LIMIT_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
