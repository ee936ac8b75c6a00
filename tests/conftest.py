from pathlib import Path

import pytest

from tallyshelf.session import build_session
from tests.helpers import LandingZone, get_sample_data_dir, settings
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # This time zone has a DST gap on 2025-03-09, which must not affect wall-clock times.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(get_sample_data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    """Copy the sample tables, injecting nulls throughout, duplicate rows and skewed keys."""
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(sample_dir), dirty_dir)
    return str(dirty_dir)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    """Provide an empty landing zone for the test to populate."""
    return LandingZone(tmp_path / "landed")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
