import os
from pathlib import Path

import pytest

from kithstars.session import start_session
from tests.scale import as_if_huge


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def huge(spark):
    """Run a test with settings that simulate large, skewed input."""
    with as_if_huge(spark):
        yield


@pytest.fixture
def shared_folder(spark, tmp_path):
    """Provide an empty checkpoint directory for a single test."""
    previous_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoint_dir = tmp_path / "shared"
    checkpoint_dir.mkdir()
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
    yield checkpoint_dir
    spark.conf.set("spark.checkpoint.dir", previous_dir)
