"""Shared fixtures for the Spark session and fleet datasets."""

import shutil
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward_fleet
from tests.support import TINY_SEGMENTS_CONF, get_sample_dir, write_fleet
from wearline.session import build_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        "wearline-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture
def tiny_segments(spark: SparkSession) -> Iterator[None]:
    with settings(spark, TINY_SEGMENTS_CONF):
        yield


def _write_fleet_with_networks(
    tmp_path_factory: pytest.TempPathFactory, **tables: list[tuple]
) -> str:
    data_dir = write_fleet(tmp_path_factory.mktemp("fleet"), networks=None, **tables)
    shutil.copyfile(
        f"{get_sample_dir('sf0.001')}/networks.parquet", f"{data_dir}/networks.parquet"
    )
    return data_dir


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_fleet_with_networks(
        tmp_path_factory, **awkward_fleet.generate_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_fleet_with_networks(tmp_path_factory)


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_dir("sf0.01")
