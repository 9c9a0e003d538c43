import os
from pathlib import Path

import pytest

from shelfwright.session import build_session
from tests.builders import write_tables
from tests.messy_catalog import generate_messy_tables

SAMPLES = {"small": "sf0.001", "sample": "sf0.01", "large": "sf0.1"}

SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    # Fail on implicit cross joins to catch a missing join key in any job.
    "spark.sql.crossJoin.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(os.cpu_count(), SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataDirs(dict):
    """Catalog folders by name. Sample data paths are resolved lazily, only for the tests that use them."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder with the sample data")
        return str(Path(os.environ["TEST_DATA_DIR"], SAMPLES[name]))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> DataDirs:
    """Provide folders for the sample data and for small catalogs of edge cases."""
    return DataDirs(
        messy=write_tables(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
        ),
        messy_but_valid=write_tables(
            tmp_path_factory.mktemp("valid"),
            **generate_messy_tables(seed=2, valid_feed=True)
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )
