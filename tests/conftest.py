import os
from pathlib import Path

import pytest

from paytally import Books, build_session
from tests.messy import generate_messy_tables
from tests.support import create_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC time zone with DST to expose any shift in timezone-naive timestamps.
            "spark.sql.session.timeZone": "Europe/Helsinki",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return create_data_dir(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=4)
    )


@pytest.fixture
def books(spark, tmp_path):
    return Books(spark, str(tmp_path / "books"))
