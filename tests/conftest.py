import os
from pathlib import Path

import pytest

from starkeep import Store, build_session
from tests import shop


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose hidden UTC assumptions.
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        # Allow extra stage retries: one test loses shuffle output far more often than a cluster.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small dataset with nulls, duplicates, hot keys and orphaned foreign keys."""
    return shop.write_tables(
        tmp_path_factory.mktemp("odd"), **shop.make_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def store_of(spark, tmp_path_factory):
    """Return a factory for plain-directory stores with the given rows; other tables are empty."""
    return lambda **tables: Store(
        spark, shop.write_tables(tmp_path_factory.mktemp("data"), **tables)
    )
