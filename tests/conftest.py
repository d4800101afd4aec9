import os
from functools import partial

import pytest

from skyledger.runtime.session import build_session
from skyledger.sources.store import Store
from tests import awkward, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with a half-hour offset and daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return rows.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return rows.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame for a named table from dictionaries."""
    return partial(rows.frame, spark)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "my store").create()
