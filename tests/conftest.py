import os

import pytest
from pyspark.sql import SparkSession

from panelcast import get_session
from tests import made_up
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("local[*]", options)


def get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data set {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def steady_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("steady"), **made_up.make_known_signal_tables()
    )


@pytest.fixture(scope="session")
def unsold_data(tmp_path_factory) -> str:
    """A dataset with two forecast targets and all other tables empty."""
    return write_tables(
        tmp_path_factory.mktemp("unsold"), forecast_targets=[(1, 1, 10), (2, 2, 20)]
    )
