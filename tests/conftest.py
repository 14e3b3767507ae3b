import functools
import inspect

import pytest
from pyspark.sql import DataFrameWriter

from railgap.jobs import discover_jobs
from railgap.plans.access import inputs
from railgap.session import build_session
from tests.support import data_folder, shuffled_columns, write_tables
from tests.town import generate_town_tables


def pytest_addoption(parser):
    parser.addoption(
        "--city",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR to check the jobs on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )


@pytest.fixture(scope="session", autouse=True)
def shared_access_tables():
    """Cache the access table per data directory, since half of the jobs depend on it."""
    cached_load_access = functools.cache(inputs.load_access)
    with pytest.MonkeyPatch.context() as patch:
        for module in {inputs, *map(inspect.getmodule, discover_jobs().values())}:
            if hasattr(module, "load_access"):
                patch.setattr(module, "load_access", cached_load_access)
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def shuffled_for_writing(monkeypatch) -> set[str]:
    """Record the columns shuffled in the plan of any DataFrame written during the test."""
    column_names = set()
    original_init = DataFrameWriter.__init__

    def record_shuffled_columns(writer, df):
        column_names.update(shuffled_columns(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_shuffled_columns)
    return column_names


@pytest.fixture(scope="session")
def town(tmp_path_factory) -> str:
    """Return a small data directory with many ties, skewed data and malformed rows."""
    return write_tables(tmp_path_factory.mktemp("town"), **generate_town_tables())


@pytest.fixture(scope="session")
def nowhere(tmp_path_factory) -> str:
    """Return a data directory whose tables are all empty."""
    return write_tables(tmp_path_factory.mktemp("nowhere"))


@pytest.fixture(scope="session")
def city(request) -> str:
    """Return the sample data directory selected by ``--city``."""
    return data_folder(request.config.getoption("city", "sf0.01"))


@pytest.fixture(params=["town", "city"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)
