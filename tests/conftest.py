import os
from pathlib import Path

import pytest

from tapstand.session import build_session, temporary_settings
from tests import sample_tables
from tests.support import LARGE_DATA_CONF, table


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Tests rerun the same plans on few rows, so reuse generated code and use small buffers.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return sample_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), sample_tables.awkward()
    )


@pytest.fixture(scope="session")
def single_dir(tmp_path_factory):
    return sample_tables.write_tables(
        tmp_path_factory.mktemp("single"), sample_tables.single()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return sample_tables.write_tables(
        tmp_path_factory.mktemp("empty"), sample_tables.empty()
    )


@pytest.fixture(scope="session")
def pumps(spark):
    """Eight synthetic water points with a tie, nulls, placeholder zeros and values on bin edges."""
    return table(
        spark,
        "id long, installer string, population long, construction_year long, "
        "date_recorded string, permit boolean, status string",
        (1, "b", 0, 0, "2011-03-14", True, "functional"),
        (2, "b", 100, 2000, "2013-01-02", None, "non functional"),
        (3, "a", 101, 2014, "2013-06-30", False, "functional"),
        (4, "a", 500, 1912, "2012-02-29", True, "functional needs repair"),
        (5, "Z", 2000, 1911, "2012-12-31", True, "non functional"),
        (6, None, 10000, 2012, "2012-01-01", None, "functional"),
        (7, "c", 10001, 1990, "not-a-date", False, None),
        (8, None, None, None, "2011-07-07", True, "functional"),
    )
