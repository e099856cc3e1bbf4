"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tapstand import catalog
from tapstand.plans.inputs import WaterPoints
from tapstand.plans.inputs_sql import LEFT_MERGED
from tapstand.schema import STATUSES
from tapstand.session import temporary_settings
from tests.sample_tables import form, label, write_tables
from tests.support import LARGE_DATA_CONF, assert_matches_sql

JOBS = catalog.discover_jobs()


def _get_job_sql(name):
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), f"{name.upper()}_SQL", None)


SQL_BY_JOB = {name: sql for name in JOBS if (sql := _get_job_sql(name))}

CASES = {
    "sample_tables": ("medium_dir", {}),
    "awkward_rows": ("awkward_dir", {}),
    "awkward_rows_as_if_large": ("awkward_dir", LARGE_DATA_CONF),
    "one_row": ("single_dir", {}),
    "no_rows": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark):
    """Run the selected comparisons concurrently for speed and return completed futures by job."""
    fixture_name, settings = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]

    def compare(name):
        assert_matches_sql(JOBS[name](spark, data_dir), SQL_BY_JOB[name], data_dir)

    with temporary_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        selected_jobs = {item.callspec.params["name"] for item in tests}
        return {name: pool.submit(compare, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write skewed tables with one hot key in the forms and a different one in the labels."""
    forms = [form(i, management=f"kind {i % 3}") for i in range(200)]
    labels = [label(i, STATUSES[i % 3]) for i in range(1, 200)]
    tables = {
        "train_values": forms + [forms[1]] * 150_000,
        "train_labels": labels + [labels[7]] * 150_000,
    }
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


@pytest.mark.parametrize("name", ["status_scorecard", "missing_report", "preview"])
def test_job_matches_reference_sql_on_skewed_data(spark, as_if_large, hot_dir, name):
    assert_matches_sql(JOBS[name](spark, hot_dir), SQL_BY_JOB[name], hot_dir)


def test_hot_ids_are_detected_and_join_preserves_row_counts(
    spark, as_if_large, hot_dir
):
    points = WaterPoints(spark, hot_dir)
    assert points.hot_ids == ([1], [8])
    counts_sql = f"SELECT id, count(*) AS count FROM {LEFT_MERGED} GROUP BY id"
    assert_matches_sql(points.merged("left").groupBy("id").count(), counts_sql, hot_dir)
