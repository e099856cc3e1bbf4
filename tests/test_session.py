import pytest

from tapstand.session import shuffle_partitions, size_shuffle_partitions, tune_session
from tapstand.sources.tables import read_input

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's defaults for the settings under test."""
    session = spark.newSession()
    session.conf.unset(METHOD_LIMIT)
    session.conf.unset("spark.sql.shuffle.partitions")
    return session


def test_read_input_does_not_modify_session_config(untuned, single_dir):
    original_conf = untuned.conf.getAll
    read_input(untuned, single_dir, "train_values")
    assert untuned.conf.getAll == original_conf


def test_tune_session_preserves_user_overrides(untuned):
    tune_session(untuned)
    assert untuned.conf.get(METHOD_LIMIT) == "8000"
    untuned.conf.set(METHOD_LIMIT, "12345")
    tune_session(untuned)
    assert untuned.conf.get(METHOD_LIMIT) == "12345"


@pytest.mark.parametrize(
    "stored_bytes, expected", [(0, 4), (2**35, 1024), (10**14, 100_000)]
)
def test_shuffle_partitions_are_set_once_from_input_size(
    untuned, stored_bytes, expected
):
    size_shuffle_partitions(untuned, stored_bytes)
    size_shuffle_partitions(untuned, 2**40)
    assert shuffle_partitions(untuned) == expected
