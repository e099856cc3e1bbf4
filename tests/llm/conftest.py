import pytest


@pytest.fixture(autouse=True)
def active_session(spark):
    """Ensure an active SparkSession, which is required to build Column expressions."""
