import pytest

from swipelens.session import settings


@pytest.fixture
def tiny_batches(spark):
    """Use small Arrow batches so that groups and chunks span batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield
