import pytest


@pytest.fixture(autouse=True)
def small_arrow_batches(configure):
    """Shrink Arrow batches so groups and tiles span batch boundaries, as in a large job."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
