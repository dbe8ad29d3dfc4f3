import pytest


@pytest.fixture(autouse=True)
def small_batches(configure):
    """Use few shuffle partitions for speed, and small Arrow batches so groups span batches."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )
