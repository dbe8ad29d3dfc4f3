import gc

import pytest

from tests.llm.corpora import sorted_rows
from tillcast.llm import jobs


def simulate_executor_loss(spark) -> None:
    """Unregister the executor's shuffle outputs and drop its cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicates,
        jobs.repeated_passages,
        jobs.exact_duplicates,
        jobs.source_mix,
        jobs.packed_pieces,
    ],
)
def test_result_survives_executor_loss(spark, small, job):
    result = job(spark, small)
    expected = sorted_rows(result.collect())
    # GC lets Spark clean up unreferenced checkpoints. The result's checkpoints must be retained.
    gc.collect()
    spark._jvm.System.gc()
    simulate_executor_loss(spark)
    assert expected and sorted_rows(result.collect()) == expected
