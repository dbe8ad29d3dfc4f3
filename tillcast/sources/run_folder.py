"""Output directory for a single job run."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.csv_files import write_csv
from tillcast.sources.folders import new_run_folder

log = logging.getLogger(__name__)


class RunFolder:
    """A unique directory, named with the run's start time, that isolates the run's output.

    Each method writes one table and returns a DataFrame read back from the written files.
    """

    def __init__(self, spark: SparkSession, job: str, output_root: str | None = None):
        self.path = new_run_folder(spark, job, output_root)
        log.info("%s writes to %s", job, self.path)

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        return write_csv(df, f"{self.path}/{name}")

    def parquet(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
