"""Shared streaming infrastructure: the sales file source, state directory and restart recovery."""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.execution import materialize
from tillcast.operators.task_sizes import (
    small_task_settings,
    choose_shuffle_partitions,
    temporarily,
)
from tillcast.sources.folders import exists, is_file, new_run_folder
from tillcast.sources.keyed_table import UNPARTITIONED, KeyedTable
from tillcast.sources.schemas import SCHEMAS, NoFilesError
from tillcast.sources.warehouse import Warehouse, read_table, table_path

log = logging.getLogger(__name__)

# By default, Spark silently ignores a file that is a week older than the newest one it has seen.
_NO_FILE_AGE_LIMIT = "1000000d"


@dataclass(frozen=True)
class Feed:
    """Source path, rate limit and trigger settings for incoming Parquet sales files.

    ``path`` defaults to the warehouse's sales table. With a trigger ``interval``, such as
    "5 minutes", the job runs until stopped. Otherwise it processes the available files and returns.
    """

    path: str | None = None
    files_per_batch: int = 1000
    interval: str | None = None


DEFAULT_FEED = Feed()


class SalesStream:
    """A streaming job that resumes from its checkpoint when rerun with the same ``state_folder``.

    Spark replays an unfinished micro-batch with its original batch ID, and the result tables
    commit each ID only once, which gives exactly-once semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        job: str,
        state_folder: str | None,
        feed: Feed,
    ):
        self.spark, self.feed = spark, feed
        self.folder = state_folder or new_run_folder(spark, job)
        self.warehouse = Warehouse(spark, source)

    def arriving(self) -> Warehouse:
        """Return the warehouse with sales streamed from the feed. The other tables are static."""
        path = self.feed.path or table_path(self.warehouse.folder, "factsales")
        with suppress(NoFilesError):
            read_table(self.spark, "factsales", path)
        if is_file(self.spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent, sep, name = path.rpartition("/")
            path = f"{parent}{sep}{{{name}}}"
        reader = self.spark.readStream.schema(SCHEMAS["factsales"]).options(
            maxFilesPerTrigger=self.feed.files_per_batch, maxFileAge=_NO_FILE_AGE_LIMIT
        )
        return self.warehouse.with_sales(reader.parquet(path))

    def has_history(self) -> bool:
        """Return whether the warehouse's sales table has any data files to fit a model on."""
        try:
            self.warehouse.table("factsales")
        except NoFilesError:
            return False
        return True

    def postponed(self, schema: str) -> DataFrame:
        """Warn that the feed is not consumed until a model exists, and return an empty result."""
        log.warning(
            "%s takes no lines until there are sales to fit a model on", self.folder
        )
        return self.spark.createDataFrame([], schema)

    def table(
        self, name: str, keys: Sequence[str], partition: str = UNPARTITIONED
    ) -> KeyedTable:
        """Return a result table in the job's state directory."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", keys, partition)

    def run(
        self, stream_df: DataFrame, on_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Run the query, calling ``on_batch`` with each micro-batch's updated rows and batch ID.

        If no files have arrived yet, ``on_batch`` is called once with an empty batch so that
        the job's tables are created.
        """
        # Spark commits its state only if the batch is fully consumed, so materialize it even
        # when it is a replay that the tables have already committed.
        self._for_each_batch(
            stream_df, lambda df, batch_id: on_batch(materialize(df), batch_id)
        )

    def run_on_lines(self, on_batch: Callable[[Warehouse, str], None]) -> None:
        """Like :meth:`run`, but pass ``on_batch`` a warehouse whose sales are the micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            shuffle_conf = {
                "spark.sql.shuffle.partitions": choose_shuffle_partitions(batch_df)
            }
            with temporarily(batch_df.sparkSession, shuffle_conf):
                on_batch(self.warehouse.with_sales(batch_df), batch_id)

        with temporarily(self.spark, small_task_settings(self.spark)):
            self._for_each_batch(self.arriving().sale_lines, process_batch)

    def _for_each_batch(
        self, stream_df: DataFrame, on_batch: Callable[[DataFrame, str], None]
    ) -> None:
        interval = self.feed.interval
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(lambda df, epoch_id: on_batch(df, f"batch {epoch_id}"))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not exists(self.spark, f"{self.folder}/checkpoint/offsets/0"):
            on_batch(self.spark.createDataFrame([], stream_df.schema), "nothing yet")
