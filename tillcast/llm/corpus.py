"""Helpers for reading a corpus, building row keys and checkpointing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillcast.operators.execution import materialize
from tillcast.session import apply_defaults

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_READ_BYTES = 2 << 20


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a join key from the document id and a hash of its text and any extra columns.

    The hash distinguishes rows with duplicate or null ids. The key is a struct, so joins on it are
    null-safe.
    """
    content_hash = xxhash64(text_or_empty(), *extra_columns)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def fetch_documents(
    documents: DataFrame, key: Column, lookup_keys: DataFrame
) -> DataFrame:
    """Join each ``row`` key in ``lookup_keys`` to one full matching row, in struct ``document``."""
    keyed = documents.select(key.alias("row"), struct("*").alias("document"))
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    deduplicated = keyed.withColumn("copy", row_number).filter("copy = 1").drop("copy")
    return deduplicated.join(lookup_keys.hint("merge"), "row")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and delete its shuffle files immediately.

    The shuffle files are never read again, and deleting them limits a job's peak disk usage to its
    largest step rather than the sum of all steps. As in a table scan, small checkpoint files are
    coalesced so that each task reads several.
    """
    spark = df.sparkSession
    applied_conf = apply_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        # The setting is read when a DataFrame is created, so create a new one with a projection.
        checkpointed = materialize(df.select("*"))
    finally:
        for key in applied_conf:
            spark.conf.unset(key)
    n_bytes = _get_stored_size_bytes(checkpointed)
    return checkpointed.coalesce(
        max(spark.sparkContext.defaultParallelism, n_bytes // _READ_BYTES)
    )


def _get_stored_size_bytes(df: DataFrame) -> int:
    spark = df.sparkSession
    checkpoint_dir = df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getContentSummary(path).getLength()
