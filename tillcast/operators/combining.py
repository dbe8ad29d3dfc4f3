"""Partial aggregation for tables where each key's rows are scattered across all files.

Sale lines are stored in load order, so each file split has a few lines from nearly every store, and
map-side aggregation becomes less effective as the number of stores grows. Instead, rows are
shuffled in compressed blocks first and aggregated once they are co-located by key.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.operators.execution import materialize
from tillcast.operators.task_sizes import bounded_tasks, count_input_splits, temporarily

CHUNK_ROWS = 1_500_000

_BUCKETS_PER_SPLIT, _MAX_BUCKETS = 4, 1024
# Over-partition so buckets rarely collide. AQE coalesces small partitions and splits large ones.
_PARTITIONS_PER_BUCKET = 4
_CODEC = "zstd"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SETTINGS = {
    "spark.sql.adaptive.enabled": True,
    # With a byte limit, Spark recomputes the batch size after every row, which dominates the
    # runtime. Batches of narrow rows are bounded by row count, and blocks by partition size.
    "spark.sql.execution.arrow.maxBytesPerBatch": (1 << 31) - 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 30_000,
}


def combine_by(
    rows: DataFrame,
    key: str,
    combine_fn: Callable[[pa.Table], pa.Table],
    schema: StructType,
    source_df: DataFrame,
) -> DataFrame:
    """Apply ``combine_fn`` to chunks of narrow rows and materialise the result.

    Each row belongs to exactly one chunk of up to about :data:`CHUNK_ROWS` rows. Rows with the same
    integer ``key`` usually share a chunk, but a hot key can span many chunks and tasks, so the
    results are partial aggregates. ``source_df`` is the table that ``rows`` is read from, and its
    size determines the number of tasks.
    """
    n_buckets = min(_BUCKETS_PER_SPLIT * count_input_splits(source_df), _MAX_BUCKETS)
    chunk_rows = CHUNK_ROWS

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_buckets(chunk, key, n_buckets)
            for chunk in _iter_chunks(batches, chunk_rows)
        )

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for _, bucket_blocks in groupby(blocks, itemgetter("bucket")):
            for chunk in _iter_chunks(
                map(_deserialize_block, bucket_blocks), chunk_rows
            ):
                yield from combine_fn(chunk).to_batches()

    blocks_df = rows.mapInArrow(
        serialize_partition, "bucket long, size long, rows binary"
    )
    shuffled_df = blocks_df.hint("rebalance", "bucket").sortWithinPartitions("bucket")
    shuffle_conf = {"spark.sql.shuffle.partitions": _PARTITIONS_PER_BUCKET * n_buckets}
    with bounded_tasks(source_df), temporarily(
        rows.sparkSession, _SETTINGS | shuffle_conf
    ):
        return materialize(shuffled_df.mapInArrow(combine_partition, schema))


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0

    def flush() -> pa.Table:
        chunk = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        return chunk

    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= chunk_rows:
            n_rows = 0
            yield flush()
    if n_rows:
        yield flush()


def _serialize_buckets(chunk: pa.Table, key: str, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition a chunk by ``key`` and return one compressed block per non-empty bucket."""
    hashes = chunk[key].fill_null(0).to_numpy().astype(np.uint64) * _HASH_MULTIPLIER
    buckets = ((hashes >> 32) * n_buckets >> 32).astype(np.int16)
    sorted_chunk = chunk.take(np.argsort(buckets, kind="stable"))
    counts = np.bincount(buckets)
    used_buckets = np.flatnonzero(counts)
    starts = np.cumsum(counts) - counts
    sizes = []
    blocks = []
    for bucket in used_buckets:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, sorted_chunk.schema) as stream:
            stream.write_table(sorted_chunk.slice(starts[bucket], counts[bucket]))
        sizes.append(sink.tell())
        blocks.append(pa.compress(sink.getvalue(), _CODEC, asbytes=True))
    return pa.record_batch({"bucket": used_buckets, "size": sizes, "rows": blocks})


def _deserialize_block(block: dict) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        pa.decompress(block["rows"], block["size"], _CODEC)
    ).read_next_batch()
