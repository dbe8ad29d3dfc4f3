"""Exact substring deduplication using bucketed suffix sorting.

Spark partitions suffixes into buckets by anchor. Tasks sort the suffixes in each bucket, using a
difference cover to compare long common prefixes. Adjacent suffixes that match over the whole
window are duplicates. The result is exact, and three optimizations limit the cost:

- Only run keys are shuffled at first. A run that is alone in its bucket has no duplicates, so its
  text is never shuffled.
- Identical runs are counted, with map-side pre-aggregation, and only one representative is sorted.
- Skewed buckets that are still too large for a task (e.g. from a passage in a third of all
  documents) are repartitioned by longer anchors. The final pass uses the whole window as the anchor.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_set, lit, struct

from tillcast.llm.anchors import SuffixRuns, split_into_anchor_runs
from tillcast.llm.corpus import checkpoint, row_key
from tillcast.llm.groups import map_groups, with_group_aggregates
from tillcast.llm.suffix_sorting import MIN_DEPTH, SuffixSorter
from tillcast.llm.text_blocks import (
    TextBlock,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    to_utf8_bytes,
)

WINDOW = 400
BUCKET_BYTES = 1 << 17

_ROW_KEY_FIELD = "row struct<doc_id: long, content: long>"
_DIGEST_BYTES = 16
_STRIDES_PER_BATCH = 16
_SEGMENTS_PER_BATCH = 8192


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as
    ``(start, end)`` byte offsets, and the ``kept`` bytes. Span boundaries may split a multi-byte
    character. All occurrences are removed, including overlapping ones and those within a single
    document. Matches never cross document boundaries.

    Null text is treated as empty, and texts shorter than the window are unchanged. Duplicate rows
    count as repeats of each other. IDs may be null or non-unique. Empty input yields empty output.
    """
    if window < MIN_DEPTH:
        raise ValueError(f"The window must have at least {MIN_DEPTH} bytes")
    texts = documents.select(
        row_key().alias("row"), to_utf8_bytes("text").alias("bytes")
    )
    spans = _find_repeated_spans(texts, window, bucket_bytes)
    sorted_spans = array_sort(collect_set(struct("start", "end")))
    texts_with_spans = texts.join(
        spans.groupBy("row").agg(sorted_spans.alias("spans")), "row", "left"
    )
    return texts_with_spans.mapInArrow(
        partial(map, _remove_spans),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows."""
    segments = texts.withColumn("origin", lit(0).cast("long"))
    span_dfs = []
    for anchor_bytes in (window // 4, window - window // 12, window):
        all_runs = checkpoint(_split_into_runs(segments, window, anchor_bytes))
        runs = _find_colliding_runs(all_runs.filter("weight > 0"))
        for duplicate_runs in all_runs.filter("weight = 0"), runs.filter(
            "n_copies > 1"
        ):
            span_dfs.append(duplicate_runs.select("row", "start", "end"))

        # With full-window anchors, distinct windows share a bucket only on a hash collision.
        is_oversized = (col("bucket_bytes") > bucket_bytes) & lit(anchor_bytes < window)
        segments = checkpoint(
            _fetch_run_text(
                segments,
                _find_unresolved_runs(runs).withColumn("crowded", is_oversized),
            )
        )
        sortable = segments.filter(~col("crowded"))
        find_repeats = partial(_find_repeats_in_buckets, window=window)
        span_dfs.append(
            map_groups(
                sortable,
                "anchor",
                find_repeats,
                f"{_ROW_KEY_FIELD}, start long, end long",
            )
        )
        segments = segments.filter("crowded").select("row", "origin", "bytes")
        if segments.isEmpty():
            break
    return checkpoint(reduce(DataFrame.union, span_dfs))


def _split_into_runs(segments: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = TextBlock.of(batch["bytes"])
            for strides in batched(
                split_into_anchor_runs(block, window, anchor_bytes), _STRIDES_PER_BATCH
            ):
                yield _runs_to_record_batch(
                    SuffixRuns(*map(np.concatenate, zip(*strides))),
                    batch,
                    block,
                    window,
                )

    numeric_fields = (
        "origin long, start long, end long, anchor long, n_anchors long, weight long"
    )
    return segments.mapInArrow(
        split_batches, f"{_ROW_KEY_FIELD}, {numeric_fields}, digest binary"
    )


def _runs_to_record_batch(
    runs: SuffixRuns, segments: pa.RecordBatch, block: TextBlock, window: int
) -> pa.RecordBatch:
    """Convert runs to rows with their byte range in the document and a digest of those bytes.

    Among identical runs, the first has the occurrence count as its ``weight`` and the rest have 0.
    Contiguous zero-weight runs, as found throughout periodic text, are merged into a single row.
    """
    data = memoryview(block.data)
    digests = [
        hashlib.sha256(data[start : end + window - 1]).digest()[:_DIGEST_BYTES]
        for start, end in zip(runs.starts.tolist(), runs.ends.tolist())
    ]
    digests = pa.array(digests, pa.binary())
    _, first_indices, _, counts = np.unique_all(digests.dictionary_encode().indices)
    weights = np.zeros(len(digests), np.int64)
    weights[first_indices] = counts
    is_boundary = np.ones(len(digests) + 1, bool)
    is_boundary[1:-1] = (weights[:-1] + weights[1:] > 0) | (
        runs.ends[:-1] < runs.starts[1:]
    )
    is_group_start = is_boundary[:-1]
    is_group_end = is_boundary[1:]

    segment_indices = runs.owners[is_group_start]
    origins = segments["origin"].to_numpy()[segment_indices]
    shift = origins - block.offsets[segment_indices]
    return pa.record_batch(
        {
            "row": segments["row"].take(segment_indices),
            "origin": origins,
            "start": runs.starts[is_group_start] + shift,
            "end": runs.ends[is_group_end] + window - 1 + shift,
            "anchor": runs.anchors[is_group_start],
            "n_anchors": runs.n_anchors[is_group_start],
            "weight": weights[is_group_start],
            "digest": digests.filter(is_group_start),
        }
    )


def _find_colliding_runs(runs: DataFrame) -> DataFrame:
    """Return runs that share a bucket, with an exact-copy count and a first-occurrence flag."""
    run_key = ["row", "start"]
    n_anchors = col("n_anchors") * col("weight")
    with_anchor_counts = with_group_aggregates(
        runs, "anchor", run_key, company=(F.sum, n_anchors)
    )
    colliding_runs = checkpoint(
        with_anchor_counts.filter("company > 1").drop("company")
    )
    copy_aggs = {"n_copies": (F.sum, "weight"), "first": (F.min, struct(*run_key))}
    with_copy_counts = with_group_aggregates(
        colliding_runs, "digest", run_key, **copy_aggs
    )
    is_first = col("first") == struct(*run_key)
    return checkpoint(with_copy_counts.withColumn("first", is_first).drop("digest"))


def _find_unresolved_runs(runs: DataFrame) -> DataFrame:
    """Return deduplicated runs from buckets where a run with no exact copy may still match another."""
    with_bucket_stats = with_group_aggregates(
        runs.filter("first"),
        "anchor",
        ["row", "start"],
        company=(F.sum, "n_anchors"),
        fewest_copies=(F.min, "n_copies"),
        bucket_bytes=(F.sum, col("end") - col("start")),
    )
    return with_bucket_stats.filter("company > 1 AND fewest_copies = 1")


def _fetch_run_text(segments: DataFrame, runs: DataFrame) -> DataFrame:
    """Join runs to their source segments and extract each run's text as a new segment."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = TextBlock.of(batch["bytes"])
            spans = batch["wanted"].flatten()
            parent_indices, data = batch["wanted"].value_parent_indices(), memoryview(
                block.data
            )
            for offset in range(0, len(spans), _SEGMENTS_PER_BATCH):
                starts, ends, anchors, is_oversized = spans.slice(
                    offset, _SEGMENTS_PER_BATCH
                ).flatten()
                segment_indices = parent_indices.slice(
                    offset, _SEGMENTS_PER_BATCH
                ).to_numpy()
                shift = (
                    block.offsets[segment_indices]
                    - batch["origin"].to_numpy()[segment_indices]
                )
                byte_ranges = zip(starts.to_numpy() + shift, ends.to_numpy() + shift)
                texts = pa.array(
                    [bytes(data[start:end]) for start, end in byte_ranges], pa.binary()
                )
                yield pa.record_batch(
                    [
                        batch["row"].take(segment_indices),
                        starts,
                        anchors,
                        is_oversized,
                        texts,
                    ],
                    ["row", "origin", "anchor", "crowded", "bytes"],
                )

    spans_agg = collect_set(struct("start", "end", "anchor", "crowded")).alias("wanted")
    spans_by_segment = runs.groupBy("row", "origin").agg(spans_agg)
    return segments.join(spans_by_segment.hint("merge"), ["row", "origin"]).mapInArrow(
        slice_segments,
        f"{_ROW_KEY_FIELD}, origin long, anchor long, crowded boolean, bytes binary",
    )


def _find_repeats_in_buckets(
    segments: pa.RecordBatch, _: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return the spans of repeated windows in a batch of complete buckets."""
    block = TextBlock.of(segments["bytes"])
    suffixes = concat_ranges(block.offsets[:-1], np.diff(block.offsets) - window + 1)
    repeated = SuffixSorter(block.data, window).repeated(suffixes)
    first_suffixes = repeated[np.diff(repeated, prepend=-2) > 1]
    last_suffixes = repeated[np.diff(repeated, append=len(block.data)) > 1]
    segment_indices = np.searchsorted(block.offsets, first_suffixes, "right") - 1
    shift = (
        segments["origin"].to_numpy()[segment_indices] - block.offsets[segment_indices]
    )
    return pa.record_batch(
        [
            segments["row"].take(segment_indices),
            first_suffixes + shift,
            last_suffixes + window + shift,
        ],
        ["row", "start", "end"],
    )


def _remove_spans(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's sorted spans where they overlap or touch, then remove those bytes."""
    block = TextBlock.of(documents["bytes"])
    doc_indices = documents["spans"].value_parent_indices().to_numpy()
    starts, ends = (
        field.to_numpy() for field in documents["spans"].flatten().flatten()
    )
    base_offsets = block.offsets[doc_indices]
    running_max_end = np.maximum.accumulate(ends + base_offsets) - base_offsets
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (doc_indices[1:] != doc_indices[:-1]) | (
        starts[1:] > running_max_end[:-1]
    )
    doc_indices = doc_indices[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = running_max_end[is_boundary[1:]]

    span_offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1))
    split_points = (
        np.column_stack([starts, ends]) + block.offsets[doc_indices, None]
    ).ravel()
    deduplicated = TextBlock(
        np.concatenate(np.split(block.data, split_points)[::2]),
        block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    return pa.record_batch(
        {
            "doc_id": documents["row"].field("doc_id"),
            "n_bytes": np.diff(block.offsets),
            "removed": list_array(span_offsets, struct_array(start=starts, end=ends)),
            "kept": deduplicated.to_arrow().cast(pa.binary()),
        }
    )
