"""Exact integer sets stored as sparse bitmaps: one row per owner key instead of one per integer.

A row holds ``words``, the indices of 64-integer ranges, and ``bits``, the bitmask of each. Its
``size`` is the set's cardinality. An owner may have any number of rows, and they may overlap.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tillcast.operators.aggregates import (
    bitmap_bit,
    bitmap_word,
    count_distinct_bits,
    sum_by,
)

SET_COLUMNS = {"words": "array<long>", "bits": "array<long>", "size": "long"}
CROWDED_WORDS = 100_000
# A prime, so that numbers which differ only in their high bits still spread over the slots.
PAGE_SLOTS = 1_048_573

_MIN_TASK_WORDS, _MAX_TASK_WORDS = 20_000, 500_000
# In an array, a word takes far less memory than as a row of an aggregation.
_MAX_ARRAY_WORDS = 1_000_000
# A page is a range of 1,024 consecutive words.
_PAGE_BITS = 10


def build_bitmaps(lists: pa.ListArray) -> dict[str, pa.Array]:
    """Encode each list of integers as a bitmap, ignoring nulls. For use on executors."""
    numbers = lists.flatten()
    rows = (
        lists.value_parent_indices()
        .filter(numbers.is_valid())
        .to_numpy()
        .astype(np.int64)
    )
    numbers = numbers.drop_null().to_numpy().astype(np.int64)
    words = pa.array(numbers >> 6).dictionary_encode()
    n_words = max(len(words.dictionary), 1)
    # Pack row, word and bit into one integer, which sorts far faster than three keys.
    packed_keys = np.sort(
        (rows * n_words + words.indices.to_numpy()) << 6 | numbers & 63
    )
    word_starts = np.flatnonzero(np.diff(packed_keys >> 6, prepend=-1))
    bits = np.bitwise_or.reduceat(1 << (packed_keys & 63), word_starts)
    rows, word_codes = np.divmod(packed_keys[word_starts] >> 6, n_words)
    return _pack_words(len(lists), rows, words.dictionary.to_numpy()[word_codes], bits)


def singleton_set(number: Column) -> list[Column]:
    """Return the set columns for a single integer, which must not be null."""
    return word_to_set(bitmap_word(number), bitmap_bit(number))


def word_to_set(
    word: Column | str = "word", bits: Column | str = "bits"
) -> list[Column]:
    """Return the set columns for a single bitmap word."""
    size = bit_count(bits).cast("long")
    return [array(word).alias("words"), array(bits).alias("bits"), size.alias("size")]


def explode_words() -> Column:
    """Explode a set into one row per ``word``, with its ``bits``."""
    return inline(arrays_zip("words", "bits")).alias("word", "bits")


def page_of_word() -> Column:
    return shiftright("word", _PAGE_BITS).alias("page")


def prune_to_matching_pages(sets: DataFrame, other_sets: DataFrame) -> DataFrame:
    """Prune ``sets`` to the pages that occur in ``other_sets``, allowing a few false positives.

    Pages are hashed into a fixed number of slots, so the mask sent to the tasks stays small.
    """
    pages = other_sets.select(explode("words").alias("word")).select(page_of_word())
    slots = (
        pages.select(pmod("page", lit(PAGE_SLOTS))).distinct().toArrow()[0].to_numpy()
    )
    mask = np.packbits(np.bincount(slots, minlength=PAGE_SLOTS))
    n_slots = PAGE_SLOTS

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_used = np.unpackbits(mask).view(bool)
        for batch in batches:
            rows, words, bits = _flatten_words(batch)
            is_match = is_used[(words >> _PAGE_BITS) % n_slots]
            yield _replace_words(batch, rows[is_match], words[is_match], bits[is_match])

    return sets.mapInArrow(prune_batches, sets.schema).filter("size > 0")


def union_sets(
    sets: DataFrame, owners: Sequence[str], exclude: DataFrame | None = None
) -> DataFrame:
    """Union each owner's sets and subtract those in ``exclude``, giving a row per owner and ``page``.

    Sparse values take a word each, so the sets are merged as arrays and never as rows of words.
    """
    rows = sets.select(*owners, *SET_COLUMNS, lit(False).alias("_less"))
    keys = [*owners, "page"]
    if exclude is not None:
        rows = rows.union(exclude.select(*owners, *SET_COLUMNS, lit(True)))
    ordered = _gathered(rows, owners, _MAX_ARRAY_WORDS)[0].sortWithinPartitions(
        *keys, "_less"
    )
    merged = ordered.mapInArrow(partial(_merge_sorted, keys=keys), ordered.schema)
    return merged.filter("size > 0").drop("_less")


def union_sizes(sets: DataFrame, owners: Sequence[str]) -> DataFrame:
    """Like :func:`union_sets`, but compute only each ``size``. Single-row groups skip the merge."""
    rows, keys = _gathered(sets.select(*owners, *SET_COLUMNS), owners, _MAX_TASK_WORDS)
    rows = rows.withColumn("_n_rows", count("*").over(Window.partitionBy(*keys)))
    words = rows.filter("_n_rows > 1 AND size > 0").select(
        *owners, "page", explode_words()
    )
    words = words.groupBy(*owners, "page", "word").agg(
        count_distinct_bits("bits").alias("size")
    )
    single_row_sizes = rows.filter("_n_rows = 1").select(*owners, "size", "page")
    return single_row_sizes.unionByName(sum_by(words.drop("word"), [*owners, "page"]))


def _merge_sorted(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Merge sets by key, carrying each batch's last set into the next. Exclusion rows must sort last."""
    carryover = []
    for batch in filter(len, batches):
        (rows,) = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()
        )
        merged = _merge_adjacent_rows(rows, keys)
        carryover = [merged.take([len(merged) - 1])]
        yield merged[:-1]
    yield from carryover


def _merge_adjacent_rows(sets: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    """Merge consecutive rows that have the same keys, which may be null."""
    is_group_start = np.arange(len(sets)) == 0
    for key in keys:
        is_group_start[1:] |= (
            np.diff(sets[key].dictionary_encode("encode").indices.to_numpy()) != 0
        )
    rows, words, bits = _flatten_words(sets)
    group_ids = (np.cumsum(is_group_start) - 1)[rows]
    encoded_words = pa.array(words).dictionary_encode()
    packed_keys = (
        group_ids * len(encoded_words.dictionary) + encoded_words.indices.to_numpy()
    )
    order = np.argsort(packed_keys)
    word_starts = np.flatnonzero(np.diff(packed_keys[order], prepend=-1))
    exclusion_bits = bits * sets["_less"].to_numpy(zero_copy_only=False)[rows]
    merged, excluded = (
        np.bitwise_or.reduceat(masks[order], word_starts)
        for masks in (bits, exclusion_bits)
    )
    remaining = merged & ~excluded
    nonzero = order[word_starts[remaining != 0]]
    return _replace_words(
        sets.filter(is_group_start),
        group_ids[nonzero],
        words[nonzero],
        remaining[remaining != 0],
    )


def _flatten_words(sets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten sets into parallel arrays of row index, word and bits."""
    words, bits = (sets[name].flatten().to_numpy() for name in ("words", "bits"))
    return (
        np.repeat(np.arange(len(sets)), sets["words"].value_lengths().to_numpy()),
        words,
        bits,
    )


def _replace_words(
    sets: pa.RecordBatch, rows: np.ndarray, words: np.ndarray, bits: np.ndarray
) -> pa.RecordBatch:
    """Rebuild the set columns from the given words, keeping all other columns."""
    columns = dict(zip(sets.column_names, sets.columns, strict=True))
    return pa.record_batch(columns | _pack_words(len(sets), rows, words, bits)).cast(
        sets.schema
    )


def _pack_words(
    n_rows: int, rows: np.ndarray, words: np.ndarray, bits: np.ndarray
) -> dict[str, pa.Array]:
    """Build the :data:`SET_COLUMNS` from flattened words, which must be sorted by ``rows``."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    cumulative_counts = np.cumulative_sum(
        np.bitwise_count(bits.view(np.uint64)), include_initial=True
    )
    return {
        "words": pa.ListArray.from_arrays(offsets, words),
        "bits": pa.ListArray.from_arrays(offsets, bits),
        "size": pa.array(np.diff(cumulative_counts[offsets]), pa.int64()),
    }


def _gathered(
    sets: DataFrame, owners: Sequence[str], task_words: int
) -> tuple[DataFrame, Sequence[str]]:
    """Repartition by owner and ``page``, also returning the partition keys. Reads ``sets`` twice.

    Most owners' rows are shuffled unchanged, with a null page. An owner with more than
    :data:`CROWDED_WORDS` words is split by page, so that no task or row holds its entire set.
    """
    owner_hash = xxhash64(*owners)
    passthrough_columns = sets.drop(*SET_COLUMNS).columns
    word_counts = sets.groupBy(owner_hash.alias("owner")).agg(
        F.sum(F.size("words")).alias("n_words")
    )
    is_hot_key = col("n_words") > CROWDED_WORDS
    # Safe to collect: there are at most a few hot keys per task.
    n_words, hot_keys = word_counts.agg(
        coalesce(F.sum("n_words"), lit(0)), collect_list(when(is_hot_key, col("owner")))
    ).first()
    n_cores = sets.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_words // task_words + 1, min(n_words // _MIN_TASK_WORDS, n_cores)
    )

    rows = sets.withColumn("page", lit(None).cast("long"))
    keys = owners
    if hot_keys:
        words = sets.filter(owner_hash.isin(hot_keys)).select(
            *passthrough_columns, explode_words()
        )
        paged = words.select(*passthrough_columns, *word_to_set(), page_of_word())
        rows = rows.filter(~owner_hash.isin(hot_keys)).unionByName(paged)
        keys = [*owners, "page"]
    return rows.repartition(n_partitions, *keys), keys
