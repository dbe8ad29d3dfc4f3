"""SimHash fingerprinting (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Each bit of a term's 128-bit hash adds or subtracts the term's weight, and the signs of the per-bit
sums form the fingerprint. Terms are word bigrams, since unigrams make all texts in a language look
similar. Weights use sublinear term frequency: ``1 + floor(log2(count))``.
"""

from collections.abc import Callable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    char_length,
    col,
    conv,
    count,
    lit,
    lower,
    pmod,
    posexplode,
    sha2,
    substring,
    xxhash64,
)

from tillcast.llm.corpus import checkpoint, text_or_empty
from tillcast.llm.groups import (
    into_tiles,
    map_groups,
    salted_left_join,
    with_group_aggregates,
)
from tillcast.llm.hashing import GOLDEN_GAMMA, Shingles, mix
from tillcast.llm.text_blocks import (
    TextBlock,
    list_array,
    offsets_to_segment_ids,
    apply_text_block_udf,
)

FINGERPRINT_BYTES = 16
TERM_WORDS = 2
HAMMING_RADIUS = 6
BLOCK_FINGERPRINTS = 512

# Number of fingerprint blocks in each hash table's key.
_KEY_BLOCKS = 2

# Yields (left row indices, right row indices, boolean matrix of pairs within the radius).
_Matches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def simhash(text: Column | str, ngram_size: int = TERM_WORDS) -> Column:
    """Compute the full text's 16-byte SimHash. Tied bits are 0; text with no words gives all zeros."""

    def compute_fingerprints(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        bit_signs = (
            2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
        )
        for block in blocks:
            terms = Shingles.of(block, ngram_size)
            weights = np.frexp(terms.counts)[1].astype(float)
            hashes = np.column_stack(
                [terms.hashes, mix(terms.hashes + GOLDEN_GAMMA)]
            ).view(np.uint8)
            bin_offsets = offsets_to_segment_ids(terms.offsets) * 256
            packed_bytes = []
            for byte in hashes.T:
                histogram = np.bincount(
                    bin_offsets + byte, weights, 256 * len(block)
                ).reshape(-1, 256)
                packed_bytes.append(np.packbits(histogram @ bit_signs > 0, axis=1))
            offsets = FINGERPRINT_BYTES * np.arange(len(block) + 1)
            yield TextBlock(np.hstack(packed_bytes).ravel(), offsets).to_arrow().cast(
                pa.binary()
            )

    return apply_text_block_udf(text, compute_fingerprints, "binary")


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""

    def extract_uint32(fingerprint: Column | str, start: int) -> Column:
        return conv(F.hex(substring(fingerprint, start + 1, 4)), 16, 10).cast("long")

    starts = range(0, FINGERPRINT_BYTES, 4)
    distance = sum(
        bit_count(extract_uint32(left, i).bitwiseXOR(extract_uint32(right, i)))
        for i in starts
    )
    return 1 - distance / (8 * FINGERPRINT_BYTES)


def find_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    block_size: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Find all other fingerprints within a Hamming radius of each distinct ``fingerprint``.

    Returns ``fingerprint`` and ``close``, an array of its neighbors. A fingerprint's neighbors may
    be split across several rows, but each neighbor appears exactly once.
    """

    def collect_neighbors(batch: pa.RecordBatch, matches: _Matches) -> pa.RecordBatch:
        pairs = [np.empty((2, 0), np.int32)]
        for left_rows, right_rows, is_match in matches:
            left_idx, right_idx = np.nonzero(is_match)
            pairs.append(
                np.array([left_rows[left_idx], right_rows[right_idx]], np.int32)
            )
        sources, targets = np.hstack(pairs)
        run_starts = np.flatnonzero(np.diff(sources, prepend=-1))
        is_match = list_array(
            np.append(run_starts, len(sources)), batch["fingerprint"].take(targets)
        )
        result = batch.select(["fingerprint"]).take(sources[run_starts])
        return result.append_column("close", is_match)

    return _search_candidate_buckets(
        fingerprints, radius, block_size, collect_neighbors, "close array<binary>"
    )


def count_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    block_size: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Count the other rows within the radius of each distinct ``fingerprint``, as ``n_close``."""

    def count_neighbors(batch: pa.RecordBatch, matches: _Matches) -> pa.RecordBatch:
        row_counts = batch["count"].to_numpy()
        totals = np.zeros(len(batch), np.int64)
        for left_rows, right_rows, is_match in matches:
            totals[left_rows] = is_match @ row_counts[right_rows]
        return (
            batch.select(["fingerprint"])
            .append_column("n", pa.array(totals))
            .filter(totals > 0)
        )

    duplicate_counts = fingerprints.groupBy("fingerprint").agg(
        (count("*") - 1).alias("n")
    )
    neighbor_counts = _search_candidate_buckets(
        fingerprints, radius, block_size, count_neighbors, "n long"
    )
    return (
        duplicate_counts.union(neighbor_counts)
        .groupBy("fingerprint")
        .agg(F.sum("n").alias("n_close"))
    )


def fingerprint_documents(
    documents: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``n_close`` (other rows within the radius).

    Null text is treated as empty, and identical texts of any length have identical fingerprints.
    Rows with null or duplicate ids are included. Empty input produces empty output.
    """
    fingerprints = checkpoint(
        documents.select("doc_id", simhash("text").alias("fingerprint"))
    )
    with_counts = salted_left_join(
        fingerprints,
        count_similar_fingerprints(fingerprints, radius),
        "fingerprint",
        ["doc_id"],
    )
    return with_counts.select("doc_id", "fingerprint", "n_close")


def compare_revisions(revisions: DataFrame, radius: int = HAMMING_RADIUS) -> DataFrame:
    """Compute the similarity of each ``text`` to its ``edited_text`` and to document ``next_id``.

    Returns both fingerprints in hex, ``near_edited``, ``near_next``, ``n_close``, the text length
    and the edited text's SHA-256. Nulls and duplicate ids are handled as in
    ``fingerprint_documents``. ``near_next`` is null if no document matches ``next_id``; if several
    match, the smallest fingerprint is used.
    """
    fingerprints = checkpoint(
        revisions.select(
            "doc_id",
            "next_id",
            char_length(text_or_empty()).cast("long").alias("n_chars"),
            sha2(text_or_empty("edited_text"), 256).alias("edited_sha256"),
            simhash("text").alias("fingerprint"),
            simhash("edited_text").alias("edited"),
        )
    )
    next_lookup = fingerprints.groupBy(col("doc_id").alias("next_id")).agg(
        F.min("fingerprint").alias("next")
    )
    with_counts = salted_left_join(
        fingerprints,
        count_similar_fingerprints(fingerprints, radius),
        "fingerprint",
        ["doc_id"],
    )
    return salted_left_join(
        checkpoint(with_counts), next_lookup, "next_id", ["doc_id"]
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        lower(F.hex("fingerprint")).alias("fingerprint"),
        lower(F.hex("edited")).alias("edited_fingerprint"),
        hamming_similarity("fingerprint", "edited").alias("near_edited"),
        hamming_similarity("fingerprint", "next").alias("near_next"),
        "n_close",
    )


def _get_table_key_blocks(radius: int) -> list[tuple[range, ...]]:
    """Return the fingerprint byte ranges that form each hash table's key."""
    n_blocks = radius + _KEY_BLOCKS
    if not _KEY_BLOCKS <= n_blocks <= FINGERPRINT_BYTES:
        raise ValueError(
            f"The radius must be from 0 to {FINGERPRINT_BYTES - _KEY_BLOCKS}"
        )
    boundaries = [FINGERPRINT_BYTES * i // n_blocks for i in range(n_blocks + 1)]
    return list(
        combinations([range(*bounds) for bounds in pairwise(boundaries)], _KEY_BLOCKS)
    )


def _search_candidate_buckets(
    fingerprints: DataFrame,
    radius: int,
    block_size: int,
    summarize: Callable[[pa.RecordBatch, _Matches], pa.RecordBatch],
    summary_schema: str,
) -> DataFrame:
    """Compare distinct fingerprints that share a bucket in at least one hash table.

    When split into ``radius + 2`` blocks, fingerprints within the radius match on at least two
    blocks, so there is one table keyed on each pair of blocks. Large buckets are compared in tiles
    of bounded size.
    """
    tables = _get_table_key_blocks(radius)
    bucket_keys = [
        xxhash64(
            lit(table_id),
            *[substring("fingerprint", b.start + 1, len(b)) for b in blocks],
        )
        for table_id, blocks in enumerate(tables)
    ]
    key_masks = np.array(
        [np.isin(range(FINGERPRINT_BYTES), np.concatenate(blocks)) for blocks in tables]
    )
    key_masks = (key_masks * np.uint8(0xFF)).view(np.uint64)

    fingerprint_counts = (
        fingerprints.filter("fingerprint IS NOT NULL").groupBy("fingerprint").count()
    )
    entries = fingerprint_counts.select(
        "*", posexplode(array(*bucket_keys)).alias("table", "key")
    )
    with_bucket_size = with_group_aggregates(
        entries, "key", ["fingerprint"], size=(F.sum, lit(1))
    )
    n_blocks = ceil(col("size") / block_size)
    block_id = pmod(xxhash64("fingerprint", "key"), n_blocks)
    return map_groups(
        into_tiles(with_bucket_size.filter("size > 1"), "key", block_id, n_blocks).drop(
            "key", "size"
        ),
        "tile",
        lambda batch, offsets: summarize(
            batch, _iter_matches(batch, offsets, radius, key_masks)
        ),
        f"fingerprint binary, {summary_schema}",
    )


def _iter_matches(
    batch: pa.RecordBatch, offsets: np.ndarray, radius: int, key_masks: np.ndarray
) -> _Matches:
    words = (
        TextBlock.of(batch["fingerprint"]).data.view(np.uint64).reshape(len(batch), -1)
    )
    block_ids = batch["block"].to_numpy()
    table_ids = batch["table"].to_numpy()
    _, low_blocks, high_blocks = (field.to_numpy() for field in batch["tile"].flatten())
    for start, end in pairwise(offsets.tolist()):
        block_pair = low_blocks[start], high_blocks[start]
        left_rows, right_rows = (
            start + np.flatnonzero(block_ids[start:end] == block_id)
            for block_id in block_pair
        )
        bit_diffs = [word[left_rows, None] ^ word[right_rows] for word in words.T]
        distances = sum(map(np.bitwise_count, bit_diffs))
        is_match = (distances > 0) & (distances <= radius)
        if not is_match.any():
            continue
        # Deduplicate across tables: emit a pair only from the first table where its keys match.
        first_half, second_half = (diff[is_match][:, None] for diff in bit_diffs)
        prior_masks = key_masks[: table_ids[start]]
        is_match[np.nonzero(is_match)] = (
            (first_half & prior_masks[:, 0]) | (second_half & prior_masks[:, 1])
        ).all(axis=1)
        yield left_rows, right_rows, is_match
        if block_pair[0] != block_pair[1]:
            yield right_rows, left_rows, is_match.T
