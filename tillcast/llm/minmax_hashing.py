"""Min-max hashing (Ji et al., 2013) and exact Jaccard verification of candidate pairs.

Under a random permutation, the maxima of two sets match with probability equal to their Jaccard
similarity, just as the minima do. Using both halves the number of permutations, and since the two
are sampled without replacement, the estimate has slightly lower variance.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillcast.llm.hashing import GOLDEN_GAMMA, Shingles, mix
from tillcast.llm.text_blocks import (
    TextBlock,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    struct_array,
)

SKETCH_TYPE = "struct<n_shingles: long, set_digest: binary, buckets: array<long>>"

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding settings.

    Texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent``%.
    Each band has ``band_rows`` values, and the band count is chosen so that a pair exactly at the
    threshold is missed with probability at most ``max_miss``.
    """

    width: int = 5
    percent: int = 80
    band_rows: int = 6
    max_miss: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.width, self.band_rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and band_rows must be positive, and percent from 1 to 100"
            )

    @property
    def n_permutations(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        n_bands = math.log(self.max_miss, band_miss_prob) if band_miss_prob else 1
        return math.ceil(n_bands / 2) * self.band_rows


def compute_minmax_signatures(shingles: Shingles, n_permutations: int) -> np.ndarray:
    """Return each non-empty set's signature: its minima under all permutations, then its maxima."""
    starts = shingles.offsets[:-1][np.diff(shingles.offsets) > 0]
    values = (shingles.hashes >> 32).astype(np.uint32)
    multipliers = mix(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    signatures = np.empty((2, n_permutations, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=signatures[0, i])
        np.maximum.reduceat(permuted, starts, out=signatures[1, i])
    return signatures.reshape(2 * n_permutations, len(starts)).T


def sketch(block: TextBlock, config: SimilarityConfig) -> pa.Array:
    """Compute the size and digest of each text's shingle set, and its LSH bucket in every band.

    Each band contains only minima or only maxima, so that its values match independently.
    """
    shingles = Shingles.of(block, config.width)
    n_bands = 2 * config.n_permutations // config.band_rows
    bands = compute_minmax_signatures(shingles, config.n_permutations).reshape(
        -1, n_bands, config.band_rows
    )
    buckets = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(config.band_rows):
        buckets = mix(buckets + bands[:, :, row])
    sizes = np.diff(shingles.offsets)
    digests = [
        hashlib.sha256(hashes).digest()
        for hashes in np.split(shingles.hashes, shingles.offsets[1:-1])
    ]
    return struct_array(
        n_shingles=sizes,
        set_digest=pa.array(digests, pa.binary()),
        buckets=list_array(
            lengths_to_offsets((sizes > 0) * n_bands), buckets.ravel().view(np.int64)
        ),
    )


def merge_similar_components(
    hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Link sets by exact Jaccard similarity and assign each the smallest reachable label.

    Sets with the same label are already known to be connected.
    """
    set_ids = offsets_to_segment_ids(offsets)
    sizes = np.diff(offsets)
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    representative_labels = np.empty(len(unique_hashes), np.int64)
    representative_labels[shingle_ids] = labels[set_ids]
    spans_components = np.zeros(len(unique_hashes), bool)
    spans_components[
        shingle_ids[representative_labels[shingle_ids] != labels[set_ids]]
    ] = True
    is_shared = spans_components[shingle_ids]
    is_candidate = (
        100 * np.bincount(set_ids[is_shared], minlength=len(sizes))
        >= threshold_pct * sizes
    )
    is_candidate &= sizes > 0
    if is_candidate.sum() < 2:
        return labels

    shingle_mask = is_shared & is_candidate[set_ids]
    rows = (np.cumsum(is_candidate) - 1)[set_ids[shingle_mask]]
    intersection_sizes = _pairwise_intersection_sizes(
        rows, (np.cumsum(spans_components) - 1)[shingle_ids[shingle_mask]]
    )
    sizes = sizes[is_candidate]
    candidate_labels = labels[is_candidate]
    merged_labels = labels.copy()
    is_similar = (100 + threshold_pct) * intersection_sizes >= threshold_pct * (
        sizes[:, None] + sizes
    )
    merged_labels[is_candidate] = _propagate_min_labels(
        is_similar | (candidate_labels[:, None] == candidate_labels), candidate_labels
    )
    return merged_labels


def _pairwise_intersection_sizes(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Count the columns shared by each pair of rows in a sparse (COO) incidence matrix."""
    n_rows = rows.max() + 1
    n_columns = columns.max() + 1
    chunk_size = min(max(1, _MATRIX_CELLS // n_rows), n_columns)
    intersection_sizes = np.zeros((n_rows, n_rows))
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((n_rows, chunk_size), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes


def _propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    min_labels = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for root in np.argsort(labels):
        frontier = adjacency[root] & unvisited
        while frontier.any():
            min_labels[frontier] = labels[root]
            unvisited &= ~frontier
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return min_labels
