"""Content-based bucketing of suffixes, in contiguous runs rather than individually.

The anchor of a suffix is the minimum n-gram hash within its first ``window`` bytes (a minimizer;
Schleimer et al., 2003). Suffixes with equal windows have equal anchors, and adjacent suffixes
usually do too, so a run of them shares a single text span.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillcast.llm.hashing import GOLDEN_GAMMA, mix, sliding_byte_view
from tillcast.llm.text_blocks import TextBlock, concat_ranges

_STRIDE = 1 << 16


class SuffixRuns(NamedTuple):
    """Runs of suffixes whose start offsets in a block lie in ``[starts, ends)``.

    ``n_anchors`` bounds how many of a run's windows can be equal: one, unless the text is periodic.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    n_anchors: np.ndarray


def split_into_anchor_runs(
    block: TextBlock, window: int, anchor_bytes: int
) -> Iterator[SuffixRuns]:
    """Split all suffixes with a full window inside their text into runs of at most ``window``."""
    low, n_windows = 0, len(block.data) - window + 1
    while low < n_windows:
        high = min(low + max(_STRIDE, 4 * window), n_windows)
        ngram_hashes = _hash_ngrams(block.data[low : high + window - 1], anchor_bytes)
        anchors = _sliding_minimum(ngram_hashes, window - anchor_bytes + 1)

        doc_slice = slice(*np.searchsorted(block.offsets, [low, high + window]))
        doc_bounds = np.concatenate(
            [block.offsets[doc_slice], block.offsets[doc_slice] - window + 1]
        )
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + low + 1
        split_points = np.unique(
            np.concatenate([[low, high], anchor_changes, doc_bounds.clip(low, high)])
        )
        n_runs = (np.diff(split_points) + window - 1) // window
        starts = np.repeat(split_points[:-1], n_runs) + window * concat_ranges(
            0, n_runs
        )
        if high < n_windows:
            # The last run may extend past this chunk. Resume from its start so that all copies
            # of a text are split identically.
            starts, high = starts[:-1], starts[-1]
        ends = np.append(starts[1:], high)

        doc_indices = np.searchsorted(block.offsets, starts, "right") - 1
        in_bounds = ends + window - 1 <= block.offsets[doc_indices + 1]
        doc_indices = doc_indices[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        anchor_exits = np.flatnonzero(ngram_hashes[: len(anchors)] == anchors) + low
        n_anchors = (
            1
            + np.searchsorted(anchor_exits, ends - 1)
            - np.searchsorted(anchor_exits, starts)
        )
        yield SuffixRuns(
            doc_indices, starts, ends, anchors[starts - low].view(np.int64), n_anchors
        )
        low = high


def _hash_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` bytes (at least 8) using prefix doubling."""
    hashes = sliding_byte_view(data, "<u8")[: len(data) - 7] * GOLDEN_GAMMA
    current_width = 8
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes ^= hashes >> 29
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        current_width += step
    return mix(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
