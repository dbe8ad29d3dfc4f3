"""64-bit hashing of the words and shingles in a text block."""

from dataclasses import dataclass

import numpy as np

from tillcast.llm.text_blocks import (
    TextBlock,
    non_whitespace_mask,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an array whose element ``i`` is the value at byte offset ``i``, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each ``data[start:end]`` span in 8-byte chunks."""
    lengths = ends - starts
    n_chunks = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, n_chunks) << 3
    chunks = sliding_byte_view(data, "<u8")[np.repeat(starts, n_chunks) + byte_offsets]
    excess_bytes = np.maximum(byte_offsets + 8 - np.repeat(lengths, n_chunks), 0)
    chunks <<= (excess_bytes << 3).view(np.uint64)
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(
        mix(chunks + (byte_offsets + 1).view(np.uint64) * GOLDEN_GAMMA),
        out=prefix_sums[1:],
    )
    return mix(
        np.diff(prefix_sums[lengths_to_offsets(n_chunks)]) + lengths.view(np.uint64)
    )


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle hashes in ascending order, with their occurrence counts."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, width: int) -> "Shingles":
        """Build shingles of ``width`` consecutive words, lowercasing ASCII letters only.

        A text with fewer words produces a single shingle, and a text with no words produces none.
        """
        is_upper = (block.data >= ord("A")) & (block.data <= ord("Z"))
        data = block.data + is_upper * np.uint8(ord("a") - ord("A"))
        starts, ends = find_true_runs(non_whitespace_mask(data), block.offsets)
        n_words = np.diff(np.searchsorted(starts, block.offsets))

        # Zero-pad each text so that short texts still fill one shingle.
        padded_offsets = lengths_to_offsets(n_words + width - 1)
        word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], n_words)] = hash_spans(
            data, starts, ends
        )
        rolling_hashes = word_hashes[: padded_offsets[-1]]
        for shift in range(1, width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + word_hashes[shift : shift + padded_offsets[-1]]
            )

        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        hashes = mix(rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)])
        offsets = lengths_to_offsets(n_shingles)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )
