"""Word tokenization, feature extraction and attribution of toxicity labels to features.

Labels are per document, but the tagger needs them per token. A cue is a word or word prefix that is
much more frequent in toxic documents. Many cues are spurious, especially when a toxic document has
duplicates. Each toxic document's label is therefore attributed to only a few of its cues, so that
attribution concentrates on those that best explain the labels.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillcast.llm.hashing import hash_spans
from tillcast.llm.text_blocks import (
    TextBlock,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_true_runs,
)

PREFIX_LENGTHS = (3, 4, 5, 6, 7)
N_FEATURES = 1 + len(PREFIX_LENGTHS)
NO_FEATURE = 0

_MAX_BMP_CODE_POINT = 0xFFFF
_N_ITERATIONS = 30
# Total attribution budget per toxic document. Each cue receives at most 1.
_MAX_ATTRIBUTED_CUES = 8
# Smoothing pseudocount of clean documents per cue, to discount cues seen in only a few toxic ones.
_PRIOR_CLEAN_DOCUMENTS = 4


@dataclass(frozen=True)
class TokenizedWords:
    """Word ``i`` spans code points ``starts[i]:ends[i]`` of its text and has term ID ``terms[i]``.

    ``offsets`` marks where each text's words begin, and ``features`` has one row of hashes per term.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    features: np.ndarray


class WordTokenizer:
    """Case-insensitive tokenizer for runs of Basic Multilingual Plane letters, marks and digits."""

    def __init__(self) -> None:
        characters = map(chr, range(_MAX_BMP_CODE_POINT + 1))
        lowercased = [
            ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LMN")
            for c in characters
        ]
        self.symbols = np.array(lowercased, np.uint16)

    def read(self, block: TextBlock) -> TokenizedWords:
        texts = [text.decode(errors="replace") for text in block.to_arrow().to_pylist()]
        text_offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        symbols = self.symbols.take(code_points, mode="clip")
        starts, ends = find_true_runs(symbols != 0, text_offsets)

        def hash_symbols(span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
            return hash_spans(
                symbols.view(np.uint8), 2 * span_starts, 2 * span_ends
            ).view(np.int64)

        term_ids, term_hashes = pd.factorize(hash_symbols(starts, ends))
        term_to_word = np.empty(len(term_hashes), np.int64)
        term_to_word[term_ids] = np.arange(len(term_ids))
        term_starts = starts[term_to_word]
        lengths = ends[term_to_word] - starts[term_to_word]
        features = np.full((len(term_hashes), N_FEATURES), NO_FEATURE)
        # Invert whole-word hashes to distinguish them from prefixes with the same characters.
        features[:, 0] = ~term_hashes
        for column, length in enumerate(PREFIX_LENGTHS, 1):
            has_prefix = lengths >= length
            features[has_prefix, column] = hash_symbols(
                term_starts[has_prefix], term_starts[has_prefix] + length
            )

        offsets = np.searchsorted(starts, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(offsets))
        return TokenizedWords(
            starts - base_offsets, ends - base_offsets, offsets, term_ids, features
        )


def distinct_text_feature_pairs(
    words: TokenizedWords, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature ID) pairs as two parallel arrays.

    ``feature_ids`` has one row per term, with -1 for missing features.
    """
    pairs = (offsets_to_segment_ids(words.offsets)[:, None] << 32) | feature_ids[
        words.terms
    ]
    pairs = np.sort(pairs[pairs >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def estimate_cue_strengths(
    cue_ids: np.ndarray, offsets: np.ndarray, doc_frequencies: np.ndarray
) -> np.ndarray:
    """Estimate, for each cue, the fraction of its documents whose toxicity is attributed to it.

    ``cue_ids`` lists the cues of every toxic document, and ``doc_frequencies`` counts the documents
    of either class that contain each cue. Each iteration attributes a document's label to its cues
    in proportion to their current strengths.
    """
    doc_indices = offsets_to_segment_ids(offsets)
    strengths = np.ones(len(doc_frequencies))
    for _ in range(_N_ITERATIONS):
        shares = (
            strengths[cue_ids]
            / np.bincount(doc_indices, strengths[cue_ids])[doc_indices]
        )
        attribution = np.bincount(
            cue_ids, np.minimum(_MAX_ATTRIBUTED_CUES * shares, 1), len(strengths)
        )
        strengths = attribution / (doc_frequencies + _PRIOR_CLEAN_DOCUMENTS)
    return strengths
