"""Document toxicity scoring and toxic span detection with a conditional random field (CRF).

The CRF tags every word. Its forward-backward marginals determine the spans and are aggregated into
three features per document: the maximum marginal, and the expected count and percentage of toxic
words. The score is a logistic function of these features. The text is the only input.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillcast.llm.chain_field import ChainField
from tillcast.llm.text_blocks import (
    TextBlock,
    list_array,
    offsets_to_segment_ids,
    apply_text_block_udf,
    find_true_runs,
    struct_array,
)
from tillcast.llm.toxic_cues import WordTokenizer, TokenizedWords

THRESHOLD = 0.7
N_SUMMARY_FEATURES = 4

# Exclude lower marginals from the sums; otherwise any sufficiently long text would score as toxic.
_CANDIDATE_THRESHOLD = 0.05
_SCORE_RESULT_TYPE = (
    "struct<score: double, spans: array<struct<start: long, end: long>>>"
)
# Round scores, as partitioning changes the blocks and thus the order marginals are multiplied in.
_SCORE_DECIMALS = 9


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF, the feature hashes it has weights for, and the summary feature weights."""

    cues: np.ndarray
    field: ChainField
    summary_weights: np.ndarray

    def rating(self, text: Column | str) -> Column:
        """Return a struct column of ``score`` and toxic ``spans``, as ``(start, end)`` in code points."""
        return apply_text_block_udf(text, self._rate, _SCORE_RESULT_TYPE)

    def _rate(self, blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        for words, cue_ids in extract_cues(blocks, self.cues):
            marginals = self.field.marginals(cue_ids[words.terms], words.offsets)
            scores = logistic(
                compute_summary_features(marginals, words.offsets)
                @ self.summary_weights
            )
            starts, ends = find_true_runs(marginals >= 0.5, words.offsets)
            spans = struct_array(start=words.starts[starts], end=words.ends[ends - 1])
            yield struct_array(
                score=(scores * (np.diff(words.offsets) > 0)).round(_SCORE_DECIMALS),
                spans=list_array(np.searchsorted(starts, words.offsets), spans),
            )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the toxic ``spans`` for each row.

    Texts are tagged without truncation. Null texts and texts with no words score 0. Rows are scored
    independently, regardless of ID, so identical texts get the same score. Empty input yields empty
    output, and no shuffle is required.
    """
    scored = documents.select("doc_id", model.rating("text").alias("rating"))
    return scored.select("doc_id", "rating.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.where(model.rating(col("text"))["score"] < threshold)


def extract_cues(
    blocks: Iterator[TextBlock], cues: np.ndarray
) -> Iterator[tuple[TokenizedWords, np.ndarray]]:
    """Yield each block's words and the indices in ``cues`` of each term's features (-1 if absent)."""
    tokenizer = WordTokenizer()
    cue_index = pd.Index(cues)
    for words in map(tokenizer.read, blocks):
        cue_ids = cue_index.get_indexer(words.features.ravel()).astype(np.int32)
        yield words, cue_ids.reshape(words.features.shape)


def compute_summary_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Aggregate word marginals into one feature vector per text.

    The features are an intercept, the maximum marginal, and ``log1p`` of the expected count and
    percentage of toxic words.
    """
    text_indices = offsets_to_segment_ids(offsets)
    n_words = np.diff(offsets)
    expected_counts = np.bincount(
        text_indices, marginals * (marginals >= _CANDIDATE_THRESHOLD), len(n_words)
    )
    max_marginals = np.zeros(len(n_words))
    np.maximum.at(max_marginals, text_indices, marginals)
    percent = 100 * expected_counts / np.maximum(n_words, 1)
    return np.column_stack(
        [
            np.ones(len(n_words)),
            max_marginals,
            np.log1p(expected_counts),
            np.log1p(percent),
        ]
    )


def logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
