"""Train the toxicity model from document-level labels.

Spark makes four passes over the labelled sample: it counts cues, lists the cues of each toxic
document, extracts the word sequences around cues, and computes each document's summary features
with the fitted CRF. Only bounded results are collected to the driver, for the small model fits
between passes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tillcast.llm.chain_field import ChainField
from tillcast.llm.corpus import checkpoint
from tillcast.llm.text_blocks import (
    BLOCK_BYTES,
    TextBlock,
    list_array,
    lengths_to_offsets,
    apply_text_block_udf,
    find_true_runs,
    to_utf8_bytes,
)
from tillcast.llm.toxic_cues import (
    N_FEATURES,
    NO_FEATURE,
    WordTokenizer,
    estimate_cue_strengths,
    distinct_text_feature_pairs,
)
from tillcast.llm.toxicity import (
    N_SUMMARY_FEATURES,
    ToxicityModel,
    logistic,
    extract_cues,
    compute_summary_features,
)

# A cue needs a minimum toxic document count and a minimum ratio of toxic to clean occurrence rates.
_MIN_TOXIC_DOCUMENTS, _MIN_RATE_RATIO = 2, 8
# A word in a toxic document is labelled toxic if its combined cue strength reaches this threshold.
_MIN_STRENGTH = 0.2
# Maximum number of cues per document considered for attribution, most frequent first.
_MAX_CANDIDATE_CUES = 64
_MAX_CHAIN_WORDS = 16
_NEWTON_STEPS, _RIDGE = 30, 0.3


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_cues: int = 50_000,
    max_chains: int = 100_000,
) -> ToxicityModel:
    """Fit the model on documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses at most ``max_examples`` labelled IDs, the ``max_cues`` most frequent cues and
    ``max_chains`` word sequences. Sampling is hash-based, so reruns are deterministic. Null IDs and
    labels are ignored, and an ID with conflicting labels is treated as toxic. Without toxic
    examples, the model classifies nothing as toxic.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg((F.max("toxic") == 1).alias("toxic"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text")
    examples = checkpoint(texts.join(broadcast(sampled_labels), "doc_id"))

    cues, doc_frequencies = _count_cues(examples, max_cues)
    strengths = estimate_cue_strengths(
        *_collect_toxic_document_cues(examples, cues), doc_frequencies
    )
    features, in_toxic_doc, offsets = _collect_training_chains(
        examples, cues, max_chains
    )
    clean_probabilities = np.append(1 - strengths, 1)[features].prod(axis=1)
    tags = in_toxic_doc & (1 - clean_probabilities >= _MIN_STRENGTH)
    crf = ChainField.fit(features, tags.astype(float), offsets, len(cues))
    summary_weights = _fit_logistic(
        *_collect_summary_features(examples, cues, crf, max_examples)
    )
    return ToxicityModel(cues, crf, summary_weights)


def _count_cues(examples: DataFrame, max_cues: int) -> tuple[np.ndarray, np.ndarray]:
    """Return cue hashes, by descending toxic document count, and their total document frequencies."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer()
        for batch in batches:
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for block in TextBlock.of(batch["bytes"]).split(BLOCK_BYTES):
                words = tokenizer.read(block)
                term_feature_ids, features = pd.factorize(words.features.ravel())
                text_indices, feature_ids = distinct_text_feature_pairs(
                    words, term_feature_ids.reshape(-1, N_FEATURES)
                )
                n_toxic = np.bincount(
                    feature_ids[is_toxic[text_indices]], minlength=len(features)
                )
                n_total = np.bincount(feature_ids)
                yield pa.record_batch(
                    {"cue": features, "n": n_total, "n_toxic": n_toxic}
                )
                is_toxic = is_toxic[len(block) :]

    class_counts = dict(examples.groupBy("toxic").count().collect())
    counts = examples.select("toxic", to_utf8_bytes("text").alias("bytes"))
    counts = counts.mapInArrow(
        count_features, "cue long, n long, n_toxic long"
    ).groupBy("cue")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    n_toxic = col("n_toxic")
    n_clean = col("n") - col("n_toxic")
    discriminative_cues = counts.where(
        (col("cue") != NO_FEATURE)
        & (n_toxic >= _MIN_TOXIC_DOCUMENTS)
        & (
            n_toxic * class_counts.get(False, 0)
            >= n_clean * _MIN_RATE_RATIO * class_counts.get(True, 0)
        )
    )
    top_cues = (
        discriminative_cues.orderBy(desc("n_toxic"), "cue").limit(max_cues).toArrow()
    )
    return top_cues["cue"].to_numpy(), top_cues["n"].to_numpy()


def _collect_toxic_document_cues(
    examples: DataFrame, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the candidate cue IDs of all toxic documents, flattened with per-document offsets."""

    def list_cue_ids(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        for words, cue_ids in extract_cues(blocks, cues):
            text_indices, matched_cue_ids = distinct_text_feature_pairs(words, cue_ids)
            yield list_array(
                np.searchsorted(text_indices, np.arange(len(words.offsets))),
                matched_cue_ids,
            )

    candidate_cues = F.slice(
        apply_text_block_udf("text", list_cue_ids, "array<long>"),
        1,
        _MAX_CANDIDATE_CUES,
    ).alias("cues")
    by_document = (
        examples.where("toxic").select("doc_id", candidate_cues).groupBy("doc_id")
    )
    return _flatten_with_offsets(
        by_document.agg(F.min("cues").alias("cues")).toArrow().sort_by("doc_id")["cues"]
    )


def _collect_training_chains(
    examples: DataFrame, cues: np.ndarray, max_chains: int
) -> tuple[np.ndarray, ...]:
    """Collect a sample of sequences made up of cue words and their immediate neighbours.

    Returns the features of each word, its document's toxicity label, and the sequence offsets.
    """

    def extract_chains(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        for words, cue_ids in extract_cues(blocks, cues):
            has_cue = np.pad((cue_ids >= 0).any(axis=1)[words.terms], 1)
            in_context = has_cue[:-2] | has_cue[1:-1] | has_cue[2:]
            starts, ends = find_true_runs(in_context, words.offsets)
            chains = list_array(
                lengths_to_offsets(ends - starts) * N_FEATURES,
                cue_ids[words.terms[in_context]].ravel(),
            )
            yield list_array(np.searchsorted(starts, words.offsets), chains)

    runs = posexplode(
        apply_text_block_udf("text", extract_chains, "array<array<int>>")
    ).alias("run", "features")
    chunk_size = _MAX_CHAIN_WORDS * N_FEATURES
    chunk_starts = explode(sequence(lit(1), size("features"), lit(chunk_size)))
    chains = examples.select("doc_id", "toxic", runs).withColumn("part", chunk_starts)
    chains = chains.select(
        xxhash64("doc_id", "run", "part").alias("draw"),
        F.slice("features", col("part"), chunk_size).alias("features"),
        "toxic",
    )
    sample = chains.orderBy("draw", "features").limit(max_chains).toArrow()
    features, offsets = _flatten_with_offsets(sample["features"])
    offsets //= N_FEATURES
    in_toxic_doc = np.repeat(sample["toxic"].to_numpy(), np.diff(offsets))
    return features.reshape(-1, N_FEATURES), in_toxic_doc, offsets


def _collect_summary_features(
    examples: DataFrame, cues: np.ndarray, crf: ChainField, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    def summarize_blocks(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        for words, cue_ids in extract_cues(blocks, cues):
            features = compute_summary_features(
                crf.marginals(cue_ids[words.terms], words.offsets), words.offsets
            )
            yield list_array(
                N_SUMMARY_FEATURES * np.arange(len(words.offsets)), features.ravel()
            )

    features_col = apply_text_block_udf(
        "text", summarize_blocks, "array<double>"
    ).alias("values")
    features_df = examples.select("doc_id", "toxic", features_col).orderBy(
        "doc_id", "values"
    )
    table = features_df.limit(max_examples).toArrow()
    return (
        _flatten_with_offsets(table["values"])[0].reshape(-1, N_SUMMARY_FEATURES),
        table["toxic"].to_numpy(),
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized (ridge) logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = logistic(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - _RIDGE * weights
        )
    return weights


def _flatten_with_offsets(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), lengths_to_offsets(
        combined.value_lengths().to_numpy()
    )
