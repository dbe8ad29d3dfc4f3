import os
import random
import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_corpus, generate_text, words
from tillcast.llm import jobs
from tillcast.llm.chain_field import ChainField
from tillcast.llm.toxicity import drop_toxic, score_toxicity
from tillcast.llm.toxicity_training import train_toxicity

# Synthetic insults used as test data.
INSULTS = ["zorgwit", "zorgwad", "zorgbrain", "quuxhead", "yäxxer"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    vocabulary, rows = words(400, 0), []
    for doc_id in range(500):
        rng = random.Random(doc_id)
        tokens = rng.choices(vocabulary, k=60) + rng.choices(
            INSULTS, k=2 * (doc_id % 5 == 0)
        )
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    labels += [(0, 0), (None, 1), (501, None), (502, 1), (999, 1)]
    documents = make_corpus(
        spark, [*rows, rows[1], (501, "x"), (502, None), (None, "y")]
    )
    return train_toxicity(documents, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_marginals_and_gradient_match_enumeration():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=6)
    offsets = np.array([0, 0, 1, 6, 6, 13, 13])
    features = rng.integers(-1, 4, (13, 3))
    tags = rng.integers(0, 2, 13)

    def count_features(chain: slice, tagging: np.ndarray) -> np.ndarray:
        emission_counts = [
            tagging @ (features[chain] == feature_id).sum(axis=1)
            for feature_id in range(4)
        ]
        return np.array([*emission_counts, tagging.sum(), tagging[:-1] @ tagging[1:]])

    marginals, gradient = [], 0
    for chain in (slice(0, 1), slice(1, 6), slice(6, 13)):
        taggings = np.array(list(product([0, 1], repeat=chain.stop - chain.start)))
        counts = np.array([count_features(chain, tagging) for tagging in taggings])
        probabilities = np.exp(counts @ parameters) / np.exp(counts @ parameters).sum()
        marginals += list(probabilities @ taggings)
        gradient += count_features(chain, tags[chain]) - probabilities @ counts
    assert ChainField(parameters).marginals(features, offsets) == pytest.approx(
        marginals
    )
    assert ChainField(parameters).gradient(features, tags, offsets) == pytest.approx(
        gradient
    )


def test_holdout_precision_and_recall_exceed_90_percent(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    label_rows = pq.read_table(f"{source}/labels.parquet").to_pylist()
    labels = {row["doc_id"]: row["toxic"] for row in label_rows}
    rows = jobs.toxicity_scores(spark, source).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = f"🙂 {generate_text(10, 0)} “ZORGWIT”, {generate_text(10, 0)} YÄXXER!"
    (row,) = score_toxicity(make_corpus(spark, [(1, text)]), model).collect()
    assert [text[start:end] for start, end in row.spans] == ["ZORGWIT", "YÄXXER"]
    assert row.score > 0.7


def test_scoring_and_filtering_handle_edge_case_documents(spark, model):
    insult = "quuxhead and zorgwad"
    long_text = generate_text(200_000, 3)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, f"{long_text} quuxhead"),
        (None, "fine"),
    ]
    documents = make_corpus(spark, [*rows, (6, insult), (6, insult)])
    scored = {row.doc_id: row for row in score_toxicity(documents, model).collect()}
    assert [scored[doc_id].score for doc_id in (1, 2, 3)] == [0, 0, 0]
    assert scored[5].spans == [(len(long_text) + 1, len(long_text) + 9)]
    filtered_df = drop_toxic(documents.filter("NOT doc_id <=> 5"), model)
    assert filtered_df.columns == documents.columns
    assert {row.doc_id for row in filtered_df.collect()} == {1, 2, 3, 4, None}


def test_model_trained_without_labels_flags_no_documents(spark):
    untrained = train_toxicity(
        make_corpus(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_toxicity(make_corpus(spark, []), untrained).collect() == []
    assert (
        drop_toxic(make_corpus(spark, [(1, "zorgwit"), (2, None)]), untrained).count()
        == 2
    )
