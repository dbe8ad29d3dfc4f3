import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    make_text_block,
    make_corpus,
    edited,
    sorted_rows,
    generate_text,
)
from tillcast.llm.fingerprints import (
    find_similar_fingerprints,
    compare_revisions,
    count_similar_fingerprints,
    fingerprint_documents,
)
from tillcast.llm.hashing import GOLDEN_GAMMA, Shingles, mix


def distance(left: bytes, right: bytes) -> int:
    return (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()


def reference_simhash(text: str | None) -> bytes:
    shingles = Shingles.of(make_text_block([text or ""]), 2)
    hashes = np.column_stack(
        [shingles.hashes, mix(shingles.hashes + GOLDEN_GAMMA)]
    ).view(np.uint8)
    weights = np.array([int(count).bit_length() for count in shingles.counts])
    return np.packbits(
        weights @ (2 * np.unpackbits(hashes, axis=1).astype(int) - 1) > 0
    ).tobytes()


def test_fingerprints_and_neighbour_counts_handle_edge_cases(spark):
    long_text = generate_text(50_000, 1)
    texts = [
        None,
        "",
        " ",
        "one",
        "ONE",
        "a b c",
        "a b " * 40 + "c d e",
        long_text,
        edited(long_text, 9, 2),
    ]
    documents = [*enumerate(texts), (20, "twice"), (20, "twice"), (None, "one")]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    expected = [
        (i, fp, sum(distance(fp, other) <= 6 for _, other in fingerprints) - 1)
        for i, fp in fingerprints
    ]
    assert expected[7][2] == 1
    actual = fingerprint_documents(make_corpus(spark, documents)).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


@pytest.mark.parametrize("radius, block_fingerprints", [(6, 1024), (3, 16), (0, 16)])
def test_finds_each_pair_within_hamming_radius_once(spark, radius, block_fingerprints):
    rng = random.Random(radius)
    centres = [rng.getrandbits(128) for _ in range(3)]
    frequencies = Counter()
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(128), rng.randrange(7)))
        frequencies[(rng.choice(centres) ^ flip_mask).to_bytes(16)] += 1
    df = spark.createDataFrame(
        zip([*frequencies.elements(), None]), "fingerprint binary"
    )
    rows = find_similar_fingerprints(df, radius, block_fingerprints).collect()
    neighbours = defaultdict(list)
    for fingerprint, matches in rows:
        neighbours[fingerprint] += matches
    counts = dict(count_similar_fingerprints(df, radius, block_fingerprints).collect())
    for query in frequencies:
        assert sorted(neighbours[query]) == sorted(
            fp for fp in frequencies if 0 < distance(query, fp) <= radius
        )
        assert (
            counts[query]
            == sum(frequencies[fp] for fp in [query, *neighbours[query]]) - 1
        )


def test_similarity_decreases_with_edit_size(spark):
    text = generate_text(400, 1)
    rows = [
        (1, text, text, 2),
        (2, text, edited(text, 4, 2), 4),
        (3, text, edited(text, 90, 3), 9),
    ]
    rows.append((4, generate_text(400, 5), None, None))
    schema = "doc_id long, text string, edited_text string, next_id long"
    revisions = spark.createDataFrame(rows, schema)
    unchanged, minor_edit, major_edit, unrelated = sorted(
        compare_revisions(revisions).collect()
    )
    assert (
        1
        == unchanged.near_edited
        == unchanged.near_next
        > minor_edit.near_edited
        > major_edit.near_edited
        > 0.6
    )
    assert minor_edit.near_next == pytest.approx(0.5, abs=0.15)
    assert major_edit.near_next is None and unrelated.edited_fingerprint == "0" * 32


def test_empty_input(spark):
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []
