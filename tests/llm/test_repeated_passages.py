import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_corpus,
    edited,
    sorted_rows,
    generate_text,
    read_stored_documents,
)
from tillcast.llm import jobs
from tillcast.llm.repeated_passages import remove_repeated_passages
from tillcast.llm.suffix_sorting import DIFFERENCE_COVER, PERIOD, SuffixSorter


def reference_passage_removal(documents: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in documents]
    hashes = [
        [hash(t[start : start + window]) for start in range(len(t) - window + 1)]
        for t in texts
    ]
    counts = Counter(window_hash for doc_hashes in hashes for window_hash in doc_hashes)
    rows = []
    for (doc_id, _), text, doc_hashes in zip(documents, texts, hashes):
        covered = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                covered[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", covered)]
        rows.append(
            (doc_id, len(text), spans, bytes(b for b, c in zip(text, covered) if not c))
        )
    return rows


def assert_matches_reference(
    spark, documents: list[tuple], window: int, **options
) -> None:
    rows = remove_repeated_passages(
        make_corpus(spark, documents), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    ]
    assert sorted_rows(actual) == sorted_rows(
        reference_passage_removal(documents, window)
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0" * 40, b"ab" * 30, b"\xff", b"a", b" ", bytes(range(70))])
    ),
    st.integers(64, 200),
)
def test_buckets_concatenate_to_suffix_array(parts, depth):
    text = b"".join(parts) + b"ab" * 100
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), depth)
    starts = np.arange(len(text) - depth + 1)
    suffix_array, is_group_start = map(
        np.concatenate, zip(*sorter.buckets(starts, bucket_suffixes=16))
    )
    windows = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and windows == sorted(windows)
    assert is_group_start.tolist() == [
        curr != prev for curr, prev in zip(windows, [None, *windows])
    ]


def test_job_matches_brute_force(spark, medium):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in reference_passage_removal(
            read_stored_documents(medium), 400
        )
    ]
    assert sorted(jobs.repeated_passages(spark, medium).collect()) == sorted(expected)


@pytest.mark.parametrize("window, bucket_bytes", [(400, 4000), (75, 1)])
def test_oversized_buckets_are_repartitioned(spark, window, bucket_bytes):
    passage = generate_text(70, 1)
    original = generate_text(300, 2)
    texts = [
        f"{generate_text(70, n)} {passage[: 300 + 2 * n]} {generate_text(70, -n)}"
        for n in range(10, 120)
    ]
    texts += [edited(original, 4, seed) for seed in range(40)]
    assert_matches_reference(
        spark, list(enumerate(texts)), window, bucket_bytes=bucket_bytes
    )


def test_handles_edge_cases(spark):
    exact, short, intra_doc, split_text, duplicate = (
        generate_text(99, n).replace("é", "e")[:400] for n in range(5)
    )
    long_text = generate_text(100_000, 9)
    texts = [None, "", "short", "short", f"1{exact}2", f"3{exact}4", f"1{short[1:]}2"]
    texts += [
        f"3{short[1:]}4",
        f"{intra_doc}|{intra_doc}.",
        split_text[:200],
        split_text[200:],
        split_text,
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "<" + "xyz" * 40_000 + ">",
        "é" * 201,
        long_text,
        long_text[5000:5500],
    ]
    documents = [
        *enumerate(texts),
        (50, duplicate),
        (50, duplicate),
        (50, generate_text(99, 7)),
        (None, exact),
    ]
    assert_matches_reference(spark, documents, 400)


def test_empty_input(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
