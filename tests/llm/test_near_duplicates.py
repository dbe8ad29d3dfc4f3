import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_text_block,
    make_corpus,
    edited,
    sorted_rows,
    generate_text,
    read_stored_documents,
    words,
)
from tillcast.llm import jobs, near_duplicates
from tillcast.llm.hashing import Shingles
from tillcast.llm.minmax_hashing import compute_minmax_signatures
from tillcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_duplicate_groups(documents: list[tuple], width: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in documents}
    roots = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        n_common = len(left & right) if roots[left_id] != roots[right_id] else 0
        if n_common and 100 * n_common >= 80 * (len(left) + len(right) - n_common):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


@given(
    st.lists(st.text("aAbÉé \t\n\x00\xa0", max_size=40), min_size=1), st.integers(1, 5)
)
def test_hash_counts_match_distinct_shingle_counts(texts, width):
    actual = Shingles.of(make_text_block(texts), width)
    expected = [shingle_set(t, width) for t in texts]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    assert len(set(actual.hashes)) == len(set.union(*expected))


def test_minmax_estimate_is_unbiased_with_lower_variance_than_minhash():
    texts = []
    for seed in range(3000):
        tokens = [f"{word}{i}" for i, word in enumerate(words(4, seed))]
        texts += [" ".join(tokens[:3]), " ".join(tokens[1:])]
    signatures = compute_minmax_signatures(
        Shingles.of(make_text_block(texts), 1), n_permutations=16
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.8 * 0.25 / signatures.shape[1]


def test_job_matches_brute_force(spark, medium):
    expected = brute_force_duplicate_groups(read_stored_documents(medium), width=4)
    assert sorted(jobs.near_duplicates(spark, medium).collect()) == expected


def test_oversized_buckets_do_not_lose_matches(spark):
    original = generate_text(120, 1)
    passage = generate_text(100, 2)
    texts = [edited(original, 1 + seed % 4, seed) for seed in range(150)]
    texts += [
        f"{passage} {generate_text(8 + seed % 30, 100 + seed)}" for seed in range(120)
    ]
    texts.append(generate_text(120, 3))
    for seed in range(25):
        texts.append(edited(texts[-1], 2, seed))
    documents = [(i * 7919 % 1009 - 500, text) for i, text in enumerate(texts)]
    actual = near_duplicate_groups(make_corpus(spark, documents), block_documents=4)
    assert sorted(actual.collect()) == brute_force_duplicate_groups(documents, width=5)


def test_many_documents_just_below_threshold_skip_tiling(spark, monkeypatch):
    tiling_spy = Mock(wraps=near_duplicates.into_tiles)
    monkeypatch.setattr(near_duplicates, "into_tiles", tiling_spy)
    documents = [
        (seed, f"{generate_text(100, 0)} {generate_text(15, seed)}")
        for seed in range(1, 900)
    ]
    assert near_duplicate_groups(make_corpus(spark, documents)).filter(
        "kept"
    ).count() == len(documents)
    assert tiling_spy.call_args.args[0].isEmpty()


def test_large_groups_sharing_buckets_skip_tiling(spark, monkeypatch):
    tiling_spy = Mock(wraps=near_duplicates.into_tiles)
    monkeypatch.setattr(near_duplicates, "into_tiles", tiling_spy)
    originals = [
        f"{generate_text(240, 0)} {generate_text(60, seed)}" for seed in (1, 2)
    ]
    documents = [
        (doc_id, edited(originals[doc_id % 2], 1, 9 + doc_id)) for doc_id in range(3000)
    ]
    actual = near_duplicate_groups(make_corpus(spark, documents)).select(
        "doc_id", "component_id"
    )
    assert dict(actual.collect()) == {doc_id: doc_id % 2 for doc_id, _ in documents}
    assert tiling_spy.called and all(
        call.args[0].isEmpty() for call in tiling_spy.call_args_list
    )


def test_finds_bridge_edges_between_groups_in_same_bucket(spark, monkeypatch):
    def assign_single_bucket(shingle_sets):
        return shingle_sets.selectExpr(
            "node", "n_shingles", "struct(0L AS node) AS leader"
        )

    monkeypatch.setattr(near_duplicates, "_with_leaders", assign_single_bucket)
    monkeypatch.setattr(near_duplicates, "_MAX_MOVES", 2)
    # 200-word windows match if their offsets differ by at most 21. Only the last six bridge groups.
    group_sizes = {0: 60, 60: 30, 400: 50, 460: 30, 800: 40, 1200: 30, 1260: 30}
    tokens, starts = words(1500, 1), [
        start for start, size in group_sizes.items() for _ in range(size)
    ]
    starts += [20, 40, 420, 440, 1220, 1240]
    documents = [
        (n, " ".join([*tokens[start : start + 200], f"no{n}"]))
        for n, start in enumerate(starts)
    ]
    ranks = [(n, (group_sizes.get(start, 0), n)) for n, start in enumerate(starts)]
    ranks_df = spark.createDataFrame(
        ranks, "node long, standing struct<size: long, node: long>"
    )
    monkeypatch.setattr(near_duplicates, "_standings", lambda _: ranks_df)
    actual = sorted(
        near_duplicate_groups(
            make_corpus(spark, documents), block_documents=4
        ).collect()
    )
    assert actual == brute_force_duplicate_groups(documents, width=5)
    assert sum(row.kept for row in actual) == 4


def test_handles_edge_cases_and_similarity_at_threshold(spark):
    tokens = words(14, 4)
    long_text = generate_text(200_000, 5)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "two words two",
        "É",
        "é",
    ]
    texts += [" ".join(tokens), " ".join(tokens[:12]), " ".join(tokens[3:])]
    documents = list(enumerate([*texts, long_text, edited(long_text, 50, 6)]))
    actual = sorted(near_duplicate_groups(make_corpus(spark, documents)).collect())
    assert actual == brute_force_duplicate_groups(documents, width=5)
    assert [row.doc_id for row in actual if not row.kept] == [5, 10, 13]


def test_dedup_keeps_one_full_row_per_group(spark):
    text = generate_text(100, 7)
    rows = [(2, text), (2, text), (3, edited(text, 1, 8)), (None, "a"), (4, None)]
    documents = make_corpus(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted_rows(row[:2] for row in deduplicated.collect()) == [
        (2, text),
        (4, None),
        (None, "a"),
    ]


def test_empty_input(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []
