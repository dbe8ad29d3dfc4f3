import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_corpus, sorted_rows, generate_text
from tillcast.llm import jobs
from tillcast.llm.mixing import (
    MixConfig,
    mix_documents,
    named_weights,
    plan_mix,
    repeating_weights,
)
from tillcast.llm.splitting_tree import draw_without_replacement, split_quotas

RECIPE = MixConfig(
    repeating_weights([3, 1, 2]), 1.5, 2, False, block_words=50, shard_blocks=8
)


def reference_source_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: [3, 1, 2][i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped,
        )
        targets = {
            name: budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_targets_are_met(ledger: list, documents: list[tuple]) -> None:
    doc_sizes = [
        (i, len(re.findall(r"[^\x20\x09-\x0D]+", t or "")), s) for i, t, s in documents
    ]
    assert sorted_rows((r.doc_id, r.size, r.source) for r in ledger) == sorted_rows(
        doc_sizes
    )
    source_sizes = defaultdict(int)
    sampled_words = Counter()
    shard_positions = defaultdict(list)
    for row in ledger:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        for shard, position in row.places:
            shard_positions[shard].append(position)
    targets = reference_source_targets(source_sizes)
    for row in ledger:
        assert (
            row.source_size == source_sizes[row.source]
            and 0 <= row.taken <= 2 * row.size
        )
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in shard_positions.values()
    )


def test_samples_have_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    counts = np.array([30, 0, 10, 60])
    samples = np.array([draw_without_replacement(rng, counts, 40) for _ in range(8000)])
    probs = counts / 100
    assert (
        (samples.sum(axis=1) == 40).all()
        and (samples <= counts).all()
        and (samples >= 0).all()
    )
    assert samples.mean(axis=0) == pytest.approx(40 * probs, rel=0.02)
    assert samples.var(axis=0) == pytest.approx(
        40 * probs * (1 - probs) * 60 / 99, rel=0.06
    )
    assert draw_without_replacement(rng, counts * 10**9, 10**10).sum() == 10**10


def test_split_quotas_assigns_each_slot_once_across_balanced_shards(spark):
    quotas = {0: 1000, 1: 3, 2: 0, 3: 240}
    quotas_df = spark.createDataFrame(quotas.items(), "source_no int, n_blocks long")
    leaves = sorted(split_quotas(quotas_df, 37, seed=1, levels_per_task=2).collect())
    assert leaves == sorted(split_quotas(quotas_df, 37, seed=1).collect())
    shard_sizes, slots = Counter(), defaultdict(list)
    for shard, source, first_slot, n_blocks in leaves:
        shard_sizes[shard] += n_blocks
        slots[source] += range(first_slot, first_slot + n_blocks)
    assert len(shard_sizes) == 37 and set(shard_sizes.values()) == {33, 34}
    assert all(slots[source] == list(range(quota)) for source, quota in quotas.items())


def test_job_meets_source_targets(spark, medium):
    table = pq.read_table(
        f"{medium}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    documents = [tuple(row.values()) for row in table.to_pylist()]
    assert_targets_are_met(jobs.source_mix(spark, medium).collect(), documents)


def test_mix_handles_edge_cases_and_is_independent_of_partitioning(spark, configure):
    sources = ["hot", "hot", "hot", "Z", "é", "", None, "～", "🙂"]
    documents = [(n, generate_text(5 + n % 40, n), sources[n % 9]) for n in range(300)]
    documents += [
        (300, None, "blank"),
        (301, " ", "hot"),
        (302, generate_text(20_000, 1), "long"),
    ]
    documents += [(303, "a b", "Z"), (303, "a b", "Z"), (None, "c", None)]
    ledger = plan_mix(make_corpus(spark, documents), RECIPE).ledger().collect()
    assert_targets_are_met(ledger, documents)
    configure({"spark.sql.shuffle.partitions": "5"})
    rerun = plan_mix(make_corpus(spark, documents[::-1]), RECIPE).ledger().collect()
    assert sorted_rows(rerun) == sorted_rows(ledger)


def test_mix_returns_one_full_row_per_sampled_copy(spark):
    rows = [
        (n, generate_text(10, n), ["rare", "unnamed", "web", "web"][n % 4])
        for n in range(200)
    ]
    documents = make_corpus(spark, rows)
    config = MixConfig(named_weights({"rare": 9, "web": 1}), scale=0.75, max_epochs=2)
    mixed = mix_documents(documents, config)
    copy_counts = Counter(row[:3] for row in mixed.collect())
    assert mixed.columns == documents.columns and copy_counts.keys() <= set(rows)
    assert Counter((row[2], n) for row, n in copy_counts.items()) == {
        ("rare", 2): 50,
        ("web", 1): 50,
    }


def test_empty_input(spark):
    assert plan_mix(make_corpus(spark, []), RECIPE).ledger().collect() == []
    assert (
        mix_documents(
            make_corpus(spark, []), replace(RECIPE, whole_documents=True)
        ).collect()
        == []
    )
