"""Allocate exact per-source block quotas to equal-sized shards, as a full shuffle would.

Each tree node represents a range of shards and holds their block counts per source. The left
child's blocks are sampled without replacement (a multivariate hypergeometric draw), and the right
child gets the remainder. Sampling is seeded per node, so subtrees can be expanded in separate tasks
and task retries are deterministic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

LEVELS_PER_TASK = 6

_COLUMNS = ["low", "high", "source_no", "first_slot", "n_blocks"]


def split_quotas(
    quotas: DataFrame, n_shards: int, seed: int, levels_per_task: int = LEVELS_PER_TASK
) -> DataFrame:
    """Split each ``source_no``'s ``n_blocks`` across shards whose totals differ by at most one.

    Returns ``shard``, ``source_no``, ``first_slot`` and ``n_blocks``. Each source's slots are
    assigned to shards in consecutive ranges.
    """

    def expand_subtree(node: pa.Table) -> pa.Table:
        node = node.sort_by("source_no")
        rows = np.column_stack([node[name].to_numpy() for name in _COLUMNS])
        return pa.table(
            list(np.concatenate(list(_split_node(rows, levels_per_task, seed))).T),
            _COLUMNS,
        )

    root = [lit(0), lit(n_shards), col("source_no"), lit(0), col("n_blocks")]
    nodes = (
        quotas.filter("n_blocks > 0")
        .select(*[c.cast("long") for c in root])
        .toDF(*_COLUMNS)
    )
    for _ in range(0, (n_shards - 1).bit_length(), levels_per_task):
        nodes = nodes.groupBy("low").applyInArrow(
            expand_subtree, ", ".join(f"{c} long" for c in _COLUMNS)
        )
    return nodes.select(
        col("low").alias("shard"), "source_no", "first_slot", "n_blocks"
    )


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    Unlike NumPy's multivariate hypergeometric sampler, this supports any population size. Bernoulli
    sampling selects a uniform subset of approximately the target size. Uniformly chosen items are
    then added or removed to reach the exact size, which keeps the sample uniform.
    """
    sampled_counts = rng.binomial(counts, sample_size / counts.sum())
    shortfall = sample_size - sampled_counts.sum()
    cumulative_counts = np.cumsum(
        counts - sampled_counts if shortfall > 0 else sampled_counts
    )
    categories = np.searchsorted(
        cumulative_counts,
        rng.choice(cumulative_counts[-1], abs(shortfall), replace=False),
        "right",
    )
    return sampled_counts + np.sign(shortfall) * np.bincount(
        categories, minlength=len(counts)
    )


def _split_node(node: np.ndarray, n_levels: int, seed: int) -> Iterator[np.ndarray]:
    """Split a node up to ``n_levels`` deep and yield the leaves. Rows follow ``_COLUMNS`` order."""
    low, high = node[0, :2].tolist()
    if n_levels == 0 or high - low == 1:
        yield node
        return
    sources, slots, counts = node[:, 2:].T
    middle = (low + high) // 2
    n_left = int(counts.sum()) * (middle - low) // (high - low)
    left = draw_without_replacement(
        np.random.default_rng([seed, low, high]), counts, n_left
    )
    right = counts - left
    for child in (low, middle, sources, slots, left), (
        middle,
        high,
        sources,
        slots + left,
        right,
    ):
        rows = np.column_stack(np.broadcast_arrays(*child))
        if len(rows := rows[rows[:, -1] > 0]):
            yield from _split_node(rows, n_levels - 1, seed)
