"""Weighted mixing of data sources into shuffled, equal-sized shards.

Each source's documents are concatenated in a random order that repeats every epoch, and its target
is filled from the start of that stream. The stream is split into blocks of equal word count. A
hypergeometric splitting tree determines how many blocks each shard gets from each source, a random
permutation selects the blocks, and each shard then shuffles its documents independently.

Only the source summary table, with one row per source, is processed in a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillcast.llm.corpus import (
    WORD_PATTERN,
    checkpoint,
    fetch_documents,
    row_key,
    text_or_empty,
)
from tillcast.llm.groups import salted_left_join, with_shuffled_offset
from tillcast.llm.splitting_tree import split_quotas

# Maps a source's name and index (in code point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources and the null source get ``default_weight``."""

    def get_weight(source_name: Column, _: Column) -> Column:
        entries = chain.from_iterable(
            (lit(k), lit(float(v))) for k, v in weights.items()
        )
        return coalesce(
            try_element_at(create_map(*entries), source_name), lit(default_weight)
        )

    return get_weight


def repeating_weights(weights: Sequence[float]) -> Weights:
    """Assign weights by source index, cycling through ``weights``."""
    return lambda _, source_index: get(
        lit([float(w) for w in weights]), source_index % len(weights)
    )


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a mix.

    A budget of ``scale`` times the total word count is allocated to sources by weight, with each
    source read at most ``max_epochs`` times. Any shortfall is redistributed to the other sources.
    With ``whole_documents``, the document that crosses a source's target is included in full if at
    least half of it fits. Without it, that document is truncated to the words that fit.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: float = 1.0
    whole_documents: bool = True
    block_words: int = 2048
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.scale, self.max_epochs, self.block_words, self.shard_blocks) <= 0:
            raise ValueError(
                "scale, max_epochs, block_words and shard_blocks must be positive"
            )


@dataclass(frozen=True)
class Mix:
    """A mix plan: ``documents`` has one row per input row, and ``draws`` one per sampled copy."""

    documents: DataFrame
    draws: DataFrame

    def ledger(self) -> DataFrame:
        """Return each document's source size and target, words ``taken`` and shard ``places``."""
        placements = array_sort(collect_list(struct("shard", "position"))).alias(
            "places"
        )
        sample_totals = self.draws.groupBy("row", "start").agg(
            F.sum("n_words").alias("taken"), placements
        )
        return self.documents.join(sample_totals, ["row", "start"], "left").select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "stream.source",
            coalesce("places", array()).alias("places"),
        )


def plan_mix(documents: DataFrame, config: MixConfig) -> Mix:
    """Plan how often each document is sampled, and each sample's ``shard`` and ``position``.

    Sizes are word counts of the full text. A text that is null or has no words has size 0 and is
    never sampled. Null is treated as a regular source, and sources with non-positive weights are
    not sampled. Each row is a separate document, even if its id is null or duplicated. Empty input
    produces empty output. The result depends only on the input rows and the config.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    columns = (
        row_key("source").alias("row"),
        struct("source").alias("stream"),
        word_count.alias("size"),
    )
    doc_sizes = checkpoint(documents.select(*columns))
    sources = checkpoint(_compute_source_targets(doc_sizes, config))
    with_targets = salted_left_join(doc_sizes, sources, "stream", ["row"])
    doc_offsets = with_shuffled_offset(
        with_targets, "source_no", ["row"], col("size"), "start", config.seed
    )
    doc_offsets = checkpoint(doc_offsets)

    sharded = _sample_within_quotas(doc_offsets, config).join(
        _assign_blocks_to_shards(sources, config), ["source_no", "block"]
    )
    sample_key = ["source_no", "start", "epoch"]
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(config.seed), *sample_key), *sample_key
    )
    position = (row_number().over(shard_window) - 1).alias("position")
    return Mix(
        doc_offsets,
        sharded.select("row", "start", "epoch", "n_words", "shard", position),
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one full document row per sample, partitioned by shard and sorted by position."""
    if not config.whole_documents:
        raise ValueError(
            "Rows can be mixed only whole; use plan_mix to take parts of them"
        )
    samples = checkpoint(
        plan_mix(documents, config).draws.select("row", "shard", "position")
    )
    mixed = fetch_documents(documents, row_key("source"), samples)
    return (
        mixed.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("document.*")
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target word count and required number of blocks.

    Uses water-filling: sources are exhausted in order of capacity per unit weight. For each source,
    assuming all earlier ones are exhausted gives the remaining words per unit weight. The maximum
    of these rates is the value that iterative redistribution converges to.
    """
    sources = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    source_name = col("stream.source")
    source_index = row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1
    weight = greatest(config.weights(source_name, col("source_no")), lit(0.0))
    weighted_sources = sources.withColumn("source_no", source_index).withColumn(
        "weight", weight
    )

    capacity = col("source_size") * float(config.max_epochs)
    exhaustion_order = struct(
        col("weight") == 0, try_divide(capacity, col("weight")), "source_no"
    )
    global_window = Window.partitionBy()
    prior_capacity = F.sum(capacity).over(Window.orderBy(exhaustion_order)) - capacity
    remaining_budget = (
        F.sum("source_size").over(global_window) * float(config.scale) - prior_capacity
    )
    rate = try_divide(
        remaining_budget, F.sum("weight").over(Window.orderBy(exhaustion_order.desc()))
    )
    fair_share = coalesce(F.max("rate").over(global_window), lit(0.0)) * col("weight")
    targets = weighted_sources.withColumn("rate", rate).withColumn(
        "target", least(capacity, fair_share)
    )
    quota = least(F.round("target").cast("long"), floor(capacity))
    return targets.select(
        "stream",
        "source_no",
        "source_size",
        "target",
        quota.alias("quota"),
        ceil(quota / config.block_words).alias("n_blocks"),
    )


def _sample_within_quotas(doc_offsets: DataFrame, config: MixConfig) -> DataFrame:
    """Select the documents within their source's quota in each epoch and add their starting block."""
    epochs = explode(sequence(lit(0), lit(math.ceil(config.max_epochs) - 1)))
    size = col("size")
    stream_offset = col("epoch") * col("source_size") + col("start")
    n_words = least(size, col("quota") - stream_offset)
    if config.whole_documents:
        n_words = when(2 * n_words >= size, size)
    block = call_function("div", stream_offset, lit(config.block_words))
    samples = doc_offsets.withColumn("epoch", epochs).withColumns(
        {"n_words": n_words, "block": block}
    )
    return samples.filter("n_words > 0")


def _assign_blocks_to_shards(sources: DataFrame, config: MixConfig) -> DataFrame:
    n_blocks = sources.agg(F.sum("n_blocks")).first()[0] or 1
    quotas = split_quotas(sources, -(-n_blocks // config.shard_blocks), config.seed)
    slot = explode(sequence("first_slot", col("first_slot") + col("n_blocks") - 1))
    slots = checkpoint(quotas.repartition("shard")).select(
        "shard", "source_no", slot.alias("slot")
    )
    return with_shuffled_offset(
        slots, "source_no", ["slot"], lit(1), "block", config.seed
    )
