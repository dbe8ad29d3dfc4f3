"""Near-duplicate detection using banded min-max hashing (LSH) with exact verification.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each bucket with multiple members picks its most central member as its hub. Buckets that share a
   hub form a cell, so a document is shuffled once per cell rather than per band or candidate pair.
3. Cells are split into bounded blocks, with the hub replicated to each. Tasks compare the full
   shingle sets in a block and emit one edge per member. This connects most of a large duplicate
   cluster in linear time.
4. In a multi-block cell, members not yet connected to the hub are compared with all other members
   in bounded tiles, unless they have too many unique shingles to match any of them.
5. Members of another large cluster that are too dissimilar to the hub to match anything connected
   to it are instead reassigned to a new cell, where steps 3 to 5 repeat. This keeps the cost of
   large clusters linear even when they share buckets.

Bucket sizes are not capped, and candidate pairs are never materialized as rows.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    expr,
    first,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.components import find_connected_components
from tillcast.llm.corpus import checkpoint, fetch_documents, row_key
from tillcast.llm.groups import (
    into_tiles,
    map_groups,
    salted_left_join,
    with_group_aggregates,
)
from tillcast.llm.hashing import Shingles
from tillcast.llm.minmax_hashing import (
    SKETCH_TYPE,
    SimilarityConfig,
    merge_similar_components,
    sketch,
)
from tillcast.llm.text_blocks import (
    TextBlock,
    list_array,
    lengths_to_offsets,
    apply_text_block_udf,
    struct_array,
    to_utf8_bytes,
)

BLOCK_DOCUMENTS = 256

# When sizing blocks, a document's weight is its shingle count divided by this, rounded up.
_SHINGLES_PER_DOCUMENT = 2048
# Maximum rounds of cell reassignment. Any remaining members are then compared in tiles.
_MAX_MOVES = 4


def near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Edges are verified on full shingle sets regardless of text length; the threshold is inclusive.
    Null texts and texts without words have no shingles or edges. Duplicate rows get the same result.
    A row with a null id has no edges or component and is kept. Empty input gives empty output.
    """
    return _build_duplicate_groups(documents, config, block_documents).drop("row")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group, with all its columns. Identical rows are deduplicated too."""
    kept_keys = (
        _build_duplicate_groups(documents, config, BLOCK_DOCUMENTS)
        .filter("kept")
        .select("row")
        .distinct()
    )
    return fetch_documents(documents, row_key(), kept_keys).select("document.*")


def _build_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig, block_documents: int
) -> DataFrame:
    sketch_col = apply_text_block_udf(
        "text", lambda blocks: (sketch(b, config) for b in blocks), SKETCH_TYPE
    )
    sketches = documents.select(row_key().alias("row"), sketch_col.alias("sketch"))
    sketches = checkpoint(sketches.select("row", "row.doc_id", "sketch.*"))
    distinct_sets = (
        sketches.filter("doc_id IS NOT NULL")
        .groupBy("set_digest")
        .agg(
            F.min("doc_id").alias("node"),
            first("n_shingles").alias("n_shingles"),
            first("buckets").alias("buckets"),
        )
    )

    texts = documents.select(
        col("doc_id").cast("long").alias("node"), to_utf8_bytes("text").alias("text")
    )
    edge_dfs = _find_verified_edges(
        texts, _with_leaders(distinct_sets), config, block_documents
    )
    edges = reduce(DataFrame.union, edge_dfs).filter("parent != node")
    roots = find_connected_components(edges.select("node", "parent"))

    components = distinct_sets.join(roots, "node", "left").selectExpr(
        "set_digest", "nvl(parent, node) root"
    )
    component_id = expr("if(doc_id IS NULL OR n_shingles = 0, doc_id, root)")
    return salted_left_join(sketches, components, "set_digest", ["row"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "row",
    )


def _find_verified_edges(
    texts: DataFrame,
    leader_assignments: DataFrame,
    config: SimilarityConfig,
    block_documents: int,
) -> Iterator[DataFrame]:
    """Yield verified edges that connect all matching members of each leader's cell."""
    for iteration in range(_MAX_MOVES + 1):
        members = checkpoint(
            texts.join(
                _assign_cells(leader_assignments, block_documents).hint("merge"), "node"
            )
        )
        block_edges = checkpoint(_compare(_blocks(members), config))
        yield block_edges
        multi_block_edges = block_edges.filter("n_blocks > 1")
        if multi_block_edges.filter("apart").isEmpty():
            return
        if iteration == 0:
            priorities = _standings(multi_block_edges)

        unresolved = _find_unresolved_members(
            members, multi_block_edges.join(priorities, "node", "left"), config
        )
        should_reassign = expr("distant AND standing IS NOT NULL") & lit(
            iteration < _MAX_MOVES
        )
        unresolved = checkpoint(unresolved.withColumn("moving", should_reassign))
        yield _compare(_build_unresolved_tiles(unresolved, block_documents), config)
        to_reassign = unresolved.filter("moving").select(
            "node", "n_shingles", "hub", "standing"
        )
        if to_reassign.isEmpty():
            return
        texts = members.select("node", "text")
        leader_assignments = with_group_aggregates(
            to_reassign, "hub", ["node"], leader=(F.max, "standing")
        )


def _with_leaders(distinct_sets: DataFrame) -> DataFrame:
    """Return one row per document and shared bucket, with that bucket's ``leader``."""
    member_cols = ["node", "n_shingles"]
    entries = distinct_sets.select(*member_cols, explode("buckets").alias("bucket"))
    with_bucket_size = with_group_aggregates(
        entries, "bucket", ["node"], crowd=(F.sum, lit(1))
    )

    # Rank by total bucket size: the source of many edited copies is in the most and largest buckets.
    priority = struct(-F.sum("crowd"), "node").alias("standing")
    candidates = with_bucket_size.filter("crowd > 1").groupBy(member_cols)
    candidates = checkpoint(
        candidates.agg(priority, collect_set("bucket").alias("buckets"))
    )
    entries = candidates.withColumn("bucket", explode("buckets"))
    return with_group_aggregates(
        entries, "bucket", ["node"], leader=(F.min, "standing")
    )


def _standings(multi_block_edges: DataFrame) -> DataFrame:
    """Rank members of large clusters for leader selection: largest cluster first, then its hub."""
    priority = struct("n_blocks", expr("node = hub AS is_hub"), "node")
    return (
        multi_block_edges.filter("NOT apart")
        .groupBy("node")
        .agg(F.max(priority).alias("standing"))
    )


def _assign_cells(leader_assignments: DataFrame, block_documents: int) -> DataFrame:
    """Collect each document's cells, one per leader, with the number of blocks in each."""
    cells = checkpoint(
        leader_assignments.selectExpr(
            "node", "n_shingles", "leader.node AS hub"
        ).distinct()
    )
    with_load = with_group_aggregates(
        cells, "hub", ["node"], load=(F.sum, _load(block_documents))
    )
    cell = struct("hub", ceil(col("load") / block_documents).alias("n_blocks"))
    return with_load.groupBy("node").agg(
        F.max("n_shingles").alias("n_shingles"), collect_set(cell).alias("cells")
    )


def _blocks(members: DataFrame) -> DataFrame:
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    assigned_block = array(_hash_block_id("n_blocks"))
    block_ids = when(col("node") == col("hub"), all_blocks).otherwise(assigned_block)
    exploded = members.select("node", "text", inline("cells")).withColumn(
        "block", explode(block_ids)
    )
    return exploded.withColumns({"tile": struct("hub", "block"), "parent": col("node")})


def _find_unresolved_members(
    members: DataFrame, multi_block_edges: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return members of multi-block cells that may have an edge the per-block comparison missed."""
    in_multi_block_cell = exists("cells", lambda cell: cell["n_blocks"] > 1)
    candidates = _filter_by_shared_shingles(members.filter(in_multi_block_cell), config)
    # Hubs have already been compared with every member of their cell.
    return _filter_by_overlap_bound(
        checkpoint(candidates.join(multi_block_edges.filter("node != hub"), "node")),
        config,
    )


def _build_unresolved_tiles(unresolved: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles that compare each disconnected, non-reassigned member with its whole cell."""
    is_outer = expr("apart AND NOT moving")
    with_load = with_group_aggregates(
        unresolved.withColumn("load", _load(block_documents)),
        "hub",
        ["node"],
        outer_load=(F.sum, col("load") * is_outer.cast("int")),
        cell_load=(F.sum, "load"),
    ).filter("outer_load > 0")
    with_block_counts = with_load.withColumns(
        {
            "n_outer": ceil(col("outer_load") / block_documents),
            "n_inner": ceil((col("cell_load") - col("outer_load")) / block_documents),
        }
    )
    # Outer blocks are numbered first. Inner blocks are only compared with outer blocks.
    inner_block_id = col("n_outer") + _hash_block_id("n_inner")
    block_id = when(is_outer, _hash_block_id("n_outer")).otherwise(inner_block_id)
    n_paired_blocks = col("n_outer") + col("n_inner") * is_outer.cast("int")
    return into_tiles(with_block_counts, "hub", block_id, n_paired_blocks)


def _filter_by_shared_shingles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with all others combined to possibly match one.

    ``slack`` is non-negative if the shared shingles suffice to match a document of the same size.
    """

    def count_shingles(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        """Emit each shingle's per-block document frequency on the first row that contains it."""
        for block in blocks:
            shingles = Shingles.of(block, config.width)
            hashes, first_indices, _, counts = np.unique_all(
                shingles.hashes.view(np.int64)
            )
            order = np.argsort(first_indices)
            frequencies = struct_array(hash=hashes[order], n=counts[order])
            yield list_array(
                np.searchsorted(first_indices[order], shingles.offsets), frequencies
            )

    # Exploding a named column would make Spark infer a filter that recomputes the hashes.
    shingle_counts = inline(
        apply_text_block_udf(
            "text", count_shingles, "array<struct<hash: long, n: long>>"
        )
    )
    by_hash = members.select("node", shingle_counts).groupBy("hash")
    unique_shingles = by_hash.agg(
        F.sum("n").alias("n"), F.min("node").alias("node")
    ).filter("n = 1")
    with_unique_counts = members.join(
        unique_shingles.groupBy("node").count(), "node", "left"
    )
    n_common = expr("n_shingles - nvl(count, 0)")
    threshold = config.percent * col("n_shingles")
    slack = (100 + config.percent) * n_common - 2 * threshold
    return with_unique_counts.filter(100 * n_common >= threshold).select(
        "node", "text", "n_shingles", n_common.alias("n_common"), slack.alias("slack")
    )


def _filter_by_overlap_bound(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that could match the best-case candidate in their cell.

    The overlap of two members is bounded by the shared shingle count of either. Their slacks must
    therefore sum to at least 0, and one with negative slack needs a sufficiently smaller candidate.

    The overlap is also bounded by one member's shingles in the hub plus the other's outside it. A
    member is ``distant`` if this bound rules out a match with every member connected to the hub.
    """

    def overlap_margin(overlap_expr: str) -> Column:
        return (100 + config.percent) * expr(overlap_expr) - config.percent * col(
            "n_shingles"
        )

    with_bounds = with_group_aggregates(
        candidates,
        "hub",
        ["node"],
        best=(F.max, "slack"),
        best_apart=(F.max, expr("if(apart, slack, NULL)")),
        best_follower=(
            F.max,
            when(~col("apart"), overlap_margin("n_common - n_of_hub")),
        ),
        smallest=(F.min, "n_shingles"),
    )
    size_filtered = with_bounds.filter(
        f"slack + {config.percent} * (n_shingles - smallest) >= 0"
    )
    below_threshold = coalesce(
        overlap_margin("n_of_hub") + col("best_follower") < 0, lit(True)
    )
    matchable = size_filtered.filter("slack + if(apart, best, best_apart) >= 0")
    return matchable.select(
        *candidates.columns, (col("apart") & below_threshold).alias("distant")
    )


def _compare(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Link each ``parent`` to its component's smallest, setting ``apart`` if not connected to the hub.

    In the blocks of a multi-block cell, ``n_of_hub`` counts the shingles shared with the hub.
    """

    def compare_tiles(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> pa.RecordBatch:
        shingles = Shingles.of(TextBlock.of(batch["text"]), config.width)
        parents = batch["parent"].to_numpy().copy()
        is_disconnected = np.ones(len(batch), bool)
        is_hub = batch["node"].to_numpy() == batch["hub"].to_numpy()
        is_multi_block = batch["n_blocks"].to_numpy() > 1
        hub_overlap = np.zeros(len(batch), np.int64)
        for tile in map(slice, tile_offsets, tile_offsets[1:]):
            offsets = shingles.offsets[tile.start : tile.stop + 1]
            hashes = shingles.hashes[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            parents[tile] = merge_similar_components(
                hashes, offsets, parents[tile], config.percent
            )
            is_disconnected[tile] = ~np.isin(parents[tile], parents[tile][is_hub[tile]])
            if is_multi_block[tile.start] and is_hub[tile].any():
                in_hub = np.isin(
                    hashes, hashes[np.repeat(is_hub[tile], np.diff(offsets))]
                )
                hub_overlap[tile] = np.diff(lengths_to_offsets(in_hub)[offsets])
        result_cols = {
            "node": batch["parent"],
            "parent": parents,
            "apart": is_disconnected,
            "n_of_hub": hub_overlap,
        }
        return pa.record_batch(
            {"hub": batch["hub"], "n_blocks": batch["n_blocks"], **result_cols}
        )

    projected = tiles.select("tile", "hub", "n_blocks", "node", "parent", "text")
    schema = (
        "hub long, n_blocks long, node long, parent long, apart boolean, n_of_hub long"
    )
    return map_groups(projected, "tile", compare_tiles, schema)


def _load(block_documents: int) -> Column:
    return least(ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT), lit(block_documents))


def _hash_block_id(n_blocks: str) -> Column:
    return pmod(xxhash64("node", "hub"), col(n_blocks))
