"""Pack tokenized documents into fixed-capacity training sequences with minimal splitting.

The result matches a single pass over the whole corpus, regardless of partitioning. The plan is
computed from the length histogram, which has at most ``capacity`` rows. Spark numbers the pieces
of each length and joins them to the plan to look up their positions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from tillcast.llm.corpus import checkpoint
from tillcast.llm.groups import with_shuffled_offset
from tillcast.llm.packing_plan import Placement, plan_packing
from tillcast.llm.text_blocks import (
    TextBlock,
    list_array,
    lengths_to_offsets,
    apply_text_block_udf,
    concat_ranges,
)
from tillcast.llm.vocabularies import (
    ID_TYPE,
    TOKENIZER_BLOCK_BYTES,
    CachedBpeEncoder,
    load_vocabulary,
)


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, encoded as little-endian
    unsigned integers of ``id_bytes`` bytes; a token id that overflows raises an error. A null or
    empty text yields only ``end_id``. Rows are processed independently, regardless of ``doc_id``.
    Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")
    vocabulary = load_vocabulary(tokenizer_path)

    def encode(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        encoder = CachedBpeEncoder(vocabulary)
        for block in blocks:
            pre_tokens = vocabulary.cut(block)
            distinct_encodings = encoder.packed_ids(pre_tokens.distinct).to_arrow()
            packed = TextBlock.of(distinct_encodings.take(pre_tokens.indices))
            offsets = packed.offsets[pre_tokens.offsets] // ID_TYPE.itemsize
            ids = np.insert(packed.data.view(ID_TYPE), offsets[1:], end_id)
            offsets += np.arange(len(offsets))

            n_pieces = (np.diff(offsets) + capacity - 1) // capacity
            starts = np.repeat(offsets[:-1], n_pieces) + capacity * concat_ranges(
                0, n_pieces
            )
            cast_ids = pa.array(ids).cast(f"uint{8 * id_bytes}").to_numpy()
            pieces = TextBlock(
                cast_ids.view(np.uint8), np.append(starts, len(ids)) * id_bytes
            )
            yield list_array(
                lengths_to_offsets(n_pieces), pieces.to_arrow().cast(pa.binary())
            )

    pieces = apply_text_block_udf(
        "text", encode, "array<binary>", TOKENIZER_BLOCK_BYTES
    )
    return documents.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"octet_length(ids) div {id_bytes}").alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Pieces longer than a third of ``capacity`` are paired greedily, and the rest are placed by
    best-fit decreasing. The input requires ``doc_id``, ``piece`` and a ``length`` between 1 and
    ``capacity``. Other columns pass through, but any existing ``sequence_id`` or ``offset`` is
    overwritten. Ties are broken by a hash of ``doc_id`` and ``piece``, and duplicate rows are
    placed separately. Empty input gives empty output.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    # Map all invalid lengths to 0 so that the collected histogram is bounded for any input.
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    placements = plan_packing(dict(pieces.groupBy(length).count().collect()), capacity)
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), list(Placement._fields))
    )

    nested = pieces.select("doc_id", "piece", "length", struct("*").alias("whole"))
    numbered = with_shuffled_offset(
        nested, "length", ["doc_id", "piece"], lit(1), "item"
    )
    joined = numbered.join(broadcast(plan), "length")
    return joined.filter("item >= first_item AND item < end_item").selectExpr(
        "whole.*",
        "first_bin + (item - first_item) div per_bin AS sequence_id",
        "first_offset + (item - first_item) % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
