"""Exact text deduplication by a tree merge of sorted digest runs, using only built-in functions.

Rows are hash-partitioned by id across the leaves of a tree, and each leaf sorts its digests into a
run. At every level, ``fan_in`` runs whose numbers differ in the last digit are merged, as in a
binomial reduction. The merged run is split into ``fan_in`` times as many digest ranges as its
inputs, so every level, including the root, has the same parallelism as the leaves. Each run holds
one entry per text, so no merge sees a text more than ``fan_in`` times, however many duplicates it
has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    lower,
    pmod,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from tillcast.llm.corpus import checkpoint, fetch_documents, row_key, text_or_empty
from tillcast.llm.groups import salted_left_join
from tillcast.operators.execution import shuffle_partitions

FAN_IN = 16

# Placing several nodes of a tree level in each partition keeps partition sizes balanced.
_NODES_PER_PARTITION = 8


def exact_duplicate_groups(
    documents: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Full texts are compared without normalisation, and null is treated as empty. Each duplicate
    group keeps its ``"smallest"`` or ``"largest"`` id. Repeated rows are all counted and get the
    same result. A row with a null id is kept only if every id in its group is null. Empty input
    produces empty output.
    """
    entries = checkpoint(_build_hash_entries(documents))
    groups = merge_duplicate_entries(entries, keep, fan_in).select(
        "proof", "keep_id", "group_size"
    )
    return salted_left_join(entries, groups, "proof", ["doc_id"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("proof")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return one row per distinct text, preserving all columns."""
    groups = merge_duplicate_entries(_build_hash_entries(documents), keep)
    key = struct(col("keep_id").alias("doc_id"), col("digest").alias("content"))
    keys_to_keep = groups.select(key.alias("row"))
    return fetch_documents(documents, row_key(), keys_to_keep).select("document.*")


def merge_duplicate_entries(
    entries: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Merge ``(doc_id, digest, proof)`` into one ``(digest, proof, keep_id, group_size)`` per text.

    Entries are sorted and partitioned by the 64-bit ``digest``. They are merged only if ``proof``
    (the text's SHA-256) also matches, so digest collisions do not merge distinct texts.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two")
    digit_bits = fan_in.bit_length() - 1
    leaf_bits = (_NODES_PER_PARTITION * shuffle_partitions(entries) - 1).bit_length()
    n_levels = -(-leaf_bits // digit_bits)

    def apply_keep_order(id_col: Column) -> Column:
        """Reverse the id order by bitwise NOT for ``"largest"``. A second call restores the id."""
        return bitwise_not(id_col) if keep == "largest" else id_col

    doc_id = col("doc_id")
    runs = entries.select(
        pmod(xxhash64(doc_id), lit(fan_in**n_levels)).alias("run"),
        lit(0).alias("range"),
        "digest",
        "proof",
        struct(
            doc_id.isNull().alias("missing"), apply_keep_order(doc_id).alias("id")
        ).alias("first"),
        lit(1).alias("group_size"),
    )
    runs = _shuffle_and_merge(runs)
    for level in range(1, n_levels + 1):
        parent_run = shiftright("run", digit_bits)
        digest_range = shiftrightunsigned("digest", 64 - level * digit_bits)
        runs = _shuffle_and_merge(
            runs.withColumns({"run": parent_run, "range": digest_range})
        )
    return runs.select(
        "digest",
        "proof",
        apply_keep_order(col("first.id")).alias("keep_id"),
        "group_size",
    )


def _shuffle_and_merge(runs: DataFrame) -> DataFrame:
    """Repartition runs by tree node and merge adjacent duplicates in digest order.

    Spark computes the minimum of a struct with a sort-based aggregate, which streams the sorted
    entries and buffers only one at a time.
    """
    repartitioned = runs.repartition("run", "range")
    return repartitioned.groupBy("run", "range", "digest", "proof").agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )


def _build_hash_entries(documents: DataFrame) -> DataFrame:
    key = row_key()
    return documents.select(
        key["doc_id"].alias("doc_id"),
        key["content"].alias("digest"),
        unhex(sha2(text_or_empty(), 256)).alias("proof"),
    )
