import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    make_corpus,
    sorted_rows,
    generate_text,
    read_stored_documents,
)
from tests.llm.test_token_counts import load_reference_encoder
from tillcast.llm import jobs
from tillcast.llm.packing import assemble_sequences, pack, tokenize_pieces
from tillcast.llm.packing_plan import plan_packing

TOKENIZER_FILE = "word_bpe_49k.json"


def reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_items:
        loads.append(large_items.pop())
        if candidates := [
            length for length in large_items if loads[-1] + length <= capacity
        ]:
            large_items.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_validated_bin_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    """Assert ``(sequence_id, offset, length)`` placements are contiguous and return sorted loads."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


def reference_pieces(
    documents: list[tuple], capacity: int, id_type: str = "<u4"
) -> list[tuple]:
    encode = load_reference_encoder(TOKENIZER_FILE)
    pieces = []
    for doc_id, text in documents:
        token_ids = np.array([*encode(text or ""), 1], id_type)
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


@given(st.data(), st.integers(1, 40))
def test_plan_matches_item_by_item_packing(data, capacity):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 12)))
    placements, items = [], defaultdict(list)
    for length, start, end, first_bin, per_bin, offset in plan_packing(
        counts, capacity
    ):
        items[length] += range(start, end)
        for i in range(end - start):
            placements.append(
                (first_bin + i // per_bin, offset + i % per_bin * length, length)
            )
    assert items == {length: list(range(count)) for length, count in counts.items()}
    assert get_validated_bin_loads(placements) == reference_bin_loads(
        list(Counter(counts).elements()), capacity
    )


def test_plan_stays_small_for_a_trillion_pieces():
    counts = {length: 10**12 // (length + 300) for length in range(1, 4097)}
    assert len(plan_packing(counts, 4096)) < 50_000


def test_job_matches_reference_tokenizer_and_packs_efficiently(spark, medium):
    rows = jobs.packed_pieces(spark, medium).collect()
    expected = reference_pieces(read_stored_documents(medium), 4096)
    assert sorted(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    loads = get_validated_bin_loads(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert loads == reference_bin_loads([piece[3] for piece in expected], 4096)
    assert len(loads) <= 1.01 * sum(loads) / 4096 + 1


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        "x <|endoftext|> Y",
        generate_text(20_000, 1),
        *["b c"] * 70,
    ]
    documents = [*enumerate(texts), (90, "twice"), (90, "twice"), (None, "nameless")]
    pieces = tokenize_pieces(
        make_corpus(spark, documents), TOKENIZER_FILE, 64, end_id=1
    )
    packed = pack(pieces.withColumns({"item": lit("mine"), "offset": lit("old")}), 64)
    rows = packed.collect()
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(
        reference_pieces(documents, 64)
    )
    assert (
        max(
            get_validated_bin_loads(
                [(row.sequence_id, row.offset, row.length) for row in rows]
            )
        )
        == 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )
    assert {row.item for row in rows} == {"mine"}


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_empty_input(spark):
    assert (
        pack(
            tokenize_pieces(make_corpus(spark, []), TOKENIZER_FILE, 64, end_id=1), 64
        ).collect()
        == []
    )
