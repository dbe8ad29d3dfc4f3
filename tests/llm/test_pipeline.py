from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import get_single_run_dir
from tests.llm.corpora import sorted_rows, generate_text
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_packing import get_validated_bin_loads, reference_pieces


def texts_of(table: pa.Table) -> list[tuple]:
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_each_stage_processes_previous_stage_output(spark, medium, tmp_path):
    packed = corpus_pipeline.run(spark, medium, str(tmp_path)).collect()
    documents = pq.read_table(f"{medium}/documents.parquet")
    outputs = [
        pq.read_table(get_single_run_dir(tmp_path) / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.schema.names == documents.schema.names for output in outputs)
    non_toxic, exact_deduped, near_deduped, mixed = map(texts_of, outputs)

    non_toxic_by_id = dict(non_toxic)
    labels = pq.read_table(f"{medium}/labels.parquet").to_pylist()
    confusion = Counter(
        (label["toxic"], label["doc_id"] in non_toxic_by_id) for label in labels
    )
    assert set(non_toxic) < set(texts_of(documents))
    assert (
        confusion[1, False] > 3 * confusion[1, True]
        and confusion[0, True] > 50 * confusion[0, False]
    )

    max_id_by_text = {text: doc_id for doc_id, text in sorted(non_toxic)}
    assert sorted(exact_deduped) == sorted(
        (doc_id, text) for text, doc_id in max_id_by_text.items()
    )
    assert sorted(dict(near_deduped)) == [
        row[0] for row in brute_force_duplicate_groups(exact_deduped, 5) if row[3]
    ]

    n_before, n_after = (
        sum(len(text.split()) for _, text in rows) for rows in (near_deduped, mixed)
    )
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert n_after == pytest.approx(1.5 * n_before, rel=0.03)

    expected_pieces = reference_pieces(mixed, 4096, "<u2")
    assert sorted_rows(row[:5] for row in packed) == sorted_rows(expected_pieces)
    assert (
        max(
            get_validated_bin_loads(
                [(row.sequence_id, row.offset, row.length) for row in packed]
            )
        )
        <= 4096
    )


@pytest.mark.parametrize("n_rows", [0, 6])
def test_handles_edge_cases_and_empty_tables(spark, tmp_path, n_rows):
    documents = {
        "doc_id": [1, 2, 3, 3, None, 5],
        "text": [
            None,
            "",
            "said twice",
            "said twice",
            "no id",
            generate_text(30_000, 1),
        ],
        "source": ["a", None, "b", "b", None, "a"],
        "row": ["extra"] * 6,
    }
    labels = {"doc_id": [1, 3, None, 5], "toxic": [0, 0, 1, None]}
    for name, columns in {"documents": documents, "labels": labels}.items():
        pq.write_table(pa.table(columns).slice(0, n_rows), tmp_path / f"{name}.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == ({3, None, 5} if n_rows else set())
