"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.llm.text_blocks import TextBlock

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "copy",
    "kept",
    "size",
    "start",
    "score",
    "_salt",
    "shard",
    "a.b",
]


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    documents = spark.createDataFrame(table).repartition(2)
    return documents.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_stored_documents(source: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{source}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = "abcdefghijklmnoé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def edited(text: str, n_edits: int, seed: int) -> str:
    """Return the text with randomly selected words replaced."""
    tokens = text.split(" ")
    for i, word in zip(
        random.Random(seed).sample(range(len(tokens)), n_edits), words(99, seed)
    ):
        tokens[i] = word + "z"
    return " ".join(tokens)


def make_text_block(texts: Iterable[str | bytes]) -> TextBlock:
    return TextBlock.of(pa.array(list(texts), pa.binary()))


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
