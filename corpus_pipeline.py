"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory. All
stages except the last preserve the input schema, including any extra columns. Null and empty
texts are deduplicated together: one copy reaches the mixing stage, which never samples documents
without words. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import jobs
from tillcast.llm.corpus import read_table
from tillcast.llm.exact_duplicates import drop_exact_duplicates
from tillcast.llm.mixing import mix_documents
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.packing import pack
from tillcast.llm.toxicity import drop_toxic
from tillcast.sources.folders import new_run_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a toxicity model trained on the ``labels`` table."""
    return drop_toxic(docs, jobs.toxicity_model(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (5-word shingles, similarity >= 80%)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match the target source weights, with one row per sampled copy."""
    return mix_documents(docs, jobs.RECIPE)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into pieces of 16-bit IDs and assign them positions in 4096-token sequences."""
    return pack(jobs.training_pieces(docs), jobs.CONTEXT_TOKENS)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Run all stages on the source documents and return the packed pieces.

    Each stage's output is written as Parquet to a new run directory under ``output_root``, which
    defaults to the shared directory.
    """
    run_dir = new_run_folder(spark, "corpus_pipeline", output_root)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
