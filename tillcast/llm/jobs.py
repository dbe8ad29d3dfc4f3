"""Jobs that run each operator with production settings on a source's full ``documents`` table.

Tokenizer files are loaded from the directory specified by ``TOKENIZER_DIR``.
"""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from tillcast.llm.corpus import read_table
from tillcast.llm.exact_duplicates import exact_duplicate_groups
from tillcast.llm.minmax_hashing import SimilarityConfig
from tillcast.llm.mixing import MixConfig, plan_mix, repeating_weights
from tillcast.llm.near_duplicates import near_duplicate_groups
from tillcast.llm.packing import pack, tokenize_pieces
from tillcast.llm.personal_formats import mistyped_formats, standard_formats
from tillcast.llm.pseudonyms import pseudonymize
from tillcast.llm.repeated_passages import remove_repeated_passages
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from tillcast.llm.toxicity_training import train_toxicity

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
RECIPE = MixConfig(repeating_weights([3, 1, 2]), scale=1.5, max_epochs=2)

SECRET_KEY_CONF = "spark.tillcast.pseudonyms.secret"
DEMO_KEY = "a public key for trial runs"


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over 4-word shingles."""
    return near_duplicate_groups(
        read_table(spark, source, "documents"), SimilarityConfig(width=4)
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeats of 400+ bytes; return per-document removal stats and a digest of the kept text."""
    return remove_repeated_passages(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(read_table(spark, source, "documents"), COUNTING_TOKENIZER)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return exact_duplicate_groups(
        read_table(spark, source, "documents"), keep="largest"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return how many words to sample from each document to meet every source's target exactly."""
    word_level_config = replace(RECIPE, whole_documents=False)
    return plan_mix(read_table(spark, source, "documents"), word_level_config).ledger()


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a third of the labels held out."""
    documents = read_table(spark, source, "documents")
    return score_toxicity(documents, toxicity_model(documents, source)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def pseudonymized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pseudonymize PII in each document using the secret key set in ``SECRET_KEY_CONF``."""
    secret_key = spark.conf.get(SECRET_KEY_CONF, DEMO_KEY)
    if secret_key == DEMO_KEY:
        logging.getLogger(__name__).warning(
            "Anyone can undo these pseudonyms: set %s", SECRET_KEY_CONF
        )
    formats = standard_formats() + mistyped_formats()
    return pseudonymize(read_table(spark, source, "documents"), secret_key, formats)


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each piece's position in the packed training sequences and its token id checksum."""
    pieces = training_pieces(read_table(spark, source, "documents"), id_bytes=4)
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def training_pieces(documents: DataFrame, id_bytes: int = 2) -> DataFrame:
    """Tokenize documents into pieces with the packing tokenizer, whose ids all fit in two bytes."""
    return tokenize_pieces(
        documents, PACKING_TOKENIZER, CONTEXT_TOKENS, END_OF_DOCUMENT, id_bytes
    )


def toxicity_model(documents: DataFrame, source: str) -> ToxicityModel:
    labels = read_table(documents.sparkSession, source, "labels")
    return train_toxicity(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
