"""Exact token counting with a fast path that skips BPE merges for single-token words.

Each vocabulary string is first encoded on its own to find those that produce exactly one token.
Vocabulary membership alone does not guarantee this, since the merge order may segment the string
differently. Tasks count these pre-tokens directly and pass only the rest to the tokenizer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tillcast.llm.corpus import text_or_empty
from tillcast.llm.text_blocks import TextBlock, apply_text_block_udf, struct_array
from tillcast.llm.vocabularies import (
    ID_TYPE,
    TOKENIZER_BLOCK_BYTES,
    CachedBpeEncoder,
    Vocabulary,
    load_vocabulary,
)


def find_single_token_strings(vocabulary: Vocabulary) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token on their own."""
    strings = vocabulary.strings()
    return [
        text
        for text, ids in zip(strings, vocabulary.encoder()(strings))
        if len(ids) == 1
    ]


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole`` (fast-path tokens) for each row.

    Counts match the tokenizer's own library on the full text, without truncation or added special
    tokens. Null text is treated as empty and has zero tokens. Rows are counted independently,
    regardless of ID, and empty input yields empty output. No shuffle is required, and executors do
    not need a copy of the tokenizer file.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    single_token_strings = pa.array(
        find_single_token_strings(vocabulary), pa.large_binary()
    )

    def count_block_tokens(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        encoder = CachedBpeEncoder(vocabulary)
        for block in blocks:
            pre_tokens = vocabulary.cut(block)
            is_single_token = pc.is_in(
                pre_tokens.distinct, single_token_strings
            ).to_numpy(zero_copy_only=False)
            encoded = encoder.packed_ids(pre_tokens.distinct.filter(~is_single_token))
            lengths = np.ones(len(is_single_token), np.int64)
            lengths[~is_single_token] = np.diff(encoded.offsets) // ID_TYPE.itemsize
            n_tokens, n_single_token = map(
                pre_tokens.totals, (lengths, is_single_token)
            )
            yield struct_array(n_tokens=n_tokens, n_whole=n_single_token)

    counts = apply_text_block_udf(
        "text",
        count_block_tokens,
        "struct<n_tokens: long, n_whole: long>",
        TOKENIZER_BLOCK_BYTES,
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    with_counts = documents.select(
        "doc_id", n_bytes.alias("n_bytes"), counts.alias("counts")
    )
    return with_counts.select("doc_id", "n_bytes", "counts.*")
