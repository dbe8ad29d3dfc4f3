import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_text_block,
    make_corpus,
    sorted_rows,
    generate_text,
    read_stored_documents,
)
from tillcast.llm import jobs
from tillcast.llm.token_counts import count_tokens, find_single_token_strings
from tillcast.llm.vocabularies import ID_TYPE, CachedBpeEncoder, load_vocabulary

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x0b",
    "\x0c",
    "\x1c",
    "\xa0",
    "\x00",
    "▁",
    "the",
    "ΟΣ",
]
FRAGMENTS += [
    "e",
    "́",
    "İ",
    "'s",
    "12",
    ".",
    ";",
    "<s>",
    "<|endoftext|>",
    "中文",
    "🙂",
    "�",
]
FRAGMENTS += ["Ärger", "ß", "µ", "ÿ", "ª", "!", ",", "Z"]


def load_reference_encoder(file: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    if file.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_pre_token_encoding_matches_full_text_encoding(file):
    vocabulary = load_vocabulary(file)
    encode = load_reference_encoder(file)
    bpe_encoder = CachedBpeEncoder(vocabulary)
    assert vocabulary.cuts_at_words == (file != "byte_bpe_50k.json")

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=6
        )
    )
    def assert_encodings_match(texts):
        pre_tokens = vocabulary.cut(make_text_block(texts))
        packed = bpe_encoder.packed_ids(pre_tokens.distinct).to_arrow().to_pylist()
        for text, indices in zip(
            texts, np.split(pre_tokens.indices, pre_tokens.offsets[1:-1])
        ):
            ids = np.frombuffer(b"".join(packed[index] for index in indices), ID_TYPE)
            assert ids.tolist() == encode(text)

    assert_encodings_match()


def test_fast_path_uses_only_verified_single_token_strings():
    vocabulary = load_vocabulary(TOKENIZER_FILES[1])
    encode = load_reference_encoder(TOKENIZER_FILES[1])
    single_tokens = find_single_token_strings(vocabulary)
    assert "the" in single_tokens and len(single_tokens) < len(vocabulary.strings())
    assert all(len(encode(text)) == 1 for text in single_tokens)


def test_token_counts_job_matches_reference_tokenizer(spark, medium):
    encode = load_reference_encoder(TOKENIZER_FILES[0])
    rows = sorted(jobs.token_counts(spark, medium).collect())
    expected = [
        (i, len(text.encode()), len(encode(text)))
        for i, text in read_stored_documents(medium)
    ]
    assert [row[:4] for row in rows] == sorted(
        (*row, row[2] > 4096) for row in expected
    )
    assert 0 < sum(row.n_whole for row in rows) < sum(row.n_tokens for row in rows)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_count_tokens_handles_edge_case_documents(spark, file):
    texts = [None, "", " ", "".join(FRAGMENTS), generate_text(50_000, 1), "x" * 20_000]
    documents = [*enumerate(texts), (9, "a b"), (9, "a b"), (None, "c")]
    encode = load_reference_encoder(file)
    actual = [
        (r.doc_id, r.n_tokens)
        for r in count_tokens(make_corpus(spark, documents), file).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (i, len(encode(t or ""))) for i, t in documents
    )


def test_empty_corpus_returns_no_rows(spark):
    assert count_tokens(make_corpus(spark, []), TOKENIZER_FILES[0]).collect() == []
