"""Load public tokenizer files and pre-tokenize text without changing the resulting tokens.

Text is split into pre-tokens only if the file shows that no token or normalisation rule spans the
boundary. Otherwise each text is a single pre-token, which is slower but gives the same token ids.
"""

import json
import os
import re
import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillcast.llm.text_blocks import (
    TextBlock,
    non_whitespace_mask,
    lengths_to_offsets,
    find_true_runs,
)

ID_TYPE = np.dtype("<u4")
TOKENIZER_BLOCK_BYTES = 2 << 20

Encode = Callable[[list[str]], Iterable[list[int]]]

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
# Normalisers that process words independently, and pre-tokenizers that discard whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

# Latin-1 letters are letters in every Unicode version and never combine with each other.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_IS_ASCII_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])

_MEMO_BYTES, _MEMO_ENTRY_BYTES = 96 << 20, 128
_STRINGS_PER_CALL = 256


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: text ``i`` is ``distinct[indices[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, parts: TextBlock, offsets: np.ndarray) -> "PreTokens":
        encoded = parts.to_arrow().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def uncut(cls, block: TextBlock) -> "PreTokens":
        non_empty = np.diff(block.offsets) > 0
        return cls.of(
            TextBlock(block.data, np.unique(block.offsets)),
            lengths_to_offsets(non_empty),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text, given one value per distinct pre-token."""
        return np.diff(lengths_to_offsets(values[self.indices])[self.offsets])


class SentencePieceVocabulary:
    """A SentencePiece ``.model`` vocabulary. Each pre-token is a word without its leading space."""

    def __init__(self, content: bytes):
        self.content = content
        model = SentencePieceProcessor(model_proto=content)
        self.pieces = model.id_to_piece(list(range(model.get_piece_size())))
        code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
        probe = f"  {code_points.tobytes().decode('utf-32-le')}  a  "
        self.cuts_at_words = (
            model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
            and _SPACE_MARK in self.pieces
            and not any(
                _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in self.pieces
            )
        )

    def strings(self) -> list[str]:
        """Return the word-initial vocabulary entries in pre-token form."""
        initial_pieces = [
            piece for piece in self.pieces if piece.startswith(_SPACE_MARK)
        ]
        return [piece[1:].replace(_SPACE_MARK, " ") for piece in initial_pieces]

    def encoder(self) -> Encode:
        model = SentencePieceProcessor(model_proto=self.content)
        space_ids = [model.piece_to_id(_SPACE_MARK)]
        return lambda texts: [
            ids if text else space_ids
            for text, ids in zip(texts, model.encode(texts, num_threads=1))
        ]

    def cut(self, block: TextBlock) -> PreTokens:
        """Split on the first space after each word, dropping it because the encoder prepends one."""
        if not self.cuts_at_words:
            return PreTokens.uncut(block)
        is_space = block.data == ord(" ")
        after_space = np.concatenate([[True], is_space])
        after_space[block.offsets] = True
        markers = re.finditer(_SPACE_MARK.encode(), memoryview(block.data))
        after_space[[marker.end() for marker in markers]] = True
        is_delimiter = is_space & ~after_space[:-1]

        splits = np.flatnonzero(is_delimiter)
        non_empty = np.diff(block.offsets) > 0
        splits_before = np.searchsorted(splits, block.offsets)
        text_starts = (block.offsets - splits_before)[np.append(non_empty, True)]
        starts = np.sort(
            np.concatenate([splits - np.arange(len(splits)), text_starts]),
            kind="stable",
        )
        parts = TextBlock(block.data[~is_delimiter], starts)
        return PreTokens.of(parts, splits_before + lengths_to_offsets(non_empty))


class JsonVocabulary:
    """A Hugging Face tokenizers ``.json`` vocabulary. Pre-tokens are whitespace-delimited words."""

    def __init__(self, content: bytes):
        self.content = content
        config = json.loads(content)
        splitters = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        self.cuts_at_words = (
            all(
                s in _WORDWISE_NORMALIZERS
                for s in _get_stage_steps(config["normalizer"], "normalizers")
            )
            and any(step in _WORD_SPLITTERS for step in splitters[:1])
            and all(step["type"] == "ByteLevel" for step in splitters[1:])
            and not any(
                re.search(r"\s", token["content"]) for token in config["added_tokens"]
            )
        )
        # Punctuation after a letter starts a new pre-token, so "word" and "word," share a BPE result.
        added_chars = "".join(token["content"] for token in config["added_tokens"])
        punctuation = (
            []
            if {"type": "WhitespaceSplit"} in splitters
            else set(".,;:!?") - set(added_chars)
        )
        self.parting_marks = np.isin(
            np.arange(256), [ord(char) for char in punctuation]
        )

    def strings(self) -> list[str]:
        """Return the vocabulary entries in pre-token form."""
        tokenizer = Tokenizer.from_buffer(self.content)
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        return sorted(
            {token.removesuffix(word_suffix) for token in tokenizer.get_vocab()}
        )

    def encoder(self) -> Encode:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        char_table = (
            _build_char_translation_table(tokenizer) if self.cuts_at_words else None
        )
        is_latin1_word = re.compile(f"[{_PLAIN_LETTERS}]+").fullmatch
        tokenize = tokenizer.model.tokenize

        def encode(text: str) -> list[int]:
            if char_table and is_latin1_word(text):
                return [token.id for token in tokenize(text.translate(char_table))]
            return tokenizer.encode(text, add_special_tokens=False).ids

        return lambda texts: list(map(encode, texts))

    def cut(self, block: TextBlock) -> PreTokens:
        if not self.cuts_at_words:
            return PreTokens.uncut(block)
        word_mask = non_whitespace_mask(block.data)
        punct_offsets = np.flatnonzero(self.parting_marks[block.data])
        punct_offsets = punct_offsets[_IS_ASCII_LETTER[block.data[punct_offsets - 1]]]
        starts, ends = find_true_runs(
            word_mask, np.concatenate([block.offsets, punct_offsets])
        )
        words = TextBlock(block.data[word_mask], lengths_to_offsets(ends - starts))
        return PreTokens.of(words, np.searchsorted(starts, block.offsets))


Vocabulary = SentencePieceVocabulary | JsonVocabulary


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file, resolving relative paths against ``TOKENIZER_DIR`` if it is set."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    classes_by_suffix = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}
    if file.suffix not in classes_by_suffix:
        raise ValueError(f"A tokenizer file must end in .model or .json: {path}")
    return classes_by_suffix[file.suffix](file.read_bytes())


class CachedBpeEncoder:
    """Applies BPE merges to pre-tokens and stores the results in a size-bounded cache."""

    def __init__(self, vocabulary: Vocabulary):
        self.encode = vocabulary.encoder()
        self.memo: dict[bytes, bytes] = {}
        self.memo_bytes = 0

    def packed_ids(self, pre_tokens: pa.Array) -> TextBlock:
        """Return the token ids of each distinct pre-token, packed as ``ID_TYPE`` bytes."""
        if self.memo_bytes > _MEMO_BYTES:
            self.memo, self.memo_bytes = {}, 0
        cache_keys = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self.memo.get, cache_keys))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for indices in batched(cache_misses, _STRINGS_PER_CALL):
            texts = [cache_keys[index].decode(errors="replace") for index in indices]
            encoded = self.encode(texts)
            id_bytes = np.fromiter(chain.from_iterable(encoded), ID_TYPE).tobytes()
            end = 0
            for index, ids in zip(indices, encoded):
                start = end
                end = end + len(ids) * ID_TYPE.itemsize
                packed[index] = self.memo[cache_keys[index]] = id_bytes[start:end]
            self.memo_bytes += (
                len(id_bytes) + sum(map(len, texts)) + len(texts) * _MEMO_ENTRY_BYTES
            )
        return TextBlock.of(pa.array(packed, pa.large_binary()))


def _build_char_translation_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each Latin-1 letter to its normalised, pre-tokenized form.

    Returns None if words cannot be translated character by character. The table lets Latin-1 words
    skip the normaliser and pre-tokenizer, which cost twice as much as the BPE merges.
    """

    def preprocess(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    char_table = {ord(letter): "".join(preprocess(letter)) for letter in _PLAIN_LETTERS}
    return (
        char_table
        if preprocess(_PLAIN_LETTERS) == [_PLAIN_LETTERS.translate(char_table)]
        else None
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])
