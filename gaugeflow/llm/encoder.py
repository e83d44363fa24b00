"""Produce the same ids as the `tokenizers` library, much faster than encoding full texts."""

import json
import string
import struct
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugeflow.llm import words

# Token ids are stored as packed little-endian uint32 values.
ID_TYPE = np.dtype("<u4")


class TextEncoder:
    """Tokenizes arrays of texts via `encode`, without adding special tokens, padding or truncating.

    Token ids are cached per word for two kinds of tokenizer whose output is context-independent:
    plain byte-level BPE, and those that a probe shows to be case- and whitespace-insensitive. All
    others fall back to encoding full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._library = partial(tokenizer.encode, add_special_tokens=False)
        self._merge = tokenizer.model.tokenize
        self._special = words.compile_alternation(added_tokens)
        self._spellings = words.build_translation_table(tokenizer.pre_tokenizer)
        self._ids = words.WordMemo(self._encode_word)
        self.is_byte_level = words.is_plain_byte_bpe(config)

        symbols = [
            *string.punctuation,
            *string.whitespace,
            *words.LETTERS,
            *added_tokens,
        ]
        probe_texts = pa.array(
            f" It's RIVERbank{sym} {sym}flows{sym * 2}\n" for sym in symbols
        )
        if self.is_byte_level:
            self.encode = self._by_stretch
        elif self._by_word(probe_texts).equals(self._whole(probe_texts)):
            self.encode = self._by_word
        else:
            self.encode = self._whole

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ask_library, texts.to_pylist()), pa.binary())

    def _by_stretch(self, texts: pa.Array) -> pa.Array:
        ids = self._joined(words.split_at_word_boundaries(texts)).to_pylist()
        for i, text in enumerate(texts.to_pylist()):
            if self._special.search(text):
                ids[i] = self._ask_library(text)
        return pa.array(ids, pa.binary())

    def _by_word(self, texts: pa.Array) -> pa.Array:
        return self._joined(pc.ascii_split_whitespace(texts))

    def _joined(self, word_lists: pa.ListArray) -> pa.Array:
        return pc.binary_join(
            words.map_words_cached(word_lists, self._ids, pa.binary()), b""
        )

    def _encode_word(self, word: str) -> bytes:
        """Encode a word. Plain words go directly to the tokenizer model, which is 3x faster."""
        stem = word.rstrip(words.PUNCTUATION)
        if not words.PLAIN_WORD.fullmatch(stem):
            return self._ask_library(word)
        normalized = stem if self.is_byte_level else stem.lower()
        if normalized != word:
            return self._ids[normalized] + self._ids[word[len(stem) :]]
        return serialize_ids(
            [token.id for token in self._merge(word.translate(self._spellings))]
        )

    def _ask_library(self, text: str) -> bytes:
        return serialize_ids(self._library(text).ids)


def serialize_ids(ids: list[int]) -> bytes:
    """Pack token ids into bytes as `ID_TYPE` values."""
    return struct.pack(f"<{len(ids)}I", *ids)
