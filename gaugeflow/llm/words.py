"""Fast paths for per-word tokenization, since most words in a corpus are alphabetic and recur."""

import re
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import PreTokenizer

from gaugeflow.llm.tasks import lengths_to_offsets

# Latin-1 letters, which are unchanged by Unicode composition (NFC).
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))

# Trailing punctuation to split off a word. Excludes the apostrophe, which may start a contraction.
PUNCTUATION = string.punctuation.replace("'", "")

PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")

# Lookup table of the byte values that can start a whitespace character in UTF-8.
_WHITESPACE_CHARS = filter(str.isspace, map(chr, range(1 << 16)))
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [char.encode()[0] for char in _WHITESPACE_CHARS]
)


def split_at_word_boundaries(texts: pa.Array) -> pa.ListArray:
    """Split each text before spaces that are guaranteed to precede a non-whitespace character.

    No byte-level token spans such a boundary, so the chunks can be tokenized independently.
    """
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(content, np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts))
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_positions] = ~_IS_WHITESPACE_LEAD_BYTE[data[space_positions + 1]]
    # Don't split at a trailing space, since the byte after it belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(content)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(chunk_offsets, text_offsets), chunks
    )


def map_words_cached(
    word_lists: pa.ListArray, cache: "WordMemo", result_type: pa.DataType
) -> pa.ListArray:
    """Map each word in `word_lists` through the cache, with one lookup per distinct word."""
    encoded = word_lists.values.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    results = pa.array(list(map(cache.__getitem__, distinct_words)), result_type)
    return pa.ListArray.from_arrays(word_lists.offsets, results.take(encoded.indices))


def is_plain_byte_bpe(config: dict) -> bool:
    """Return whether a tokenizer config is byte-level BPE with no extra options enabled."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel") and not (
        config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def compile_alternation(strings: Iterable[str]) -> re.Pattern:
    """Compile a regex that matches any of the strings, preferring the longest at each position."""
    return re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
    )


def build_translation_table(pre_tokenizer: PreTokenizer | None) -> dict[int, str]:
    """Build a `str.translate` table that encodes a plain word as the pre-tokenizer would."""
    if pre_tokenizer is None:
        return {}
    pre_tokenize = pre_tokenizer.pre_tokenize_str
    return {
        ord(char): "".join(part for part, _ in pre_tokenize(char))
        for char in f" {LETTERS}"
    }


class WordMemo(dict):
    """A bounded cache that memoizes a function's result for each word.

    When the cache is full, the newest quarter of its entries is evicted. Frequent words tend to
    appear early, so they stay cached.
    """

    def __init__(
        self, compute: Callable, capacity: int = 680_000, max_word_length: int = 48
    ):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_word = max_word_length

    def __missing__(self, word):
        result = self._compute(word)
        if len(word) <= self._longest_word:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4):
                    self.popitem()
            self[word] = result
        return result
