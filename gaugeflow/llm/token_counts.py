"""Token counting for a byte-level BPE vocabulary, without materializing the tokens.

Each word starts as a linked list with one symbol per byte. A min-heap yields the lowest-ranked
adjacent pair, which is merged, until no mergeable pair remains. The token count is the initial
number of symbols minus the number of merges.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeflow.llm import words
from gaugeflow.llm.columns import text_or_empty
from gaugeflow.llm.tasks import (
    batch_ranges_by_size,
    load_per_worker,
    lengths_to_offsets,
)

# A heap entry is a packed integer: the pair's rank in the high bits, its position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1

_BYTES_PER_BATCH = 4 << 20


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each full text, without a shuffle.

    `tokenizer_path` is a byte-level BPE file for the `tokenizers` library, and the counts match
    that library's: no BOS or EOS tokens are added, and a special token in the text counts as one.
    Null and empty texts count as 0. Rows are processed independently, so duplicates are preserved
    and an empty input gives an empty result. Existing `n_bytes` and `n_tokens` columns are
    overwritten, and all other columns are passed through.
    """
    get_counter = load_per_worker(docs.sparkSession, tokenizer_path, TokenCounter)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        batch_ranges = batch_ranges_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
        )
        return pa.concat_arrays(
            [get_counter().count(texts[start:stop]) for start, stop in batch_ranges]
        )

    text = text_or_empty(text_column)
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": n_tokens(text)}
    )


class Merges:
    """Ranked BPE merge rules. Symbol ids are internal and exist only for fast comparison."""

    def __init__(self, alphabet: Iterable[str], pairs: Iterable[Sequence[str]]):
        # Id 0 is a sentinel for "no symbol" and never merges.
        symbol_ids = defaultdict(count(1).__next__)
        self._letters = {char: symbol_ids[char] for char in alphabet}
        rules = [
            (symbol_ids[left], symbol_ids[right], symbol_ids[left + right])
            for left, right in pairs
        ]
        self._results = [0, *(merged for _, _, merged in rules)]
        self._ranks = [{} for _ in range(len(symbol_ids) + 1)]
        for rank, (left, right, _) in enumerate(rules, start=1):
            self._ranks[left][right] = rank

    def symbols_left(self, word: str) -> int:
        """Count the symbols remaining after all merges. Equal-rank pairs merge leftmost first."""
        ranks = self._ranks
        merged_ids = self._results
        length = len(word)
        # The trailing sentinel terminates the linked list at both ends.
        symbols = [*map(self._letters.__getitem__, word), 0]
        next_pos = list(range(1, length + 1))
        prev_pos = list(range(-1, length))
        heap = [
            rank << _POSITION_BITS | pos
            for pos in range(length - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1]))
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            entry = heappop(heap)
            rank, left = entry >> _POSITION_BITS, entry & _POSITION_MASK
            right = next_pos[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merged = symbols[left] = merged_ids[rank]
            symbols[right] = 0
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor] = left
            num_merges += 1
            if rank := ranks[symbols[prev_pos[left]]].get(merged):
                heappush(heap, rank << _POSITION_BITS | prev_pos[left])
            if rank := ranks[merged].get(symbols[successor]):
                heappush(heap, rank << _POSITION_BITS | left)
        return length - num_merges


class TokenCounter:
    """Counts tokens in texts, caching the counts of common words."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        if not words.is_plain_byte_bpe(config):
            raise ValueError("Token counts need a plain byte-level BPE vocabulary")
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        pre_tokenizer = Tokenizer.from_buffer(content).pre_tokenizer
        self._symbols_left = Merges(pre_tokenizer.alphabet(), merges).symbols_left
        self._split = pre_tokenizer.pre_tokenize_str
        self._spellings = words.build_translation_table(pre_tokenizer)
        self._special = words.compile_alternation(
            token["content"] for token in config["added_tokens"]
        )
        self._counts = words.WordMemo(self._count_stretch)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count each text's tokens: its special tokens plus those in the segments around them."""
        segments = list(map(self._special.split, texts.to_pylist()))
        chunks = words.split_at_word_boundaries(
            pa.array(chain.from_iterable(segments), pa.string())
        )
        counts = words.map_words_cached(chunks, self._counts, pa.int64())
        segment_offsets = lengths_to_offsets(list(map(len, segments)))
        token_offsets = lengths_to_offsets(counts.values)[
            counts.offsets.take(segment_offsets)
        ]
        return pa.array(np.diff(token_offsets) + np.diff(segment_offsets) - 1)

    def _count_stretch(self, chunk: str) -> int:
        stripped = chunk.rstrip(words.PUNCTUATION)
        if not words.PLAIN_WORD.fullmatch(stripped):
            return sum(self._symbols_left(word) for word, _ in self._split(chunk))
        if len(stripped) < len(chunk):
            return self._counts[stripped] + self._counts[chunk[len(stripped) :]]
        return self._symbols_left(stripped.translate(self._spellings))
