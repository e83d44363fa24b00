"""Format conversations as token ids with a loss mask.

Each role and text is escaped and tokenized separately, and the markers between them are inserted
as special token ids. As a result, no token spans two segments, and content cannot inject a marker
into either the ids or the rendered string. The mask is built from prefix sums of segment lengths.

Turns are sorted by `turn` (nulls last), then by role and text. Null roles and texts are treated as
empty, duplicate rows are kept as separate turns, and rows with a null `conv_id` form a single
conversation. Text is never truncated. Empty input produces empty output, and extra columns are
ignored regardless of their names.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from gaugeflow.llm.columns import text_or_empty
from gaugeflow.llm.encoder import ID_TYPE, TextEncoder, serialize_ids
from gaugeflow.llm.tasks import each_value, load_per_worker, lengths_to_offsets
from gaugeflow.operators.ordering import SkewSafeWindow

_ESCAPE_PATTERN = re.compile(r"(?s)\\(.)")
_BYTES_PER_BATCH = 2 << 20
_DIGESTS_PER_BATCH = 4096
_PART_KEYS = ["conv_id", "part", "parts"]
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

Columns = dict[str, pa.Array]

# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_UNICODE_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, start=256))


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens and loss mask settings for formatting a conversation.

    A conversation starts with `begin`. Each turn is rendered as `role_start`, the role,
    `text_start`, the text and `turn_end`.

    Markers missing from the vocabulary are appended to it. Roles and texts are escaped by doubling
    backslashes and inserting a backslash after the first character of any control string.

    Attributes:
        other_controls: Additional strings to escape, such as markers from other templates.
        trained_roles: Roles whose text is included in the loss.
        train_turn_end: Whether the loss also includes the `turn_end` marker for those roles.
    """

    begin: str = "<s>"
    role_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    other_controls: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self):
        controls = (*self.markers, *self.other_controls)
        if len(set(self.markers)) < 4 or any(len(c) < 2 or "\\" in c for c in controls):
            raise ValueError(
                "Markers must differ, have two characters at least and no backslash"
            )

    @property
    def markers(self) -> tuple[str, ...]:
        return self.begin, self.role_start, self.text_start, self.turn_end


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Tokenize (`conv_id`, `turn`, `role`, `text`) rows into one row per conversation part.

    The output columns are `conv_id`, `part` (zero-based), `parts` (the part count), `input_ids`,
    `loss_mask` and the rendered `text`. Conversations with more than `part_turns` turns are split
    so no single row or task has to hold an entire one. Concatenating the parts gives the full
    conversation. `tokenizer_path` points to a `tokenizers` file; if the tokenizer is byte-level,
    `decode_conversations` recovers every turn.
    """
    get_codec = load_per_worker(
        turns_df.sparkSession, tokenizer_path, partial(ChatCodec, template)
    )
    filled_df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    parts_df = (
        SkewSafeWindow(["conv_id"], ["turn IS NULL", "turn", "role", "text"])
        .apply(filled_df)
        .withColumn("part", F.expr(f"(position - 1) DIV {part_turns}"))
        .withColumn("parts", F.expr(f"(group_size - 1) DIV {part_turns} + 1"))
        .groupBy(*_PART_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
                "turns"
            )
        )
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return get_codec().assemble(
            batch["turns"].to_pylist(), opens=batch["part"].to_numpy() == 0
        )

    added_ddl = "input_ids array<int>, loss_mask array<boolean>, text string"
    return _map_parts(parts_df, encode_batch, added_ddl)


def decode_conversations(
    formatted_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each part's token ids and mask into `turns`, `loss_text` and `formatted_chars`."""
    get_codec = load_per_worker(
        formatted_df.sparkSession, tokenizer_path, partial(ChatCodec, template)
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return get_codec().parse(batch["input_ids"], batch["loss_mask"])

    added_ddl = "turns array<struct<role string, text string>>, loss_text string, formatted_chars long"
    return _map_parts(formatted_df.drop("text"), decode_batch, added_ddl)


def conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums to audit a formatted dataset against its source.

    Takes the output of `decode_conversations`. `turns_sha256` hashes each turn's role and text,
    each followed by a newline, and `loss_sha256` hashes all text included in the loss. Single-part
    conversations are hashed before the shuffle. Hashing is sequential, so the parts of longer
    conversations are sorted and hashed incrementally.
    """
    transcript = F.expr(
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    stats_df = parts_df.withColumn("spoken", transcript).selectExpr(
        *_PART_KEYS,
        "size(turns) AS n_turns",
        "length(loss_text) AS loss_chars",
        "formatted_chars",
        "if(parts = 1, sha2(spoken, 256), NULL) AS turns_sha256",
        "if(parts = 1, sha2(loss_text, 256), NULL) AS loss_sha256",
        "if(parts > 1, spoken, NULL) AS spoken",
        "if(parts > 1, loss_text, NULL) AS loss_text",
    )
    schema = _extend_schema(parts_df.select("conv_id"), _DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(each_value, batches))
        conversations = groupby(rows, itemgetter("conv_id", "parts"))
        digests = (
            next(parts) if count == 1 else _compute_digests(parts)
            for (_, count), parts in conversations
        )
        for chunk in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    sorted_df = stats_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(hash_conversations, schema)


class ChatCodec:
    """Encodes batches of conversation parts to token ids and decodes them back."""

    def __init__(self, template: ChatTemplate, tokenizer_bytes: bytes):
        self._template = template
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.add_special_tokens(list(template.markers))
        self._tokenizer.encode_special_tokens = True
        self._encoder = TextEncoder(self._tokenizer)
        self.reserved = {
            marker: self._tokenizer.token_to_id(marker) for marker in template.markers
        }
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        controls = [
            c
            for c in (*added_tokens, *template.other_controls)
            if len(c) > 1 and "\\" not in c
        ]
        first_char_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls
        )
        self._needs_escape = re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, content: str) -> str:
        return self._needs_escape.sub(r"\g<0>\\", content)

    def assemble(self, parts: Iterable[list[dict]], opens: Iterable[bool]) -> Columns:
        """Build `input_ids`, `loss_mask` and `text`. `opens` flags a conversation's first part."""
        segments_by_part = list(map(self._segments, parts, opens))
        segment_texts, segment_mask = zip(*chain.from_iterable(segments_by_part))
        # Escaped content never equals a marker, so markers can be identified by value alone.
        marker_ids = {
            marker: serialize_ids([token_id])
            for marker, token_id in self.reserved.items()
        }
        contents = pa.array(
            [segment for segment in segment_texts if segment not in marker_ids]
        )
        content_ids = iter(self._encoder.encode(contents).to_pylist())
        encoded = [
            marker_ids.get(segment) or next(content_ids) for segment in segment_texts
        ]
        ids = np.frombuffer(b"".join(encoded), ID_TYPE).astype(np.int32)

        segment_offsets = (
            lengths_to_offsets(list(map(len, encoded))) // ID_TYPE.itemsize
        )
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        np.add.at(mask_deltas, segment_offsets, np.diff([0, *segment_mask, 0]))
        part_offsets = segment_offsets[
            lengths_to_offsets(list(map(len, segments_by_part)))
        ]
        return {
            "input_ids": pa.ListArray.from_arrays(part_offsets, ids),
            "loss_mask": pa.ListArray.from_arrays(
                part_offsets, mask_deltas[:-1].cumsum(dtype=np.int8) > 0
            ),
            "text": pa.array(
                ["".join(map(itemgetter(0), segments)) for segments in segments_by_part]
            ),
        }

    def parse(self, input_ids: pa.ListArray, loss_mask: pa.ListArray) -> Columns:
        """Decode the output of `assemble` into `turns`, `loss_text` and `formatted_chars`."""
        ids = input_ids.flatten().to_numpy()
        part_offsets = lengths_to_offsets(input_ids.value_lengths())
        role_starts, text_starts, turn_ends = (
            np.flatnonzero(ids == self.reserved[marker])
            for marker in self._template.markers[1:]
        )
        span_offsets = np.column_stack(
            [role_starts + 1, text_starts, text_starts + 1, turn_ends]
        ).ravel()
        spans = self._decode(ids, span_offsets)
        roles, texts = (pa.array(map(unescape, spans[start::4])) for start in (0, 2))
        turns = pa.StructArray.from_arrays([roles, texts], ["role", "text"])
        loss_indices = np.flatnonzero(loss_mask.flatten())
        loss_texts = self._decode(
            ids[loss_indices], np.searchsorted(loss_indices, part_offsets)
        )
        return {
            "turns": pa.ListArray.from_arrays(
                np.searchsorted(role_starts, part_offsets), turns
            ),
            "loss_text": pa.array(map(unescape, loss_texts)),
            "formatted_chars": pa.array(map(len, self._decode(ids, part_offsets))),
        }

    def _segments(self, turns: list[dict], opens: bool) -> list[tuple[str, bool]]:
        """Return the markers and escaped content in order, each paired with its loss mask flag."""
        template = self._template
        segments = [(template.begin, False)] if opens else []
        for turn in turns:
            is_trained_role = turn["role"] in template.trained_roles
            segments += [
                (template.role_start, False),
                (self.escape(turn["role"]), False),
                (template.text_start, False),
                (self.escape(turn["text"]), is_trained_role),
                (template.turn_end, is_trained_role and template.train_turn_end),
            ]
        return segments

    def _decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the token ids between each pair of consecutive offsets."""
        if not self._encoder.is_byte_level:
            spans = pa.ListArray.from_arrays(offsets, ids).to_pylist()
            return [
                self._tokenizer.decode(span, skip_special_tokens=False)
                for span in spans
            ]
        byte_spans = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._bytes.take(ids)), b""
        )
        return [span.decode(errors="replace") for span in byte_spans.to_pylist()]

    @cached_property
    def _bytes(self) -> pa.Array:
        return pa.array(_token_bytes(self._tokenizer), pa.binary())


def unescape(content: str) -> str:
    """Reverse `ChatCodec.escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", content)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table from token id to bytes for a byte-level vocabulary."""
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocab = tokenizer.get_vocab()
    id_to_bytes = np.full(max(vocab.values()) + 1, b"", object)
    for token, idx in vocab.items():
        id_to_bytes[idx] = (
            token.encode()
            if idx in added_tokens
            else token.translate(_UNICODE_TO_BYTE).encode("latin1")
        )
    return id_to_bytes


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for part in parts:
        turns_hash.update(part["spoken"].encode())
        loss_hash.update(part["loss_text"].encode())
        totals.update({name: part[name] for name in _COUNT_COLUMNS})
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": part["conv_id"], **totals, **digests}


def _extend_schema(df: DataFrame, added_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(added_ddl)]).toNullable()


def _map_parts(
    parts_df: DataFrame, convert: Callable[[pa.RecordBatch], Columns], added_ddl: str
) -> DataFrame:
    """Apply `convert` in chunks of a few megabytes, returning the part keys and its columns."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_size = max(1, len(batch) * _BYTES_PER_BATCH // batch.nbytes)
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                yield pa.record_batch(
                    {name: chunk[name] for name in _PART_KEYS} | convert(chunk)
                )

    return parts_df.mapInArrow(
        map_batches, _extend_schema(parts_df.select(*_PART_KEYS), added_ddl)
    )
