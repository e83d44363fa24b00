"""Pack documents into training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Pieces are hash-partitioned into shards, giving each shard a similar
length distribution. Spark sorts each shard by descending length, and a task streams through it,
assigning each piece to the best-fitting open sequence. Each shard ends with a partially filled
sequence, which is the only overhead of sharding as long as shards are large.
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from gaugeflow.llm.columns import text_or_empty
from gaugeflow.llm.encoder import ID_TYPE, TextEncoder, serialize_ids
from gaugeflow.llm.tasks import batch_ranges_by_size, load_per_worker
from gaugeflow.operators.ordering import SkewSafeWindow
from gaugeflow.session import get_shuffle_partitions

_BYTES_PER_BATCH = 2 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_documents: int = 20_000,
) -> DataFrame:
    """Return one row per document piece with its sequence assignment. Tokens are shuffled once.

    Output columns are the id, `piece` (zero-based), `start` (token offset within the document),
    `length`, `ids` (binary), `sequence_id` and `offset`. `end_id` is appended to every document, so
    null or empty text yields a single one-token piece. Duplicate rows and null ids are packed
    normally, and empty input produces empty output. Length ties are broken by id, so the result is
    independent of input partitioning, except for hot ids with too many rows for one task: those
    are salted with the input partition id. Other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence must hold at least one token")
    n_shards = max(1, ceil(docs.count() / shard_documents))
    n_partitions = min(n_shards, get_shuffle_partitions(docs.sparkSession))
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    pieces = _split_into_pieces(texts, tokenizer_path, sequence_tokens, end_id)
    salt = F.when(
        SkewSafeWindow(["id"], []).in_hot_group(texts), F.spark_partition_id()
    )
    sorted_pieces = (
        pieces.withColumn(
            "shard", F.pmod(F.xxhash64("id", "piece", "ids", salt), F.lit(n_shards))
        )
        .repartitionById(n_partitions, (F.col("shard") % n_partitions).cast("int"))
        .sortWithinPartitions("shard", F.desc("length"), "id", "piece", "ids")
    )

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = BestFitBins(sequence_tokens)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * n_shards + shard)
                offsets.append(offset)
            yield (
                batch.drop_columns("shard")
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return sorted_pieces.mapInArrow(assign_sequences, schema).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and piece start `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS offsets",
        )
    )


class BestFitBins:
    """Open bins indexed by remaining capacity.

    A segment tree has one leaf per remaining capacity, and each node counts the bins in its
    subtree. Finding the best-fit bin and moving it to its new leaf both take logarithmic time.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fit bin, or a new one, and return the bin id and item offset."""
        remaining = self._least_room(length)
        if remaining is None:
            bin_id, remaining = self.opened, self.capacity
            self.opened += 1
        else:
            bin_id = self._with_room[remaining].pop()
            self._count(remaining, -1)
        if remaining > length:
            self._with_room.setdefault(remaining - length, []).append(bin_id)
            self._count(remaining - length, 1)
        return bin_id, self.capacity - remaining

    def _least_room(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node //= 2


def _split_into_pieces(
    texts: DataFrame, tokenizer_path: str, limit: int, end_id: int
) -> DataFrame:
    get_encoder = load_per_worker(
        texts.sparkSession,
        tokenizer_path,
        lambda data: TextEncoder(Tokenizer.from_buffer(data)),
    )
    eos_bytes = serialize_ids([end_id])
    bytes_per_piece = limit * ID_TYPE.itemsize

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = (
            ids + eos_bytes for ids in get_encoder().encode(batch["text"]).to_pylist()
        )
        pieces = [
            (row, start // bytes_per_piece, ids[start : start + bytes_per_piece])
            for row, ids in enumerate(encoded)
            for start in range(0, len(ids), bytes_per_piece)
        ]
        row, piece, ids = map(pa.array, zip(*pieces))
        return pa.record_batch(
            {"id": batch["id"].take(row), "piece": piece, "ids": ids}
        )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, stop in batch_ranges_by_size(sizes, _BYTES_PER_BATCH):
                yield tokenize_and_split(batch[start:stop])

    schema = StructType([texts.schema["id"]]).add("piece", "long").add("ids", "binary")
    return texts.mapInArrow(split_documents, schema).selectExpr(
        "id",
        "int(piece) AS piece",
        f"piece * {limit} AS start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )
