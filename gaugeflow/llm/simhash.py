"""Near-duplicate detection using SimHash and a pivot distance table.

Identical fingerprints are deduplicated first. Candidate pairs are pruned by their distances to a
few dozen pivot fingerprints, and the remaining pairs are verified; see `pivots`. Pivots can filter
candidates but cannot generate them without enumerating all pairs. Fingerprints are therefore only
compared within buckets where they match on whole blocks of bits. This has no false negatives,
because `d` differing bits affect at most `d` blocks.

A very large group of near duplicates produces skewed buckets. These are sorted and split into
tiles, and edges within the tiles already connect nearly all of such a group. Only fingerprints
left outside a bucket's largest connected component are then compared with its other tiles. The
result is exact even though most pairs in the group are never compared.

Texts are never truncated. A null text is treated as empty, and a text without words has
fingerprint zero, which is matched like any other. Null ids sort last. An empty input gives an
empty result. Other columns are ignored, regardless of their names.
"""

from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeflow.llm.columns import (
    document_key,
    first_row_per_key,
    text_or_empty,
    unique_column_name,
)
from gaugeflow.llm.pivots import EDGE_SCHEMA, PivotFilter
from gaugeflow.llm.tasks import each_value
from gaugeflow.operators.graph import connected_components
from gaugeflow.operators.joins import join_on
from gaugeflow.operators.ordering import SkewSafeWindow
from gaugeflow.session import get_shuffle_partitions
from gaugeflow.sources.folders import materialize

_BITS = 64
_HASH_SEED = 42
_HASHES_PER_BATCH = 16_384
_BUCKET_KEYS = ("mask", "bits")


@dataclass(frozen=True)
class SimHash:
    """Finds groups of near duplicates. Only the first two settings affect the result.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        max_distance: Maximum Hamming distance between two linked fingerprints.
        pivots: Number of pivot fingerprints.
        bucket_rows: Target bucket size. Keys are widened until unrelated fingerprints are not
            expected to exceed it.
        tile_rows: Maximum tile size. Larger buckets are split into tiles of this size.
    """

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 32
    bucket_rows: float = 64
    tile_rows: int = 512

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < _BITS // 2:
            raise ValueError(
                "A shingle needs a word, and the distance must be from 0 to 31"
            )

    def groups(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the near-duplicate group of every input row, including duplicate rows.

        The output columns are the id, `fingerprint` (16 hex digits) and `component_id`, the
        smallest id in the document's connected component.
        """
        fingerprints, distinct = self._grouped_fingerprints(
            docs, id_column, text_column
        )
        representatives = _first_document_per_key(distinct, "group_id")
        labeled = join_on(distinct.drop("document"), representatives, ["group_id"])
        components = labeled.selectExpr("fingerprint", "document.id AS component_id")
        return join_on(fingerprints, components, ["fingerprint"]).select(
            F.col("document.id").alias(id_column),
            F.lower(F.lpad(F.hex("fingerprint"), _BITS // 4, "0")).alias("fingerprint"),
            "component_id",
        )

    def drop_near_duplicates(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Keep exactly one row per group, the one with the smallest id, even if it is repeated."""
        _, distinct = self._grouped_fingerprints(docs, id_column, text_column)
        join_key = unique_column_name(docs, "document")
        representatives = _first_document_per_key(distinct, "group_id").select(
            F.col("document").alias(join_key)
        )
        # Match the stored key type exactly, or the join would shuffle the texts again.
        key_expr = document_key(id_column, text_column).cast(
            representatives.schema[join_key].dataType
        )
        keyed = first_row_per_key(
            docs.withColumn(join_key, key_expr), join_key, join_key
        )
        return keyed.join(representatives, join_key, "left_semi").drop(join_key)

    def fingerprint(self, text_column: str) -> Column:
        """Return the 64-bit SimHash fingerprint as a long.

        A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split
        on ASCII whitespace, and only A to Z are lowercased.
        """
        shingle_words = self.shingle_words

        @F.arrow_udf("long")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                (_fingerprint(text, shingle_words) for text in each_value(texts)),
                pa.int64(),
            )

        return compute_fingerprints(text_or_empty(text_column).cast("binary"))

    def connect(self, distinct: DataFrame) -> DataFrame:
        """Add `group_id`, the smallest fingerprint in each row's connected component.

        The input must have distinct `fingerprint` values.
        """
        fingerprints = distinct.select("fingerprint")
        pivot_rows = fingerprints.orderBy(F.xxhash64("fingerprint")).take(self.pivots)
        pivot_filter = PivotFilter(
            tuple(row.fingerprint for row in pivot_rows), self.max_distance
        )
        tiles = materialize(self._tiles(fingerprints))
        edges = _repartition_by_keys(tiles, "tile").mapInArrow(
            pivot_filter.within, EDGE_SCHEMA
        )
        skewed_tiles = tiles.filter("is_crowded")
        if not skewed_tiles.isEmpty():
            partial_components = materialize(
                connected_components(fingerprints, "fingerprint", edges)
            )
            candidates = join_on(
                skewed_tiles,
                self._strays(skewed_tiles, partial_components),
                _BUCKET_KEYS,
            )
            edges = partial_components.union(
                _repartition_by_keys(candidates, "tile", "lot").mapInArrow(
                    pivot_filter.between, EDGE_SCHEMA
                )
            )
        return connected_components(distinct, "fingerprint", edges)

    def _grouped_fingerprints(
        self, docs, id_column, text_column
    ) -> tuple[DataFrame, DataFrame]:
        """Return each document's fingerprint, and each fingerprint's first document and group."""
        fingerprints = materialize(
            docs.select(
                document_key(id_column, text_column).alias("document"),
                self.fingerprint(text_column).alias("fingerprint"),
            )
        )
        distinct = materialize(_first_document_per_key(fingerprints, "fingerprint"))
        return fingerprints, self.connect(distinct)

    def _tiles(self, fingerprints: DataFrame) -> DataFrame:
        """Split each non-singleton bucket into bounded tiles of `members` adjacent in sort order."""
        masks = F.lit(self._block_masks(fingerprints.count()))
        bucketed = fingerprints.withColumn("mask", F.explode(masks)).selectExpr(
            "*", "fingerprint & mask AS bits"
        )
        return (
            SkewSafeWindow(_BUCKET_KEYS, ["fingerprint"])
            .apply(bucketed)
            .filter("group_size > 1")
            .withColumn("tile", F.expr(f"(position - 1) DIV {self.tile_rows}"))
            .groupBy(
                *_BUCKET_KEYS,
                "tile",
                F.expr(f"group_size > {self.tile_rows} AS is_crowded"),
            )
            .agg(F.collect_list("fingerprint").alias("members"))
        )

    def _strays(self, tiles: DataFrame, components: DataFrame) -> DataFrame:
        """Return members outside each bucket's largest component, in roughly tile-sized batches."""
        members = tiles.select(*_BUCKET_KEYS, F.explode("members").alias("fingerprint"))
        members = materialize(members.join(components, "fingerprint"))
        component_sizes = members.groupBy(*_BUCKET_KEYS, "group_id").count()
        largest_components = component_sizes.groupBy(*_BUCKET_KEYS).agg(
            F.expr("max(struct(count, group_id)).group_id AS largest"),
            F.expr(f"(sum(count) - max(count)) DIV {self.tile_rows} + 1 AS lots"),
        )
        return (
            join_on(members, materialize(largest_components), _BUCKET_KEYS)
            .filter("group_id <> largest")
            .groupBy(*_BUCKET_KEYS, F.expr("pmod(xxhash64(fingerprint), lots) AS lot"))
            .agg(F.collect_list("fingerprint").alias("strays"))
        )

    def _block_masks(self, num_fingerprints: int) -> list[int]:
        """Return bit masks such that fingerprints within `max_distance` match on at least one."""
        for blocks_per_mask in range(1, _BITS - self.max_distance + 1):
            num_blocks = self.max_distance + blocks_per_mask
            if num_fingerprints <= self.bucket_rows * 2 ** (
                _BITS * blocks_per_mask / num_blocks
            ):
                break
        blocks = [
            sum(1 << bit for bit in range(offset, _BITS, num_blocks))
            for offset in range(num_blocks)
        ]
        masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hash_bytes = np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, _BITS // 8)
    bit_counts = np.zeros(_BITS, np.uint32)
    for start in range(0, len(hash_bytes), _HASHES_PER_BATCH):
        bit_counts += np.unpackbits(
            hash_bytes[start : start + _HASHES_PER_BATCH], axis=1
        ).sum(0, np.uint32)
    return np.packbits(bit_counts > len(hash_bytes) // 2).view(np.int64).item()


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *_BUCKET_KEYS, *keys)


def _first_document_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("document").alias("document"))
