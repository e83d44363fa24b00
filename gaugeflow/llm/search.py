"""Exact top-k inner product search over a table of M-tree pages.

Vectors are hash-partitioned into shards of bounded size, with one tree per shard. Queries are
hash-partitioned into bounded blocks. Each block is searched against each tree within a task, and
Spark merges the per-tree top matches, so no step holds more than one shard and one block.

Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
deduplicated by id, keeping the smallest vector. Short vectors are zero-padded. Ties are broken by
the smaller id. An empty table on either side gives an empty result. Other columns are ignored,
regardless of their names.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from gaugeflow.llm.mtree import MTree, Page
from gaugeflow.session import get_shuffle_partitions
from gaugeflow.sources.folders import materialize

# Integers below this limit are exact as doubles, for which matrix multiplication is much faster.
_DOUBLE_PRECISION_LIMIT = 2.0**52

_QUERIES_PER_BATCH = 2_048


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index: `pages` has one row per page, and `shards` is the number of trees."""

    pages: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_rows: int = 16_384,
        page_entries: int = 128,
    ) -> "VectorIndex":
        """Index all valid rows. Ids must be integers. Shard and page sizes don't affect results."""
        if page_entries < 2:
            raise ValueError("A page must hold at least two entries")
        valid_vectors = _select_valid_vectors(vectors, id_column, vector_column)
        num_shards = max(1, ceil(vectors.count() / shard_rows))

        def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            tree = MTree.bulk_load(
                shard["id"].to_numpy(), _to_matrix(shard["vector"]), page_entries
            )
            return _serialize_tree(tree, key[0].as_py())

        schema = (
            "shard long, page long, scale double, is_leaf boolean, targets array<long>, "
            f"vectors array<{_element_type(valid_vectors, 'vector')}>, radii array<double>, "
            "parent_distances array<double>"
        )
        sharded = _repartition_by_keys(
            valid_vectors.withColumn("shard", _hash_bucket(num_shards)), "shard"
        )
        return cls(materialize(sharded.applyInArrow(build_tree, schema)), num_shards)

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        exclude_own_id: bool = False,
        block_rows: int = 32_768,
    ) -> DataFrame:
        """Return the `k` highest-scoring matches per query, or all matches if there are fewer.

        The output columns are `query_id`, `rank` (1-based), `match_id` and `score`. If both sides
        have integer vectors, the score is an exact long, barring overflow. Otherwise it is a
        double. Each block of up to roughly `block_rows` queries costs one shuffle of the pages.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        valid_queries = _select_valid_vectors(queries, id_column, vector_column)
        num_blocks = self.blocks_for(queries.count(), block_rows)
        is_integral = (
            _element_type(valid_queries, "vector")
            == _element_type(self.pages, "vectors")
            == "long"
        )
        score_type = "long" if is_integral else "double"
        schema = StructType.fromDDL(f"query_id long, match_id long, score {score_type}")
        arrow_schema = to_arrow_schema(schema)

        def search_batch(tree: MTree, batch: pa.Table) -> pa.Table:
            ids = batch["id"].to_numpy()
            vectors = _to_matrix(batch["vector"], tree.pages[0].vectors.shape[1])
            score_bound = tree.scale * np.linalg.norm(vectors, axis=1).max()
            if not is_integral or score_bound < _DOUBLE_PRECISION_LIMIT:
                vectors = vectors.astype(np.float64)
            query_indices, match_ids, scores = tree.search(
                vectors, k, ids if exclude_own_id else None
            )
            return pa.table(
                [ids[query_indices], match_ids, scores], arrow_schema.names
            ).cast(arrow_schema)

        def search_block(pages: pa.Table, block: pa.Table) -> pa.Table:
            if not len(pages) or not len(block):
                return arrow_schema.empty_table()
            tree = _deserialize_tree(pages)
            offsets = range(0, len(block), _QUERIES_PER_BATCH)
            batches = (block.slice(offset, _QUERIES_PER_BATCH) for offset in offsets)
            return pa.concat_tables(search_batch(tree, batch) for batch in batches)

        trees = self.pages.withColumn("block", _explode_range(num_blocks))
        valid_queries = valid_queries.withColumn("block", _hash_bucket(num_blocks))
        valid_queries = valid_queries.withColumn("shard", _explode_range(self.shards))
        cogrouped = _repartition_by_keys(trees, "shard", "block").cogroup(
            _repartition_by_keys(valid_queries, "shard", "block")
        )
        rank_window = Window.partitionBy("query_id").orderBy(
            F.desc("score"), "match_id"
        )
        return (
            cogrouped.applyInArrow(search_block, schema)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "match_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )

    def blocks_for(self, num_queries: int, block_rows: int) -> int:
        """Return the fewest blocks `block_rows` allows, or more if cores would otherwise idle."""
        num_cores = self.pages.sparkSession.sparkContext.defaultParallelism
        parallel_blocks = min(
            ceil(num_cores / self.shards), ceil(num_queries / _QUERIES_PER_BATCH)
        )
        return max(1, parallel_blocks, ceil(num_queries / block_rows))


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < np.inf), F.lit(False)
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    projected = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column)
        .cast(f"array<{_element_type(df, vector_column)}>")
        .alias("vector"),
    )
    valid_vectors = projected.where(
        F.col("id").isNotNull() & is_valid_vector(F.col("vector"))
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _element_type(df: DataFrame, column: str) -> str:
    element_type = df.select(column).schema[0].dataType.elementType
    return "long" if isinstance(element_type, IntegralType) else "double"


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets))


def _explode_range(count: int) -> Column:
    return F.expr(f"explode(sequence(0L, {count - 1}L))")


def _repartition_by_keys(df: DataFrame, *keys: str):
    """Group by `keys` with a fixed partition count, as data size poorly predicts compute cost."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as zero-padded matrix rows.

    Components beyond `width` are truncated, since they would only be multiplied by zero.
    """
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    components = list_array.flatten().to_numpy()
    matrix = np.zeros(
        (len(list_array), max(lengths.max(), width or 1)), components.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix[:, :width]


def _serialize_tree(tree: MTree, shard_id: int) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {"shard": shard_id, "page": page_id, "scale": tree.scale}
            | vars(page)
            | {"vectors": page.vectors.ravel()}
            for page_id, page in enumerate(tree.pages)
        ]
    )


def _deserialize_tree(table: pa.Table) -> MTree:
    table = table.sort_by("page")
    arrays = (
        [cell.values.to_numpy() for cell in table[name]]
        for name in ("targets", "vectors", "radii", "parent_distances")
    )
    pages = [
        Page(is_leaf, targets, vectors.reshape(len(targets), -1), radii, distances)
        for is_leaf, targets, vectors, radii, distances in zip(
            table["is_leaf"].to_pylist(), *arrays
        )
    ]
    return MTree(pages, table["scale"][0].as_py())
