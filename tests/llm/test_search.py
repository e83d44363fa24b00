import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeflow.llm import queries, queries_sql
from gaugeflow.llm.mtree import MTree
from gaugeflow.llm.search import VectorIndex
from tests.compare import assert_rows
from tests.llm.corpora import fetch_sql_rows


def brute_force_top_k(
    vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> list[tuple]:
    result = []
    for query in query_ids.tolist():
        scores = (vectors @ vectors[query]).tolist()
        ranked = sorted(
            set(range(len(vectors))) - {query}, key=lambda row: (-scores[row], row)
        )
        result += [
            (query, rank, row, scores[row])
            for rank, row in enumerate(ranked[:k], start=1)
        ]
    return result


def test_query_matches_reference_sql(spark, medium_dir):
    expected = fetch_sql_rows(queries_sql.NEAREST_EMBEDDINGS, medium_dir, "embeddings")
    assert_rows(queries.nearest_embeddings(spark, medium_dir), expected)


def test_invalid_vectors_are_excluded(spark, tmp_path):
    vectors = [[0.5, -0.01], None, [1, None], [np.nan, 1], [-np.inf, 1], [0, 0], [1, 1]]
    columns = {
        "vec_id": range(0, 140, 20),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    expected = fetch_sql_rows(queries_sql.NEAREST_EMBEDDINGS, tmp_path, "embeddings")
    assert len(expected) == 6 and (0, 1, 120, 64 * (32 - 1)) in expected
    assert_rows(queries.nearest_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "kind, size", [("long", 3), ("long", 900_000_000), ("double", 0)]
)
def test_top_k_across_shards_and_blocks_matches_brute_force(spark, kind, size):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-size, size, (600, 5)) if size else rng.normal(size=(600, 5))
    if size:
        vectors[::3], vectors[7] = vectors[0], 0
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), f"vec_id long, embedding array<{kind}>"
    ).coalesce(2)
    index = VectorIndex.build(df, shard_rows=150, page_entries=6)
    actual = index.top_k(
        df.filter("vec_id % 7 = 0"), 9, exclude_own_id=True, block_rows=30
    )
    assert_rows(actual, brute_force_top_k(vectors, np.arange(0, 600, 7), 9))


def test_large_query_block_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 9, (64, 4))
    query_vectors = rng.integers(-9, 9, (5000, 4))
    vectors_df, queries_df = (
        spark.createDataFrame(
            pa.table({"vec_id": range(len(vecs)), "embedding": vecs.tolist()})
        )
        for vecs in (vectors, query_vectors)
    )
    actual = VectorIndex.build(vectors_df, shard_rows=2).top_k(queries_df, 1)
    scores = (query_vectors @ vectors.T).tolist()
    assert_rows(
        actual, [(i, 1, row.index(max(row)), max(row)) for i, row in enumerate(scores)]
    )


def test_large_index_uses_minimum_number_of_query_blocks(spark):
    index = VectorIndex(spark.range(0), shards=10_000)
    assert [index.blocks_for(count, 30_000) for count in (0, 30_000, 300_001)] == [
        1,
        1,
        11,
    ]


def test_bounds_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (40, 16))
    vectors = centroids.repeat(200, axis=0) + rng.integers(-9, 9, (8000, 16))
    query_ids = np.arange(0, 8000, 160)
    tree = MTree.bulk_load(np.arange(8000), vectors, page_entries=64)
    rows, ids, scores = tree.search(vectors[query_ids], 5, own_ids=query_ids)
    expected = [
        (query, row, score)
        for query, _, row, score in brute_force_top_k(vectors, query_ids, 5)
    ]
    assert list(zip(query_ids[rows], ids, scores)) == expected
    assert tree.products_computed < 0.2 * len(query_ids) * len(vectors)
    assert max(len(page.targets) for page in tree.pages) <= 64


def test_handles_duplicates_null_ids_mixed_dimensions_and_empty_inputs(spark):
    rows = [(1, [2, 1], 0), (1, [2, 1], 0), (2, [3], 0), (3, [], 0), (None, [9, 9], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<int>, shard int")
    index = VectorIndex.build(df)
    actual = index.top_k(df.filter("vec_id = 1"), 5)
    assert_rows(actual, [(1, 1, 2, 6), (1, 2, 1, 5), (1, 3, 3, 0)])
    assert index.top_k(df.limit(0), 5).isEmpty()
    assert VectorIndex.build(df.limit(0)).top_k(df, 5).isEmpty()
