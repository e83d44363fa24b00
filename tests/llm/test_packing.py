import struct
import zlib
from collections import Counter
from math import ceil

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeflow.llm import queries
from gaugeflow.llm.packing import BestFitBins, assemble_sequences, pack_documents
from gaugeflow.llm.tasks import resolve_tokenizer_path
from gaugeflow.operators import ordering
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

TOKENIZER_PATH = resolve_tokenizer_path(queries.WORD_BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_pieces(rows, limit: int) -> list[tuple]:
    encoded = [(doc_id, [*reference_token_ids(text), 1]) for doc_id, text in rows]
    return [
        (
            doc_id,
            i // limit,
            i,
            len(ids[i : i + limit]),
            ids_to_bytes(ids[i : i + limit]),
        )
        for doc_id, ids in encoded
        for i in range(0, len(ids), limit)
    ]


def sequence_sizes(packed: list[tuple]) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = Counter()
    for _, _, _, length, _, sequence_id, offset in sorted(
        packed, key=lambda row: row[-1]
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


@given(st.data(), st.integers(1, 40))
def test_best_fit_tree_matches_linear_scan(data, capacity):
    bins, sizes = BestFitBins(capacity), Counter()
    for length in data.draw(st.lists(st.integers(1, capacity), max_size=60)):
        best_size = max(
            (size for size in sizes.values() if size + length <= capacity), default=0
        )
        bin_id, offset = bins.place(length)
        assert offset == sizes[bin_id] == best_size
        sizes[bin_id] += length


def test_query_packs_all_tokens_near_optimally(spark, medium_dir, sample_texts):
    packed = collect_rows(queries.packed_documents(spark, medium_dir))
    pieces = [
        (*row, zlib.crc32(ids))
        for *row, ids in expected_pieces(sample_texts.items(), 4096)
    ]
    assert_rows([row[:5] for row in packed], pieces)
    sizes = sequence_sizes(packed)
    assert max(sizes) == 4096 and len(sizes) <= ceil(sum(sizes) / 4096) + 1


def test_packs_edge_cases_across_shards_regardless_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (50, "a " * 63),
        (51, "a " * 64),
    ]
    rows += [(100 + n, generate_prose(n, 10 * (n % 4 + 1))) for n in range(200)]
    docs = documents(spark, rows).selectExpr("*", "1 AS shard", "2 AS piece", "3 AS id")

    def pack(df):
        return pack_documents(
            df, TOKENIZER_PATH, sequence_tokens=64, shard_documents=20
        )

    packed = collect_rows(pack(docs))
    assert_rows([row[:5] for row in packed], expected_pieces(rows, 64))
    assert max(sequence_sizes(packed)) == 64
    assert_rows(pack(docs.repartition(2)), packed)
    assert pack(docs.limit(0)).isEmpty()


def test_skewed_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 10)
    docs = spark.range(3000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'a b c' AS text"
    )
    packed_df = pack_documents(
        docs, TOKENIZER_PATH, sequence_tokens=64, shard_documents=100
    )
    packed = collect_rows(packed_df.selectExpr("*", "spark_partition_id()"))
    nulls_per_partition = Counter(row[-1] for row in packed if row[0] is None)
    assert (
        nulls_per_partition.total() == 1000 and max(nulls_per_partition.values()) < 350
    )
    sizes = sequence_sizes([row[:-1] for row in packed])
    assert sum(sizes) == 3000 * 4 and max(sizes) == 64


def test_assemble_sequences_concatenates_pieces(spark):
    docs = documents(spark, [(1, "a"), (2, "b b b"), (3, "c c")])
    a, b, c = reference_token_ids("a b c")
    assert_rows(
        assemble_sequences(pack_documents(docs, TOKENIZER_PATH, sequence_tokens=6)),
        [
            (0, ids_to_bytes([b, b, b, 1, a, 1]), [0, 4]),
            (1, ids_to_bytes([c, c, 1]), [0]),
        ],
    )
