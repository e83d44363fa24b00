import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from gaugeflow.llm import queries
from gaugeflow.llm.simhash import SimHash
from gaugeflow.operators import ordering
from gaugeflow.session import session_settings
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints: set[int], max_distance: int = 4) -> list[set[int]]:
    groups = []
    for fp in fingerprints:
        linked = [
            g
            for g in groups
            if any(((fp ^ x) % 2**64).bit_count() <= max_distance for x in g)
        ]
        groups = [group for group in groups if group not in linked] + [
            {fp}.union(*linked)
        ]
    return groups


def expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for group in brute_force_groups({fp for _, fp in fingerprints}):
        ids = [
            doc_id for doc_id, fp in fingerprints if fp in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    return [(doc_id, f"{fp:016x}", min_doc_ids[fp]) for doc_id, fp in fingerprints]


def test_query_matches_brute_force(spark, medium_dir, sample_texts):
    expected = expected_rows(list(sample_texts.items()))
    assert_rows(queries.near_duplicate_groups(spark, medium_dir), expected)


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = generate_prose(1, words=2_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "ONE"),
        (None, "no id"),
        (4, "same id"),
    ]
    rows += [(21, long_text), (20, f"{long_text} More"), (22, long_text.upper())]
    docs = documents(spark, rows)
    assert_rows(SimHash().groups(docs), expected_rows(rows))
    retained = [
        rows[0],
        *rows[4 : len(EDGE_CASE_TEXTS)],
        (None, "no id"),
        (4, "same id"),
        rows[-2],
    ]
    assert_rows(SimHash().drop_near_duplicates(docs), retained)


def test_drop_near_duplicates_shuffles_texts_once(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir, "documents")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            SimHash()
            .drop_near_duplicates(docs)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.partition("FileScan")[0].count("Exchange") == 1


@pytest.mark.parametrize(
    "finder",
    [
        SimHash(tile_rows=16),
        SimHash(bucket_rows=0.001, pivots=5),
        SimHash(max_distance=1),
    ],
)
def test_connected_components_match_brute_force_on_chains_and_dense_cluster(
    spark, finder
):
    rng = random.Random(0)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    chain = [rng.getrandbits(64)]
    for _ in range(300):
        chain.append(flip_bits(chain[-1], rng.choice([1, 4, 4, 4, 4, 5])))
    cluster = [flip_bits(chain[0], rng.randint(1, 4)) for _ in range(200)]
    fingerprints = {fp - 2**63 for fp in chain + cluster}
    df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    ).coalesce(2)
    grouped = finder.connect(df)
    groups = brute_force_groups(fingerprints, finder.max_distance)
    assert dict(collect_rows(grouped)) == {
        fp: min(group) for group in groups for fp in group
    }


def test_connects_large_group_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 100)
    captured_dfs = []
    original_method = SimHash._strays

    def spy(*args):
        captured_dfs.append(original_method(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(SimHash, "_strays", spy)
    cluster = [sum(1 << bit for bit in bits) for bits in combinations(range(45), 3)]
    outlier = sum(1 << bit for bit in range(0, 63, 5))
    df = spark.createDataFrame(list(zip([*cluster, outlier])), "fingerprint long")
    sizes = SimHash().connect(df.coalesce(2)).groupBy("group_id").count()
    assert_rows(sizes, [(0b111, len(cluster)), (outlier, 1)])
    assert {tuple(row.strays) for row in captured_dfs[0].collect()} == {(outlier,)}
