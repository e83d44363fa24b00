from hashlib import sha256

import pytest

from gaugeflow.llm import queries, queries_sql
from gaugeflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from tests.compare import assert_rows
from tests.llm.corpora import documents, fetch_sql_rows


def test_exact_duplicate_groups_matches_sql(spark, medium_dir):
    expected = fetch_sql_rows(
        queries_sql.EXACT_DUPLICATE_GROUPS, medium_dir, "documents"
    )
    assert_rows(queries.exact_duplicate_groups(spark, medium_dir), expected)


@pytest.mark.parametrize("counters", [1, 4, 100])
def test_deduplication_is_independent_of_counter_count(spark, counters):
    rows = [
        (5, "a b"),
        (3, "a \t\x0b\r\n b"),
        (None, "a\nb"),
        (4, " a b"),
        (6, "a\xa0b"),
    ]
    rows += [(8, None), (7, ""), (9, "twice"), (9, "twice"), (None, "no id")]
    docs = documents(spark, rows)
    expected = [
        *[(5, 3, 3, False, "a b"), (3, 3, 3, True, "a b"), (None, 3, 3, False, "a b")],
        *[
            (4, 4, 1, True, " a b"),
            (6, 6, 1, True, "a\xa0b"),
            (None, None, 1, True, "no id"),
        ],
        *[(8, 7, 2, False, ""), (7, 7, 2, True, "")],
        *[(9, 9, 2, True, "twice"), (9, 9, 2, False, "twice")],
    ]
    assert_rows(
        find_exact_duplicates(docs, counters=counters),
        [(*row, sha256(text.encode()).hexdigest()) for *row, text in expected],
    )
    retained_rows = [rows[i] for i in (1, 3, 4, 6, 7, 9)]
    assert_rows(drop_exact_duplicates(docs, counters=counters), retained_rows)


def test_finds_only_frequent_digests_with_exact_counts(spark):
    digests = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "id",
        "binary(CASE WHEN id % 3 = 1 THEN 'spread' WHEN id >= 80000 THEN 'late' "
        "WHEN id % 100 = 0 THEN 'minor' ELSE string(id) END) AS digest",
        "id AS row_no",
    )
    actual = find_frequent_digests(digests, counters=15).select(
        "digest", "keep_id", "group_size"
    )
    assert_rows(actual, [(b"spread", 1, 30_000), (b"late", 80_000, 6_667)])
