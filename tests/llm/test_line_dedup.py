import random
import re
from functools import cache
from itertools import combinations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.llm import line_dedup, queries
from gaugeflow.llm.line_dedup import (
    deletion_variants,
    drop_repeated_lines,
    is_within_edit_distance,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import collect_by_id, documents, generate_prose


def brute_force_dedup(
    rows: list[tuple], edits: int, word_edits: int = 0, min_words: int = 10
) -> list[tuple]:
    split_words = cache(re.compile(r"\S+", re.ASCII).findall)

    def is_near_duplicate(left: str, right: str) -> bool:
        return is_within_edit_distance(left, right, edits) or (
            word_edits > 0
            and max(len(split_words(left)), len(split_words(right))) >= min_words
            and is_within_edit_distance(
                split_words(left), split_words(right), word_edits
            )
        )

    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        retained = []
        for line in lines:
            if not line.strip() or not any(
                is_near_duplicate(line, other) for other in seen
            ):
                retained.append(line)
            if line.strip():
                seen.add(line)
        result.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return result


@settings(max_examples=500, deadline=None)
@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(left, right, edits):
    (distance,) = duckdb.execute("SELECT levenshtein(?, ?)", [left, right]).fetchone()
    assert is_within_edit_distance(left, right, edits) == (distance <= edits)
    as_words = ([letter.encode() * 3 for letter in text] for text in (left, right))
    assert is_within_edit_distance(*as_words, edits) == (distance <= edits)


def test_query_matches_brute_force(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir, "documents")
    rows = collect_rows(docs.select("doc_id", "text"))
    expected = brute_force_dedup(rows, 1, word_edits=1)
    assert_rows(queries.documents_without_repeated_lines(spark, small_dir), expected)


def test_query_drops_long_lines_that_differ_by_one_word(spark, tmp_path):
    rows, expected = [], {}

    def add_case(words: list[str], n_removed: int) -> None:
        expected[len(rows)] = n_removed
        rows.append((len(rows), " ".join(words)))

    for length in (10, 60, 8_000):
        words = generate_prose(length, words=length).split()
        add_case(words, 0)
        for pos in (0, length // 2, length - 1):
            add_case([*words[:pos], "replaced", *words[pos + 1 :]], 1)
            add_case([*words[:pos], "inserted", *words[pos:]], 1)
            add_case([*words[:pos], *words[pos + 1 :]], 1)
        add_case([words[0], "two", "others", *words[3:]], 0)
    short_prefix = generate_prose(1).split()[:8]
    add_case([*short_prefix, "rising"], 0)
    add_case([*short_prefix, "falling"], 0)
    add_case([*short_prefix, "falling", "slowly"], 1)

    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.documents_without_repeated_lines(spark, str(tmp_path))
    assert collect_by_id(result, "n_removed") == expected


@pytest.mark.parametrize(
    ("edits", "word_edits", "min_words"), [(1, 1, 10), (0, 2, 10), (1, 2, 3)]
)
def test_word_dedup_of_similar_lines_matches_brute_force(
    spark, edits, word_edits, min_words
):
    rng = random.Random(min_words + edits)

    def generate_line() -> str:
        words = rng.choices(
            ["a", "🌊🌊", "no\u00a0gap"], [4, 4, 1], k=rng.randint(0, 14)
        )
        return "".join(
            word + rng.choice([" ", " ", "  ", "\t", "\r", "\x0b"]) for word in words
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(4))) for doc_id in range(120)
    ]
    result = drop_repeated_lines(
        documents(spark, rows), edits, max_word_edits=word_edits, min_words=min_words
    )
    assert_rows(result, brute_force_dedup(rows, edits, word_edits, min_words))


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_character_dedup_of_similar_short_lines_matches_brute_force(spark, edits):
    rng = random.Random(edits)

    def generate_line() -> str:
        return "".join(rng.choices("aé🌊 ", k=rng.randint(0, 11)))

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(5))) for doc_id in range(120)
    ]
    assert_rows(
        drop_repeated_lines(documents(spark, rows), edits),
        brute_force_dedup(rows, edits),
    )


def test_deletion_variant_hashes_match_subsequence_hashes():
    line = "aabca"
    subsequences = {
        "".join(chars) for size in (3, 4, 5) for chars in combinations(line, size)
    }
    expected = {deletion_variants(text, 0)[0].item() for text in subsequences}
    assert len(expected) == len(subsequences)
    assert sorted(expected) == sorted(deletion_variants(line, 2)[0].tolist())


def test_handles_edge_cases_and_long_lines_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_HASHES", 0)
    prose = generate_prose(1, words=8_000)
    char_run = "=" * 50_000
    rows = [
        (None, "shared\nown"),
        (1, None),
        (2, ""),
        (3, "\n \nshared\n"),
        (3, "\n \nshared\n"),
    ]
    one_edit = f"{prose[:-9]}!{prose[-9:]}"
    two_edits = f"{prose[:-9]}!!{prose[-7:]}"
    rows += [(4, f"{prose}\n{char_run}"), (5, f"{one_edit}\n{char_run}=\n{two_edits}")]
    assert_rows(
        drop_repeated_lines(documents(spark, rows)),
        [
            *[(None, "own", 2, 1), (1, None, 0, 0), (2, "", 0, 0)],
            *[(3, "\n \nshared\n", 4, 0)] * 2,
            (4, f"{prose}\n{char_run}", 2, 0),
            (5, two_edits, 3, 2),
        ],
    )


def test_keeps_first_of_many_lines_sharing_a_deletion_variant(spark):
    rows = [
        (n, f"Made-up footer {chr(0x4E00 + n)} of a page\nSame on all")
        for n in range(4000)
    ]
    removed = collect_by_id(drop_repeated_lines(documents(spark, rows)), "n_removed")
    assert removed == {n: 2 if n else 0 for n in range(4000)}


def test_keeps_first_of_many_lines_differing_at_same_word(spark):
    prefix = generate_prose(1, words=10)
    suffix = generate_prose(2, words=10)
    rows = [(n, f"{prefix} {n}-{n} {suffix}") for n in range(4000)]
    removed = collect_by_id(
        drop_repeated_lines(documents(spark, rows), max_word_edits=1), "n_removed"
    )
    assert removed == {n: 1 if n else 0 for n in range(4000)}
