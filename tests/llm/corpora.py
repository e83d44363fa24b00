"""Helpers for small document tables. All texts are synthetic test data."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.compare import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's   THEIR'S, isn't it?!  \n\n  3.14 ",
    "naïve cafe\u0301 ΟΔΟΣ İstanbul \u00a0\u2003 \x85\x1c end",
    "水位が上がった。🌊🌊 \U000e0100 \ufffd \x00",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><s></s> ▁marked▁",
    "x" * 5_000,
    "long words " * 20_000,
]

_SYLLABLES = "ri ver ga uge flo wa ter san dy ba nk mo on ta in le ve".split()
_STOP_WORDS = "the of and to a in is it that was for on with as at by from or".split()


def generate_prose(seed: int, words: int = 120) -> str:
    """Generate synthetic sentences with a natural mix of common and rare words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize()
        for _ in range(words // 10)
    )
    return ". ".join(sentences) + "."


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def fetch_sql_rows(statement: str, data_dir, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).fetchall()


def collect_by_id(result: DataFrame, *columns: str) -> dict:
    """Map each `doc_id` to its column value, or to a tuple if several columns are given."""
    rows = collect_rows(result.select("doc_id", *columns))
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
