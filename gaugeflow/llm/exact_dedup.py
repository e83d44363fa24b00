"""Exact deduplication that handles frequent texts separately to avoid data skew.

Each task builds a Misra-Gries summary of its digests. The merged summary gives the heavy-hitter
candidates, and an exact count verifies them and selects the row to keep for each. That small table
is broadcast, so their duplicates are resolved without a shuffle. All other digests are shuffled.

Two texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null text is treated as empty. Among duplicates, the row with the smallest id is kept, with
null ids sorted last; among identical rows, exactly one is kept. Texts are hashed without
truncation. Empty input gives empty output, and other columns never affect deduplication,
regardless of their names.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.columns import first_row_per_key, text_or_empty, unique_column_name
from gaugeflow.session import get_shuffle_partitions
from gaugeflow.sources.folders import materialize

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Keeps every shuffled group below 1/16 of the average task's row count.
_COUNTERS_PER_TASK = 16


def text_digest(text_column: str) -> Column:
    """Return the 32-byte SHA-256 digest of the normalised text."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(text_or_empty(text_column), _IRREGULAR_WHITESPACE, " "),
            256,
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return one row per document with its id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are read once and never shuffled. `counters` is passed to `find_frequent_digests`; it
    affects the query plan but not the result.
    """
    digests = _materialize_digests(docs, id_column, text_column)
    frequent_digests = F.broadcast(find_frequent_digests(digests, counters))
    frequent_rows = digests.join(frequent_digests, "digest").withColumn(
        "kept", F.expr("row_no = keep_row_no")
    )

    digest_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("id"))
    unbounded_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    infrequent_rows = digests.join(frequent_digests, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min("id").over(unbounded_window),
            "group_size": F.count("*").over(unbounded_window),
            "kept": F.row_number().over(digest_window) == 1,
        }
    )
    return infrequent_rows.unionByName(frequent_rows.drop("keep_row_no")).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Deduplicate rows by text, dropping duplicates of frequent texts before the shuffle."""
    digest_column = unique_column_name(docs, "digest")
    winner_column = unique_column_name(docs, "winner")
    frequent_digests = find_frequent_digests(
        _materialize_digests(docs, id_column, text_column), counters
    ).select(
        F.col("digest").alias(digest_column), F.struct("keep_id").alias(winner_column)
    )
    candidates = (
        docs.withColumn(digest_column, text_digest(text_column))
        .join(F.broadcast(frequent_digests), digest_column, "left")
        .filter(
            F.col(winner_column).isNull()
            | F.col(winner_column)["keep_id"].eqNullSafe(F.col(id_column))
        )
        .drop(winner_column)
    )
    return first_row_per_key(
        candidates, digest_column, F.asc_nulls_last(id_column), text_column
    ).drop(digest_column)


def find_frequent_digests(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return each digest found in more than 1 / (counters + 1) of the rows, with its row to keep.

    The result is exact and has at most `counters` rows, which bounds the broadcast size. By
    default, `counters` scales with the number of shuffle partitions.
    """
    counters = counters or _COUNTERS_PER_TASK * get_shuffle_partitions(
        digests.sparkSession
    )
    summaries = digests.select("digest").mapInArrow(
        partial(_misra_gries_summary, counters=counters), "digest binary, weight long"
    )
    # Merge the summaries by summing their weights and keeping the top k (Agarwal et al.,
    # "Mergeable Summaries", 2012).
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = (
        merged.orderBy(F.desc("weight"), "digest").limit(counters).select("digest")
    )
    verified = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.expr("min(struct(id IS NULL, id, row_no)) AS winner"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") > digests.count() // (counters + 1))
    )
    return materialize(
        verified.selectExpr(
            "digest",
            "winner.id AS keep_id",
            "winner.row_no AS keep_row_no",
            "size AS group_size",
        )
    )


def _materialize_digests(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Materialize ids and digests so that `row_no`, which distinguishes identical rows, is stable."""
    return materialize(
        docs.select(
            F.col(id_column).alias("id"),
            text_digest(text_column).alias("digest"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )


def _misra_gries_summary(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield the Misra-Gries summary of a partition, applying decrements once per batch."""
    weights = Counter()
    for batch in batches:
        weights.update(batch["digest"].to_pylist())
        if len(weights) > counters:
            decrement = sorted(weights.values(), reverse=True)[counters]
            weights = Counter(
                {
                    key: count - decrement
                    for key, count in weights.items()
                    if count > decrement
                }
            )
    if weights:
        yield pa.record_batch(
            {"digest": list(weights), "weight": list(weights.values())}
        )
