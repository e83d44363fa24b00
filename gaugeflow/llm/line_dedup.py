"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

A line is dropped if an earlier line, ordered by id and then line number, is within `max_edits`
character insertions, deletions or substitutions, or within `max_word_edits` word-level edits.
This applies even if the earlier line is itself dropped.

Two such lines become equal after deleting at most that many units (characters or words) from
each. Lines therefore emit the hashes of all their deletion variants, which are used as join keys,
and each match is verified by edit distance. Since a line has a variant for every unit, two lossless
filters run first: exact duplicates are reduced to their first occurrence, and a line emits variants
only if it shares a full segment with another, which is necessary for them to be within the bound.

Words are split on runs of ASCII whitespace, preserving case and punctuation. Lines are split on
line feeds. Blank lines are always kept, and null or empty text is unchanged. Null ids sort last.
Rows with the same id and text are treated as one document and get the same result. Lines are
compared without truncation. Empty input gives empty output. Existing `n_lines` and `n_removed`
columns are overwritten, and all other columns are passed through.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeflow.functions.evaluation import pushdown_barrier
from gaugeflow.llm.columns import document_key, unique_column_name
from gaugeflow.llm.tasks import each_value, splitmix64
from gaugeflow.operators.joins import join_on
from gaugeflow.sources.folders import ScratchSpace, materialize

# Maximum number of 64-bit hashes to broadcast for filtering segments or texts without a shuffle.
BROADCAST_HASHES = 2_000_000

_VISIBLE = r"\S"
_VARIANTS_PER_BATCH = 200_000

# A line as a sequence of characters or of UTF-8 encoded words.
type Units = str | list[bytes]


@dataclass(frozen=True)
class _EditBound:
    """A maximum edit distance between two lines, the longer having at least `min_length` units."""

    edits: int
    in_words: bool = False
    min_length: int = 0

    def units(self, line: str) -> Units:
        # Unlike str.split, bytes.split uses exactly the whitespace that Spark's regexes match.
        return line.encode().split() if self.in_words else line

    def holds(self, line: str, other_line: str) -> bool:
        units = self.units(line)
        other_units = self.units(other_line)
        return max(
            len(units), len(other_units)
        ) >= self.min_length and is_within_edit_distance(units, other_units, self.edits)


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_word_edits: int = 0,
    min_words: int = 10,
) -> DataFrame:
    """Remove duplicate lines from each row's text, and add `n_lines` and `n_removed`.

    Word edits apply only when the longer of two lines has at least `min_words` words, since
    changing one word in a short line makes it a different statement rather than a near duplicate.

    With an edit bound of k, a line of n units has about n^k variants, so bounds above 1 are only
    practical for corpora of short lines. If both bounds are 0, only exact duplicates are removed.
    """
    if min(max_edits, max_word_edits) < 0:
        raise ValueError("max_edits and max_word_edits must not be negative")
    bounds = [_EditBound(max_edits)]
    if max_word_edits:
        bounds.append(_EditBound(max_word_edits, in_words=True, min_length=min_words))
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("document"), F.col(text_column).alias("text"))
    first_occurrences = materialize(
        _explode_lines(texts)
        .selectExpr(
            "*", "unhex(left(sha2(line, 256), 32)) AS digest", "length(line) AS n"
        )
        .withColumn("words", F.array_remove(F.split("line", r"\s"), ""))
        .select(
            "place", "digest", F.array(*map(_segment_hashes, bounds)).alias("segments")
        )
        .groupBy("digest")
        .agg(F.min("place").alias("place"), F.first("segments").alias("segments"))
        .drop("digest")
    )
    near_duplicates = _find_near_duplicates(
        _find_candidates(texts, first_occurrences, bounds), bounds
    )

    document_column, kept_column, lines_column = (
        unique_column_name(docs, name) for name in ("document", "stay", "lines")
    )
    line_flags = first_occurrences.selectExpr("place.*", "true AS first").union(
        near_duplicates.selectExpr("place.*", "false")
    )
    kept_by_document = line_flags.groupBy(F.col("document").alias(document_column)).agg(
        F.array_except(
            F.expr("collect_list(line_no) FILTER (WHERE first)"),
            F.expr("collect_list(line_no) FILTER (WHERE NOT first)"),
        ).alias(kept_column)
    )
    blank_indices = F.transform(
        lines_column, lambda line, index: F.when(~line.rlike(_VISIBLE), index)
    )
    kept_indices = F.concat(
        F.coalesce(kept_column, F.array()),
        F.filter(blank_indices, lambda n: n.isNotNull()),
    )
    n_lines = (
        F.when(F.col(text_column) != "", F.size(lines_column)).otherwise(0).cast("long")
    )
    return (
        join_on(
            docs.withColumn(document_column, key),
            kept_by_document,
            [document_column],
            "left",
        )
        .withColumn(lines_column, pushdown_barrier(F.split(text_column, "\n")))
        .withColumn(kept_column, F.sort_array(kept_indices))
        .withColumns(
            {
                text_column: F.array_join(
                    F.transform(kept_column, lambda n: F.get(lines_column, n)), "\n"
                ),
                "n_lines": n_lines,
                "n_removed": F.greatest(n_lines - F.array_size(kept_column), F.lit(0)),
            }
        )
        .drop(document_column, kept_column, lines_column)
    )


def deletion_variants(line: Units, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each distinct variant, and a combined hash of the deletions that produce it.

    A text's hash is the sum of one value per (unit, position) pair. With prefix sums for each
    number of preceding deletions, hashing a variant takes a few additions regardless of length.
    """
    if isinstance(line, str):
        units = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(
            np.uint64
        ) << np.uint64(40)
    else:
        units = np.fromiter(map(xxh64_intdigest, line), np.uint64)
    positional_units = units + np.arange(len(line), dtype=np.uint64)
    prefix_sums = [
        np.insert(splitmix64(positional_units - np.uint64(shift)).cumsum(), 0, 0)
        for shift in range(max_edits + 1)
    ]
    variant_hashes = [prefix_sums[0][-1:]]
    deletion_hashes = [np.zeros(1, np.uint64)]
    for n_deletions in range(1, max_edits + 1):
        flat_positions = chain.from_iterable(
            combinations(range(len(line)), n_deletions)
        )
        deleted_positions = np.fromiter(flat_positions, np.uint64).reshape(
            -1, n_deletions
        )
        variant_hash = prefix_sums[n_deletions][-1]
        deletion_hash = np.uint64(n_deletions)
        for shift, positions in enumerate(deleted_positions.T):
            variant_hash = (
                variant_hash
                + prefix_sums[shift][positions]
                - prefix_sums[shift + 1][positions + 1]
            )
            deletion_hash = splitmix64(deletion_hash + splitmix64(positions))
        variant_hashes.append(variant_hash)
        deletion_hashes.append(deletion_hash)
    distinct_variants, inverse_indices = np.unique(
        np.concatenate(variant_hashes), return_inverse=True
    )
    combined_deletion_hashes = np.zeros_like(distinct_variants)
    np.add.at(
        combined_deletion_hashes, inverse_indices, np.concatenate(deletion_hashes)
    )
    return distinct_variants.view(np.int64), combined_deletion_hashes.view(np.int64)


def is_within_edit_distance(one: Units, other: Units, max_edits: int) -> bool:
    """Check whether the edit distance is at most `max_edits`.

    Used instead of Spark's `levenshtein`, which takes quadratic time on long lines.
    """
    if not max_edits or abs(len(one) - len(other)) > max_edits:
        return one == other
    prefix_length = len(commonprefix([one, other]))
    return prefix_length == min(len(one), len(other)) or any(
        is_within_edit_distance(
            one[prefix_length + skip_one :],
            other[prefix_length + skip_other :],
            max_edits - 1,
        )
        for skip_one, skip_other in ((1, 1), (1, 0), (0, 1))
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with a `place` sort key giving its corpus position."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    non_blank = lines.filter(F.col("line").rlike(_VISIBLE))
    return non_blank.select(F.struct("document", "line_no").alias("place"), "line")


def _segment_hashes(bound: _EditBound) -> Column:
    """Hash the line's own segments, followed by those a shorter or shifted match could have.

    If the shorter of two near-duplicate lines is split into `bound.edits + 1` segments, one segment
    has no edits and no more edits than segments on either side, which limits how far it can shift
    (Li et al., "Pass-Join", 2011). The result is null for lines too short to have a match.
    """
    n_segments = bound.edits + 1
    windows = [(0, segment_index, 0) for segment_index in range(n_segments)] + [
        (length_diff, segment_index, shift)
        for length_diff in range(n_segments)
        for segment_index in range(n_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= bound.edits - segment_index
        and (length_diff or shift)
    ]
    length = "size(words)" if bound.in_words else "n"

    def hash_segment(length_diff: int, segment_index: int, shift: int) -> Column:
        shorter_length = f"({length} - {length_diff}L)"
        start, end = (
            f"({shorter_length} * {boundary} DIV {n_segments})"
            for boundary in (segment_index, segment_index + 1)
        )
        segment_start = f"int({start} + {shift + 1})"
        segment_length = f"int({end} - {start})"
        if bound.in_words:
            segment_expr = f"slice(words, greatest({segment_start}, 1), greatest({segment_length}, 0))"
        else:
            segment_expr = f"substring(line, {segment_start}, {segment_length})"
        return F.expr(f"xxhash64({shorter_length}, {segment_index}, {segment_expr})")

    hashes = F.array(*(hash_segment(*window) for window in windows))
    return F.when(F.expr(length) >= bound.min_length - bound.edits, hashes)


def _find_candidates(
    texts: DataFrame, first_occurrences: DataFrame, bounds: list[_EditBound]
) -> DataFrame:
    """Return the distinct lines that share a segment with another, with text and a unique `number`.

    The `bounds` column lists the indices of the edit bounds under which the line shares a segment.
    """
    segments = (
        first_occurrences.select(
            "place", F.posexplode("segments").alias("bound", "hashes")
        )
        .select("place", "bound", F.posexplode("hashes").alias("window", "segment"))
        .withColumn("edits", F.get(F.lit([bound.edits for bound in bounds]), "bound"))
    )
    shared_segments = segments.groupBy("segment").agg(
        F.expr("count(*) > 1 AND bool_or(window <= edits) AS shared")
    )
    shared_segments = materialize(shared_segments.filter("shared").select("segment"))
    if shared_segments.count() <= BROADCAST_HASHES:
        shared_segments = F.broadcast(shared_segments)
    matches = segments.join(shared_segments, "segment", "left_semi")
    candidate_positions = materialize(
        matches.groupBy("place").agg(F.collect_set("bound").alias("bounds"))
    )

    document_hashes = candidate_positions.select(
        F.xxhash64("place.document").alias("wanted")
    )
    if candidate_positions.count() <= BROADCAST_HASHES:
        texts = texts.join(
            F.broadcast(document_hashes),
            F.expr("xxhash64(document) = wanted"),
            "left_semi",
        )
    # Duplicate input rows produce the same lines, so deduplicate before the join.
    candidates = (
        _explode_lines(texts)
        .dropDuplicates(["place"])
        .join(candidate_positions, "place")
    )
    return materialize(candidates.withColumn("number", F.monotonically_increasing_id()))


def _find_near_duplicates(candidates: DataFrame, bounds: list[_EditBound]) -> DataFrame:
    """Return the `place` of each candidate that is within any edit bound of an earlier one."""

    @F.arrow_udf("boolean")
    def is_near_duplicate_udf(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        pairs = zip(each_value(lines), each_value(earlier_lines))
        return pa.array(
            (any(bound.holds(*pair) for bound in bounds) for pair in pairs), pa.bool_()
        )

    scratch = ScratchSpace(candidates.sparkSession)
    variants = scratch.store(
        candidates.select("number", "line", "bounds").mapInArrow(
            partial(_emit_variants, bounds=bounds),
            "number long, variant long, gaps long",
        )
    )
    # Any number of lines can differ in the same word, so never collect a variant's group in one task.
    shared_variants = scratch.store(
        variants.groupBy("variant").count().filter("count > 1").drop("count")
    )
    matches = variants.join(shared_variants, "variant", "left_semi")
    matches = materialize(
        matches.join(candidates, "number").select("variant", "gaps", "place")
    )
    scratch.clear()
    # Lines that produce a variant through the same deletions are equidistant from any third line,
    # so the earliest represents the group, which avoids a quadratic self-join.
    representatives = matches.groupBy("variant", "gaps").agg(
        F.min("place").alias("earlier")
    )
    pairs = (
        matches.join(representatives, "variant")
        .filter("earlier < place")
        .select("place", "earlier")
    )
    return (
        pairs.distinct()
        .join(
            candidates.selectExpr("place AS earlier", "line AS earlier_line"), "earlier"
        )
        .join(candidates, "place")
        .filter(is_near_duplicate_udf("line", "earlier_line"))
        .select("place")
        .distinct()
    )


def _emit_variants(
    batches: Iterator[pa.RecordBatch], bounds: list[_EditBound]
) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(np.concatenate, zip(*buffer))), ["number", "variant", "gaps"]
        )

    buffer, n_buffered = [], 0
    for row in chain.from_iterable(map(each_value, batches)):
        for bound_index in row["bounds"]:
            bound = bounds[bound_index]
            variants, deletion_hashes = deletion_variants(
                bound.units(row["line"]), bound.edits
            )
            # XOR with the bound index so that empty character and word variants do not collide.
            buffer.append(
                (
                    np.full(len(variants), row["number"]),
                    variants ^ bound_index,
                    deletion_hashes,
                )
            )
            n_buffered += len(variants)
        if n_buffered >= _VARIANTS_PER_BATCH:
            yield build_batch(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield build_batch(buffer)
