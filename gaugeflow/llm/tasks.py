"""Helpers for Python code that runs inside Spark tasks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_ROWS_PER_BATCH = 128


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. `directory` defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


def load_per_worker[T](
    spark: SparkSession, path: str, factory: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file so that executors do not need a local copy.

    Return a loader for `factory(content)`. Each Python worker builds the object once and caches
    it across the tasks of a stage.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def load() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return load


def each_value(values: pa.Array) -> Iterator:
    """Yield the values as Python objects without copying the whole batch at once."""
    for start in range(0, len(values), _ROWS_PER_BATCH):
        yield from values.slice(start, _ROWS_PER_BATCH).to_pylist()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def batch_ranges_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split consecutive items into batches and return their (start, stop) index ranges.

    The total size of each batch, excluding its first item, is less than `limit`.
    """
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return list(zip([0, *boundaries], [*boundaries, len(sizes)]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers to pseudorandom 64-bit values with one SplitMix64 step."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
