"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# JSON allows duplicate keys. Keep the last value, matching `from_json`.
DUPLICATE_JSON_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Default runtime configuration for the jobs.
TUNING_DEFAULTS = {
    # Gauge data compresses about 20x, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Response log rows can exceed 1 MB, so use smaller read batches.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **DUPLICATE_JSON_KEYS_CONF,
}

# Static configuration that cannot be changed after the session starts.
_STARTUP_CONF = {
    # The full pipeline exceeds Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("gaugeflow").config(
        map=_STARTUP_CONF | dict(settings or {})
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_DEFAULTS` for any keys not already set and return the session.

    In local mode, shuffle partitions also default to one per core instead of 200.
    """
    defaults = dict(TUNING_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of `spark` plus `settings`, leaving `spark` unchanged.

    Unlike `session_settings`, the overrides still apply when a result is lazily evaluated later.
    """
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within a `with` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently so straggler tasks don't leave the cluster idle.

    Return the results in submission order. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
