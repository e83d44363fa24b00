"""Readers for input tables, each a `<table>.parquet` file or folder in the data folder."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import codes
from gaugeflow.operators.cleaning import Lookups
from gaugeflow.schemas import TABLE_SCHEMAS
from gaugeflow.session import get_shuffle_partitions, with_settings
from gaugeflow.sources.folders import Folder

# Maps each lookup collection to the table that stores it.
LOOKUP_TABLES = {
    codes.SITES: "monitoring_locations",
    codes.PARAMETER_CODES: "parameter_codes",
    codes.STATISTIC_CODES: "statistic_codes",
}

# 8 MiB of Parquet holds about 500,000 observations, which take roughly 150 MB to sort.
BYTES_PER_TASK = 8 << 20

_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def size_session_for_input(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return a session that scales task count, rather than task size, with observation volume.

    Spark sizes tasks by compressed bytes, which gives each task millions of observations: too
    many for a job that sorts them. Existing settings that produce smaller tasks are preserved.
    """
    num_tasks = math.ceil(
        Folder(spark, data_dir).size("daily_values.parquet") / BYTES_PER_TASK
    )
    if num_tasks <= 1:
        return spark
    scan_tasks = int(
        spark.conf.get(_SCAN_TASKS, None) or spark.sparkContext.defaultParallelism
    )
    settings = {
        _SCAN_TASKS: str(max(num_tasks, scan_tasks)),
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        _SHUFFLE_BYTES: spark.conf.get(_SHUFFLE_BYTES, None) or str(2 * BYTES_PER_TASK),
    }
    return with_settings(spark, settings)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the stored site list and code tables."""
    return Lookups(
        sites=read_table(spark, data_dir, "monitoring_locations"),
        parameters=read_table(spark, data_dir, "parameter_codes"),
        statistics=read_table(spark, data_dir, "statistic_codes"),
    )


def read_available_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the lookup tables that exist in `data_dir`, keyed by collection name."""
    return {
        name: read_table(spark, data_dir, table)
        for name, table in LOOKUP_TABLES.items()
        if Folder(spark, data_dir).exists(f"{table}.parquet")
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 1 << 40
) -> DataFrame:
    """Read a table as a file stream, splitting any backlog into micro-batches."""
    # A glob, unlike a plain path, lets the stream read a single file as well as a folder.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        # A file that is copied in with an old modification time is still new data.
        .option("maxFileAge", "36500d")
        .parquet(f"{escaped_dir}/{{{name}.parquet}}")
    )
