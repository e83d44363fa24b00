"""Versioned outputs with atomic commits.

Spark's overwrite mode empties a folder before writing, so a failure mid-write loses data.
Instead, each change is written to a new subfolder, followed by a small numbered commit file
that lists the active subfolders. Readers use the latest commit file.

A single writer is assumed. Subfolders from earlier runs are never deleted; `superseded`
lists those that can be cleaned up.
"""

import json
import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeflow.sources.folders import Folder

_VERSION_LOG_DIR = "_versions"
_VERSION_DIR_PATTERN = re.compile(r"v\d+-[0-9a-f]{32}")
_DEFAULT_PARTITION = "all"


class Versioned:
    """A folder whose latest commit file maps each partition to the subfolders holding its data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        commits = [
            name
            for name in self._folder.names(_VERSION_LOG_DIR)
            if name.endswith(".json")
        ]
        self._note = {"version": 0, "parts": {}}
        if commits:
            self._note = json.loads(
                self._folder.read_text(f"{_VERSION_LOG_DIR}/{commits[-1]}")
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._note["version"]

    def exists(self) -> bool:
        return self.version > 0

    def superseded(self) -> list[str]:
        """Return the paths of subfolders that were replaced or never committed."""
        version_dirs = {
            name
            for name in self._folder.names()
            if _VERSION_DIR_PATTERN.fullmatch(name)
        }
        return [self._folder / name for name in sorted(version_dirs - self._in_force())]

    def _in_force(self) -> set[str]:
        return {
            path.split("/")[0]
            for paths in self._note["parts"].values()
            for path in paths
        }

    def _begin(self) -> str:
        return self._folder.new_subfolder(f"v{self.version + 1}")

    def _commit(self, **changes) -> None:
        commit = {**self._note, **changes, "version": self.version + 1}
        self._folder.create_text(
            f"{_VERSION_LOG_DIR}/{commit['version']:012d}.json", json.dumps(commit)
        )
        dirs_in_use = self._in_force()
        self._note = commit
        self._folder.remove_own_subfolders(keep=dirs_in_use | self._in_force())


class Snapshot(Versioned):
    """A set of files in any format that is replaced atomically."""

    @property
    def path(self) -> str:
        """The path of the current snapshot."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing is stored at {self._folder.path}")
        return self._folder / self._note["parts"][_DEFAULT_PARTITION][0]

    def draft(self) -> str:
        """Create a staging folder that is invisible to readers until `publish` is called."""
        return self._folder / self._begin()

    def publish(self, staging_path: str) -> None:
        self._commit(parts={_DEFAULT_PARTITION: [staging_path.rpartition("/")[2]]})


class StoredTable(Versioned):
    """A Parquet table, optionally partitioned so that a commit rewrites only some partitions.

    `partition_expr` must yield a simple partition name and have low cardinality, such as the month.
    `progress` is an offset stored with each commit, which tells a restarted job what it has
    already applied.

    Use `sorted_by` for large partitioned tables whose input comes directly from a balanced shuffle.
    This avoids another shuffle: each task sorts its own rows and writes them with zstd compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column | None = None,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self._part = partition_expr
        self._sorted_by = sorted_by

    @property
    def progress(self) -> int:
        return self._note.get("progress", -1)

    def has_reached(self, progress: int) -> bool:
        return self.exists() and self.progress >= progress

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`."""
        if self._part is None:
            return [_DEFAULT_PARTITION]
        return [row[0] for row in df.select(self._part).distinct().collect()]

    def parts_changed_since(self, version: int) -> list[str]:
        return [
            part
            for part, last_version in self._note.get("changed", {}).items()
            if last_version > version
        ]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given partitions."""
        if not self.exists():
            raise FileNotFoundError(f"No table is stored at {self._folder.path}")
        current_parts = self._note["parts"]
        selected_parts = current_parts if parts is None else set(parts)
        paths = [
            self._folder / path
            for part in sorted(selected_parts)
            for path in current_parts.get(part, [])
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._note["schema"])
        ).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        progress: int | None = None,
    ) -> None:
        """Atomically drop the given partitions (all by default) and add the rows in `df`."""
        current_parts = self._note["parts"]
        dropped_parts = set(current_parts if parts is None else parts)
        written_parts = self._write(df)
        new_parts = {
            part: paths
            for part, paths in current_parts.items()
            if part not in dropped_parts
        }
        for part, path in written_parts.items():
            new_parts[part] = [*new_parts.get(part, []), path]
        changed_versions = dict.fromkeys(
            [*dropped_parts, *written_parts], self.version + 1
        )
        self._commit(
            parts=new_parts,
            changed=self._note.get("changed", {}) | changed_versions,
            schema=df.schema.jsonValue(),
            progress=self.progress if progress is None else progress,
        )

    def append(self, df: DataFrame, progress: int | None = None) -> None:
        self.replace(df, parts=(), progress=progress)

    def create_if_absent(self, df: DataFrame, progress: int | None = None) -> None:
        if not self.exists():
            self.replace(df, progress=progress)

    def _write(self, df: DataFrame) -> dict[str, str]:
        version_dir = self._begin()
        if self._part is None:
            df.write.mode("append").parquet(self._folder / version_dir)
            return {_DEFAULT_PARTITION: version_dir}
        output_df = df.withColumn("part", self._part)
        if self._sorted_by:
            sorted_df = output_df.sortWithinPartitions("part", *self._sorted_by)
            writer = sorted_df.write.option("compression", "zstd")
        else:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            writer = output_df.hint("rebalance", "part").write
        writer.mode("append").partitionBy("part").parquet(self._folder / version_dir)
        part_dirs = [
            entry
            for entry in self._folder.names(version_dir)
            if entry.startswith("part=")
        ]
        return {
            entry.removeprefix("part="): f"{version_dir}/{entry}" for entry in part_dirs
        }
