"""Folder utilities for any Spark-supported file system, and shared cluster scratch space."""

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """Hadoop FileSystem wrapper for metadata operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str = ""):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file, subfolder or glob, or 0 if nothing matches."""
        matches = self._files.globStatus(self._at(name)) or []
        return sum(
            self._files.getContentSummary(entry.getPath()).getLength()
            for entry in matches
        )

    def files_over(self, max_bytes: int) -> list[str]:
        """Return the paths of files directly in this folder that are larger than `max_bytes`."""
        entries = self._files.listStatus(self._at())
        return [
            self / entry.getPath().getName()
            for entry in entries
            if entry.getLen() > max_bytes
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self / name} was written by someone else")

    def new_subfolder(self, prefix: str) -> str:
        """Create an empty, uniquely named subfolder and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._made.add(name)
        return name

    def remove_own_subfolders(self, keep: set[str]) -> None:
        """Delete the subfolders created by this instance, except those in `keep`."""
        for name in self._made - keep:
            self._files.delete(self._at(name), True)
        self._made &= keep

    def new_temporary_subfolder(self, prefix: str) -> str:
        """Like `new_subfolder`, but the subfolder is deleted when the application exits."""
        name = self.new_subfolder(prefix)
        self._files.deleteOnExit(self._at(name))
        return name


def has_input_file_larger_than(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether any of the DataFrame's input files is larger than `max_bytes`."""
    files = {unquote(uri) for uri in rows.inputFiles()}
    parents = {file.rpartition("/")[0] for file in files}
    folders = (Folder(rows.sparkSession, parent) for parent in parents)
    return any(files.intersection(folder.files_over(max_bytes)) for folder in folders)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="gaugeflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    return shared_folder / shared_folder.new_temporary_subfolder("gaugeflow")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the job's output folder: `output_dir` if set, otherwise a new scratch folder."""
    return Folder(spark, output_dir or create_scratch_folder(spark))


def write_table(
    rows: DataFrame, path: str, *partition_by: str, codec: str | None = None
) -> DataFrame:
    """Overwrite the entire Parquet table at `path` and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, so it is computed only once.

    This truncates its lineage, survives executor loss and gives the planner accurate size
    statistics, so the result is broadcast only if it is small.
    """
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", codec=codec
    )


class ScratchSpace:
    """Scratch space that iterative and streaming jobs can free before the application exits."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, create_scratch_folder(spark))

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame. The result is valid until the next `replace` or `clear`."""
        return write_table(rows, self._folder / self._folder.new_subfolder("rows"))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame, then delete all earlier results, which it may derive from."""
        name = self._folder.new_subfolder("rows")
        materialized_df = write_table(rows, self._folder / name)
        self._folder.remove_own_subfolders(keep={name})
        return materialized_df

    def clear(self) -> None:
        self._folder.remove_own_subfolders(keep=set())
