import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugeflow.sources import folders
from gaugeflow.sources.stored import Snapshot, StoredTable

EDGE_CASE_TEXT = st.none() | st.text(
    " \x00\ufeff\t\r\n,;\"'\\#0é\u2028\U0001f30a", max_size=6
)


def make_partitioned_table(spark, path) -> StoredTable:
    return StoredTable(spark, str(path), F.expr("string(id div 10)"))


def ids(table: StoredTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_replace_overwrites_only_given_partitions_and_can_empty_one(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    table.replace(spark.range(30))
    unchanged_files = table.read(["0"]).inputFiles()
    table.replace(spark.range(15, 17), parts=["1", "2"], progress=4)

    reopened = make_partitioned_table(spark, tmp_path)
    assert ids(reopened) == [*range(10), 15, 16]
    assert reopened.read(["0"]).inputFiles() == unchanged_files
    assert sorted(reopened.parts_changed_since(1)) == ["1", "2"]
    assert reopened.has_reached(4) and not reopened.has_reached(5)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    make_partitioned_table(spark, tmp_path).replace(spark.range(3))
    failing_df = spark.range(50).selectExpr(
        "if(id < 45, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        make_partitioned_table(spark, tmp_path).replace(failing_df)
    assert ids(make_partitioned_table(spark, tmp_path)) == [0, 1, 2]
    assert len(make_partitioned_table(spark, tmp_path).superseded()) == 1


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = make_partitioned_table(spark, tmp_path)
    second_writer = make_partitioned_table(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert ids(make_partitioned_table(spark, tmp_path)) == [0]


def test_cleanup_deletes_only_versions_from_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    make_partitioned_table(spark, tmp_path).replace(spark.range(1))
    table = make_partitioned_table(spark, tmp_path)
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
    assert sorted(path.name[:2] for path in tmp_path.glob("v*")) == ["v1", "v3", "v4"]
    assert (tmp_path / "notes.txt").exists()
    assert [Path(path).name[:2] for path in table.superseded()] == ["v1", "v3"]


def test_draft_snapshot_is_not_visible_until_published(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    draft_path = snapshot.draft()
    assert not Snapshot(spark, str(tmp_path)).exists()
    snapshot.publish(draft_path)
    assert Snapshot(spark, str(tmp_path)).path == draft_path


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = folders.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file for file in folders.materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert folders.get_shared_folder(configured_session) == "hdfs:///shared"
