"""Test job broadcasts, shuffles, writes and task sizes. All test data is synthetic."""

import gzip
import random
import re

import pyarrow.parquet as pq
import pytest

from gaugeflow.models import suspicion
from gaugeflow.operators import ordering, revisions
from gaugeflow.plans.catalogue import JOBS, sql_for
from gaugeflow.session import session_settings, get_shuffle_partitions
from gaugeflow.sources import tables
from gaugeflow.sources.folders import has_input_file_larger_than
from tests.builders import (
    append_table_file,
    collection,
    create_data_folder,
    day,
    listing,
    response,
    make_series,
)
from tests.compare import assert_matches_sql, assert_rows

NUM_FILES = 12


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    sites = [listing(f"L{n}", f"CREEK {n}") for n in range(NUM_FILES)]
    data_dir = create_data_folder(
        tmp_path_factory.mktemp("footprint"), monitoring_locations=sites
    )
    for n in range(NUM_FILES):
        values = [*[n + 1] * 8, None, 3, 5, 4, 6, 2, 900, 3, 5, 4, 7, 0, 0]
        series = [
            make_series(values, f"L{n}", code, day(-100)) for code in ("00060", "00010")
        ]
        append_table_file(
            data_dir, "daily_values", series[0] + series[1] + series[0][:3]
        )
    revised_rows = make_series(range(30), "L1", start=day(-95))
    append_table_file(data_dir, "daily_responses", [response(collection(revised_rows))])
    return data_dir


def test_sampling_does_not_broadcast(spark, folder):
    sample_df = JOBS["sample_scatter_points"](spark, folder, count=5)
    assert len(sample_df.collect()) == 5 * NUM_FILES
    assert "Broadcast" not in sample_df._jdf.queryExecution().executedPlan().toString()


def test_sized_session_inherits_config_without_mutating_caller_session(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 2_000)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        original_conf = spark.conf.getAll
        sized_session = tables.size_session_for_input(spark, folder)
        assert spark.conf.getAll == original_conf
    assert sized_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert get_shuffle_partitions(sized_session) > NUM_FILES


@pytest.fixture
def writes(spark, monkeypatch) -> list[tuple[set[str], list[str]]]:
    """Record the columns and upstream shuffles of each DataFrame that is written."""
    recorded_writes = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def record_write(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        recorded_writes.append((set(df.columns), re.findall(r"\bExchange (.*)", plan)))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_write))
    return recorded_writes


def test_scoring_writes_readings_once_with_at_most_four_shuffles(spark, folder, writes):
    JOBS["learned_suspicious_readings"](spark, folder)
    (shuffles,) = [shuffles for columns, shuffles in writes if "day" in columns]
    assert len(shuffles) <= 4


def test_ranks_are_consecutive_across_slices_and_ties(spark, monkeypatch):
    monkeypatch.setattr(suspicion, "READINGS_PER_SLICE", 25)
    rng = random.Random(4)
    rows = [
        (f"s{n}", day(d), rng.randint(0, 9) / 4)
        for n in range(30)
        for d in range(n % 17 + 1)
    ]
    scored_df = spark.createDataFrame(
        rows, "time_series_id string, day date, score double"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0], row[1]))
    expected = [(rank, *row) for rank, row in enumerate(sorted_rows, 1)]
    assert_rows(suspicion.rank_by_anomaly_score(scored_df), expected)


@pytest.mark.parametrize(
    "name",
    [
        "upsert_downloaded_readings",
        "refresh_changed_summaries",
        "stream_current_readings",
        "stream_dry_spell_status",
        "stream_clean_observations",
    ],
)
def test_rows_are_shuffled_once_per_table_write(spark, folder, writes, name):
    assert_matches_sql(JOBS[name](spark, folder), sql_for(JOBS[name]), folder)
    write_shuffles = [
        shuffles
        for columns, shuffles in writes
        if "last_modified" in columns and shuffles
    ]
    lookup_pattern = re.compile("parameter_name|statistic_description")
    assert {
        sum(not lookup_pattern.search(shuffle) for shuffle in shuffles)
        for shuffles in write_shuffles
    } == {1}


def test_hot_key_revisions_are_pruned_before_merge(
    spark, tmp_path, writes, monkeypatch
):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 20)
    versions = [row for value in range(120) for row in make_series([value])]
    data_dir = create_data_folder(
        tmp_path,
        daily_values=versions[:60] + make_series([1, 2], "L2"),
        daily_responses=[response(collection(versions[60:] + make_series([3], "L2")))],
    )
    job = JOBS["upsert_downloaded_readings"]
    assert_matches_sql(job(spark, data_dir), sql_for(job), data_dir)
    merge_shuffles = [
        shuffles for columns, shuffles in writes if "changed_in" in columns
    ]
    assert [
        sorted("day#" in shuffle for shuffle in shuffles) for shuffles in merge_shuffles
    ] == [[False, True]] * 2


def read_gzip_lines(path, pattern: str = "part-*") -> list[bytes]:
    """Return the lines of all matching files, raising an error if any file is not gzipped."""
    contents = [gzip.decompress(file.read_bytes()) for file in path.glob(pattern)]
    return [line for content in contents for line in content.splitlines()]


@pytest.mark.parametrize(
    "name, saved",
    [
        ("join_observations_sites", "joined"),
        ("clean_observations", "cleaned"),
        ("validate_cleaned_dataset", "cleaned"),
    ],
)
def test_full_observations_csv_is_compressed(spark, folder, tmp_path, name, saved):
    assert_matches_sql(
        JOBS[name](spark, folder, str(tmp_path)), sql_for(JOBS[name]), folder
    )
    assert (
        sum(line[:3] != b"id," for line in read_gzip_lines(tmp_path / saved))
        == 43 * NUM_FILES
    )


def test_result_does_not_recompute_site_join(spark, folder, tmp_path):
    joined_df = JOBS["join_observations_sites"](
        spark, folder, str(tmp_path), compress=False
    )
    assert "Join" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert {file.suffix for file in (tmp_path / "joined").glob("part-*")} == {".csv"}


@pytest.mark.parametrize("name", ["join_observations_sites", "clean_observations"])
def test_large_site_join_scales_partitions_and_writes_zstd(
    spark, folder, writes, monkeypatch, name
):
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 2_000)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        result = JOBS[name](spark, folder)
    assert_matches_sql(result, sql_for(JOBS[name]), folder)
    (site_shuffle,) = [
        shuffle
        for _, shuffles in writes
        for shuffle in shuffles
        if "monitoring_location_id" in shuffle
    ]
    assert int(re.search(r", (\d+)\), ", site_shuffle)[1]) >= NUM_FILES
    row_groups = [pq.read_metadata(file).row_group(0) for file in result.inputFiles()]
    assert {group.column(0).compression for group in row_groups} == {"ZSTD"}


@pytest.mark.parametrize(
    "name",
    [
        "site_value_percentiles",
        "readings_as_of",
        "current_readings",
        "chartable_parameter_pairs",
    ],
)
def test_large_table_sort_uses_more_partitions(spark, folder, monkeypatch, name):
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 2_000)
    settings = {
        "spark.sql.files.minPartitionNum": "2",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        result = JOBS[name](spark, folder)
        scan_df = tables.read_table(result.sparkSession, folder, "daily_values")
        assert scan_df.rdd.getNumPartitions() >= NUM_FILES
        assert get_shuffle_partitions(result.sparkSession) >= NUM_FILES
        assert_matches_sql(result, sql_for(JOBS[name]), folder)


def get_shuffle_row_counts(df) -> list[int]:
    """Execute the query and return each shuffle's row count, from the result back to the scan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    counts = []
    while (stage := plan.collectLeaves().head()).nodeName() == "ShuffleQueryStage":
        plan = stage.plan()
        counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
    return counts


@pytest.mark.parametrize("copies", [0, 500])
def test_parameter_pairing_preaggregates_counts_by_date(spark, tmp_path, copies):
    rows = make_series(range(50)) + make_series(range(50), code="00010")
    data_dir = create_data_folder(
        tmp_path,
        daily_values=rows + rows[:1] * copies,
        monitoring_locations=[listing("L1")],
    )
    num_totals = 2
    assert (
        max(get_shuffle_row_counts(JOBS["chartable_parameter_pairs"](spark, data_dir)))
        == len(rows) + num_totals
    )


def get_sorts_and_shuffles(df) -> list[str]:
    """Return the physical plan's Sort and Exchange node names, starting from the scan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"- (Sort|Exchange) ", plan)[::-1]


@pytest.mark.parametrize("name", ["readings_as_of"])
def test_large_files_are_sorted_once_after_shuffle(spark, folder, monkeypatch, name):
    monkeypatch.setattr(revisions, "LARGE_FILE_BYTES", 2_000)
    result = JOBS[name](spark, folder)
    assert get_sorts_and_shuffles(result) == ["Exchange", "Sort"]
    assert_matches_sql(result, sql_for(JOBS[name]), folder)


def test_file_size_check_only_considers_input_files(spark, tmp_path):
    path = tmp_path / "100% of a+b"
    spark.range(9).coalesce(1).write.parquet(str(path))
    (file,) = path.glob("part-*")
    size = file.stat().st_size
    (path / "neighbour").write_bytes(bytes(2 * size))
    df = spark.read.parquet(str(file))
    assert has_input_file_larger_than(df, size - 1)
    assert not has_input_file_larger_than(df, size)
    assert not has_input_file_larger_than(spark.range(9), 0)
