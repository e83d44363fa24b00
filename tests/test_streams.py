"""Tests for streaming jobs across multiple micro-batches, including recovery from failures."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from gaugeflow.plans import streams
from gaugeflow.plans.catalogue import JOBS, sql_for
from gaugeflow.sources.stored import StoredTable, Versioned
from gaugeflow.sources.tables import stream_table
from gaugeflow.streaming import observations
from tests.builders import (
    append_table_file,
    collection,
    create_data_folder,
    day,
    observation,
    response,
    make_series,
    read_table_rows,
)
from tests.compare import assert_matches_sql, assert_rows, collect_rows

STREAMING_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == streams.__name__
]
LOOKUP_TABLES = ("monitoring_locations", "parameter_codes", "statistic_codes")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source = "daily_responses" if name == "stream_ingest_responses" else "daily_values"
    rows = read_table_rows(awkward_dir, source)
    random.Random(name).shuffle(rows)
    data_dir = create_data_folder(
        tmp_path,
        **{table: read_table_rows(awkward_dir, table) for table in LOOKUP_TABLES},
    )
    job = JOBS[name]
    output_dir = str(tmp_path / "out")
    original_commit = Versioned._commit

    def commit_then_fail(table, **changes):
        original_commit(table, **changes)
        raise RuntimeError("stopped after a commit")

    append_table_file(data_dir, source, rows[0::3])
    job(spark, data_dir, output_dir)

    append_table_file(data_dir, source, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Versioned, "_commit", commit_then_fail)
        job(spark, data_dir, output_dir)

    append_table_file(data_dir, source, rows[2::3])
    assert_matches_sql(job(spark, data_dir, output_dir), sql_for(job), awkward_dir)


def test_late_and_revised_readings_update_dry_spell_status(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path, daily_values=make_series([3, 0, None, 0, 0])
    )

    def ingest_and_get_status(*rows: dict) -> list[tuple]:
        append_table_file(data_dir, "daily_values", rows)
        status_df = streams.stream_dry_spell_status(
            spark, data_dir, str(tmp_path / "out")
        )
        return collect_rows(status_df.select("last_day", "dry_days", "dry_since"))

    assert ingest_and_get_status() == [(day(4), 2, day(3))]
    assert ingest_and_get_status(observation(time=day(2), value=0)) == [
        (day(4), 4, day(1))
    ]
    stale_row = observation(time=day(3), value=8, last_modified="2020-01-01")
    assert ingest_and_get_status(stale_row, observation(time=day(4), value=None)) == [
        (day(3), 3, day(1))
    ]
    recoded_rows = make_series([1] * 5, code="00010", time_series_id="L1-00060")
    assert ingest_and_get_status(*recoded_rows) == []


def corrupt_other_months(table_dir, month: str) -> None:
    """Deliberately corrupt the stored files of all other months, so that reading one would fail."""
    other_files = [
        file
        for file in table_dir.glob("*/part=*/*.parquet")
        if month not in file.parent.name
    ]
    assert len(other_files) >= 11
    for file in other_files:
        file.write_bytes(b"not parquet")


def test_late_reading_fills_gap_in_year_long_dry_spell_without_scanning_other_months(
    spark, tmp_path
):
    data_dir = create_data_folder(
        tmp_path, daily_values=make_series([1, *[0] * 99, None, *[0] * 265])
    )
    streams.stream_dry_spell_status(spark, data_dir, str(tmp_path))
    corrupt_other_months(tmp_path / "live_dry_status/readings", "2024-04")
    append_table_file(data_dir, "daily_values", [observation(time=day(100), value=0)])
    status_df = streams.stream_dry_spell_status(spark, data_dir, str(tmp_path))
    assert_rows(
        status_df.select("last_day", "dry_days", "dry_since"), [(day(365), 365, day(1))]
    )


def test_late_response_is_ingested_without_scanning_other_months(spark, tmp_path):
    monthly_rows = [
        observation(time=date(2024, month, 5), id=f"{month}") for month in range(1, 13)
    ]
    data_dir = create_data_folder(
        tmp_path, daily_responses=[response(collection(monthly_rows))]
    )
    streams.stream_ingest_responses(spark, data_dir, str(tmp_path))
    corrupt_other_months(tmp_path / "live_records/records", "2024-04")
    late_rows = [monthly_rows[3], observation(time="2024-04-06", id="new")]
    append_table_file(data_dir, "daily_responses", [response(collection(late_rows))])
    streams.stream_ingest_responses(spark, data_dir, str(tmp_path))
    april_df = StoredTable(spark, str(tmp_path / "live_records/records")).read(
        ["2024-04"]
    )
    assert_rows(april_df.select("id", "deliveries"), [("4", 2), ("new", 1)])


def test_invalid_responses_and_features_without_id_are_quarantined(spark, tmp_path):
    body = collection([observation(id="a"), observation(id=None)])
    responses = [response(body), response(body[:-3]), response(body, http_status=500)]
    data_dir = create_data_folder(tmp_path, daily_responses=responses)
    for _ in range(2):
        records_df = streams.stream_ingest_responses(spark, data_dir, str(tmp_path))
    assert_rows(records_df.select("id", "deliveries"), [("a", 1)])

    unusable_df = StoredTable(
        spark, str(tmp_path / "live_records/unusable_responses")
    ).read()
    assert_rows(
        unusable_df.select("http_status", "body"), [(200, body[:-3]), (500, body)]
    )
    missing_id_df = StoredTable(
        spark, str(tmp_path / "live_records/features_without_id")
    ).read()
    assert missing_id_df.count() == 1


def test_running_stream_ingests_new_files(spark, tmp_path):
    data_dir = create_data_folder(tmp_path, daily_values=make_series([1, 2]))
    source_df = stream_table(spark, data_dir, "daily_values", max_batch_bytes=1)
    stream = observations.build_readings_stream(source_df, str(tmp_path / "out"))
    query = stream.start()
    try:
        query.processAllAvailable()
        january_files = stream.table.read(["2024-01"]).inputFiles()
        append_table_file(
            data_dir, "daily_values", make_series([3], start=date(2024, 2, 1))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(stream.table.read().select("value"), [(1.0,), (2.0,), (3.0,)])
    assert stream.table.read(["2024-01"]).inputFiles() == january_files


def test_mismatched_table_and_checkpoint_are_rejected(spark, tmp_path):
    source_df = stream_table(
        spark,
        create_data_folder(tmp_path, daily_values=make_series([1])),
        "daily_values",
    )
    existing_stream = observations.build_readings_stream(
        source_df, str(tmp_path / "used")
    )
    new_stream = observations.build_readings_stream(source_df, str(tmp_path / "fresh"))
    existing_stream.catch_up()
    for mismatched in (
        replace(existing_stream, table=new_stream.table),
        replace(existing_stream, checkpoint=new_stream.checkpoint),
    ):
        with pytest.raises(ValueError, match="don't belong together"):
            mismatched.catch_up()
