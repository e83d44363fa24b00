"""Test merges into stored tables for idempotency, order independence and failure recovery."""

import pytest

from gaugeflow.operators.revisions import monthly_summaries
from gaugeflow.plans import cleaning, ingest, revisions
from gaugeflow.plans.catalogue import sql_for
from gaugeflow.sources.readings_table import ReadingsTable
from gaugeflow.sources.stored import StoredTable, Versioned
from tests.awkward import RUN_TIMESTAMPS
from tests.builders import (
    collection,
    create_data_folder,
    listing,
    observation,
    response,
    read_table_rows,
)
from tests.compare import assert_matches_sql, assert_rows, collect_rows


def fail_before_update_commit(patch, table_name: str) -> None:
    """Allow table creation, but raise an error just before any update to it is committed."""
    original_commit = Versioned._commit

    def commit_or_fail(table, **changes):
        if table.exists() and table._folder.path.endswith(table_name):
            raise RuntimeError("stopped")
        original_commit(table, **changes)

    patch.setattr(Versioned, "_commit", commit_or_fail)


@pytest.mark.parametrize(
    "job, table_name",
    [
        (revisions.upsert_downloaded_readings, "readings"),
        (revisions.overwrite_trailing_window, "observation_archive"),
        (revisions.refresh_changed_summaries, "monthly_summaries"),
        (ingest.merge_site_list, "site_list"),
    ],
)
def test_interrupted_merge_recovers_on_retry(
    spark, awkward_dir, tmp_path, monkeypatch, job, table_name
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        fail_before_update_commit(patch, table_name)
        job(spark, awkward_dir, str(tmp_path))
    assert StoredTable(spark, str(tmp_path / table_name)).version == 1
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), sql_for(job), awkward_dir
    )


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    initial_rows = collect_rows(
        revisions.upsert_downloaded_readings(spark, awkward_dir, str(tmp_path))
    )
    assert {row[-1] for row in initial_rows} == {"inserted", "updated", "kept"}
    rerun_df = revisions.upsert_downloaded_readings(spark, awkward_dir, str(tmp_path))
    assert_rows(rerun_df, [(*row[:-1], "kept") for row in initial_rows])


def test_upsert_applies_newer_records_and_quarantines_invalid_keys(spark, tmp_path):
    stored = [observation(time=f"2024-01-0{day}") for day in (1, 2, 3)]
    downloaded = [
        stored[0] | {"value": "7"},
        observation(time="2024-01-02", value="8", last_modified="2020-01-01"),
        observation(time="2024-01-03", value=None, last_modified="2024-06-01"),
        observation(time="2024-02-04", value="9"),
        observation(time="soon"),
        observation(time="2024-01-05", time_series_id=None),
    ]
    responses = [response(collection(downloaded))]
    folder = create_data_folder(
        tmp_path, daily_values=stored, daily_responses=responses
    )
    merged_df = revisions.upsert_downloaded_readings(spark, folder, str(tmp_path))
    assert_rows(
        merged_df.selectExpr("day(day)", "value", "action"),
        [
            (1, 1.0, "kept"),
            (2, 1.0, "kept"),
            (3, None, "updated"),
            (4, 9.0, "inserted"),
        ],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "unplaceable_observations"))
    assert_rows(quarantined_df.select("time"), [("soon",), ("2024-01-05",)])


def test_upsert_is_independent_of_run_order(spark, small_dir, tmp_path):
    responses = read_table_rows(small_dir, "daily_responses")
    stored = read_table_rows(small_dir, "daily_values")
    for run_at in sorted({row["run_at"] for row in responses}, reverse=True):
        run_responses = [row for row in responses if row["run_at"] == run_at]
        folder = create_data_folder(
            tmp_path, daily_values=stored, daily_responses=run_responses
        )
        merged_df = revisions.upsert_downloaded_readings(
            spark, folder, str(tmp_path / "out")
        )
    single_batch_df = revisions.upsert_downloaded_readings(spark, small_dir)
    assert_rows(merged_df.drop("action"), collect_rows(single_batch_df.drop("action")))


def test_overwrite_trailing_window_is_idempotent(spark, awkward_dir, tmp_path):
    job = revisions.overwrite_trailing_window
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), sql_for(job), awkward_dir
    )
    changed_partitions = StoredTable(
        spark, str(tmp_path / "observation_archive")
    ).parts_changed_since(1)
    assert sorted(changed_partitions) == [
        "2024-07",
        "2024-08",
        "2024-09",
        f"{RUN_TIMESTAMPS[-1]:%Y-%m}",
    ]


def test_incremental_summary_refresh_matches_full_recomputation(
    spark, awkward_dir, tmp_path
):
    revisions.refresh_changed_summaries(spark, awkward_dir, str(tmp_path))
    readings_df = ReadingsTable(spark, str(tmp_path / "readings")).read()
    recomputed_df = monthly_summaries(readings_df, 0).drop("changed_readings")
    assert_rows(
        StoredTable(spark, str(tmp_path / "monthly_summaries")).read(),
        collect_rows(recomputed_df),
    )
    assert revisions.refresh_changed_summaries(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()


def test_exports_to_same_folder_preserve_stored_tables(spark, small_dir, tmp_path):
    tables = [
        job(spark, small_dir, str(tmp_path))
        for job in (ingest.merge_site_list, revisions.overwrite_trailing_window)
    ]
    row_counts = [table.count() for table in tables]
    cleaning.export_sites_csv(spark, small_dir, str(tmp_path))
    ingest.load_daily_responses(spark, small_dir, str(tmp_path))
    assert [table.count() for table in tables] == row_counts


def test_stored_site_list_is_reused_until_refresh_succeeds(spark, tmp_path):
    def load_site_ids(body: str, refresh: bool) -> list[str]:
        folder = create_data_folder(tmp_path, site_responses=[response(body)])
        sites_df = ingest.load_site_responses(
            spark, folder, str(tmp_path / "out"), refresh
        )
        return [row.id for row in sites_df.collect()]

    updated_body = collection([listing("B")], indent=2)
    assert load_site_ids(updated_body[:-1], refresh=False) == []
    assert load_site_ids(collection([listing("A")]), refresh=False) == ["A"]
    assert load_site_ids(updated_body, refresh=False) == ["A"]
    assert load_site_ids(updated_body[:-1], refresh=True) == ["A"]
    assert load_site_ids(updated_body, refresh=True) == ["B"]


def test_code_lookups_have_independent_refresh_settings(spark, tmp_path):
    def load_statistic_labels(label: str, status: int, refresh: bool) -> set[tuple]:
        body = collection([{"id": "00003", "statistic_description": label}])
        responses = [
            response(body, collection_name="statistic-codes", http_status=status)
        ]
        folder = create_data_folder(
            tmp_path, code_responses=responses, parameter_codes=[]
        )
        lookup_df = ingest.refresh_code_lookups(
            spark, folder, str(tmp_path / "out"), True, refresh
        )
        return set(collect_rows(lookup_df.select("label", "origin")))

    stored = {("Mean", "stored"), ("Maximum", "stored")}
    assert load_statistic_labels("Average", 200, False) == stored
    assert load_statistic_labels("Average", 503, True) == stored
    assert load_statistic_labels("Average", 200, True) == {("Average", "downloaded")}
    assert load_statistic_labels("Other", 503, True) == {("Average", "downloaded")}
