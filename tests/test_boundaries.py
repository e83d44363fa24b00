"""Boundary-condition tests for each job, using small inputs and hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from gaugeflow.plans.catalogue import JOBS
from gaugeflow.settings import SettingsError
from tests.builders import (
    PARAMETER_CODES,
    collection,
    create_data_folder,
    day,
    listing,
    observation,
    response,
    make_series,
)
from tests.compare import assert_rows

DISCHARGE_SERIES_ID = "L1-00060"
OLD_RUN = datetime(2024, 4, 1, tzinfo=UTC)
NEW_RUN = datetime(2024, 4, 11, tzinfo=UTC)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on observations and any other tables. Defaults to one site, L1, named 'A'."""

    def run_job(name: str, observations=(), settings: dict | None = None, **tables):
        defaults = {
            "daily_values": observations,
            "monitoring_locations": [listing("L1", "A")],
        }
        return JOBS[name](
            spark, create_data_folder(tmp_path, **defaults | tables), **settings or {}
        )

    return run_job


def version(day_offset: int, value, modified: str | None, **columns) -> dict:
    return observation(
        time=day(day_offset), value=value, last_modified=modified, **columns
    )


def instant(day_offset: int) -> datetime:
    return datetime(2024, 1, 1 + day_offset, tzinfo=UTC)


# Revisions


def test_current_readings_pick_latest_revision_then_highest_id_even_if_value_is_null(
    run,
):
    rows = [
        version(0, 1, "2024-01-02T00:00:00-07:00"),
        version(0, 2, "2024-01-02T06:00:00Z"),
    ]
    rows += [version(1, 3, "2024-01-05", id="b"), version(1, 4, "2024-01-05", id="a")]
    rows += [version(2, None, "2024-01-06"), version(2, 5, "2024-01-05")]
    rows += [version(3, 6, "1970-01-01"), version(3, 7, None)]
    expected = [(day(0), 1.0), (day(1), 3.0), (day(2), None), (day(3), 6.0)]
    assert_rows(run("current_readings", rows).select("day", "value"), expected)


def test_history_deduplicates_and_gives_ties_an_empty_validity_interval(run):
    rows = [
        version(0, 3, "2024-01-05", id="c"),
        version(0, 2, "2024-01-05", id="b"),
    ] * 2
    history = run("reading_history", [*rows, version(0, 1, "soon", id="z")])
    assert_rows(
        history.drop("time_series_id", "day", "value", "approval_status"),
        [
            ("z", 1, None, None, instant(4), False),
            ("b", 2, 1.0, instant(4), instant(4), False),
            ("c", 3, 2.0, instant(4), None, True),
        ],
    )


def test_as_of_snapshot_excludes_later_days_and_revisions(run):
    rows = [version(0, 1, "2024-01-02"), version(0, 2, "2024-01-10T00:00:01Z")]
    rows += [version(1, 3, "2024-01-03"), version(1, 4, "2024-01-10T00:00:00Z")]
    rows += [version(9, 5, None), version(10, 6, None), version(11, 7, "2024-01-02")]
    snapshot = run("readings_as_of", rows, {"as_of": instant(9)})
    assert_rows(
        snapshot.select("day", "value"), [(day(0), 1.0), (day(1), 4.0), (day(9), 5.0)]
    )


def test_approval_is_measured_from_first_provisional_version(run):
    def make_approved(*args) -> dict:
        return version(*args, approval_status=" APPROVED ")

    rows = [
        version(0, 10, "2024-01-02"),
        version(0, 11, "2024-01-03"),
        version(1, "5", None),
    ]
    rows += [
        make_approved(n, value, "2024-01-12") for n, value in enumerate([13, "5.0", 9])
    ]
    rows += [make_approved(3, 1, "2024-01-05"), version(3, 2, "2024-01-06")]
    assert_rows(
        run("approval_revisions", rows), [("L1", "00060", 2, 1, 1.5, 3.0, 10.0)]
    )


# Series


# Discharge and temperature


def test_nearest_temperature_is_within_three_days_and_prefers_earlier_on_tie(run):
    rows = [observation(time=day(n), value=10 + n, code="00010") for n in (0, 6)]
    rows += [observation(time=day(n)) for n in (3, 4, 10)] + [observation("L2")]
    assert_rows(
        run("nearest_day_pairs", rows).select("day", "temperature_c", "offset_days"),
        [(day(3), 10.0, -3), (day(4), 16.0, 2), (day(10), None, None)],
    )


def test_correlation_requires_thirty_pairs_and_nonzero_variance(run):
    rows = make_series(range(31)) + make_series(range(40, 9, -1), code="00010")
    rows += make_series([0] * 30, "DRY") + make_series(range(30), "DRY", "00010")
    assert_rows(
        run("discharge_temperature_correlation", rows),
        [("L1", 0, 31, -1.0), ("L1", 1, 30, -1.0), ("DRY", 0, 30, None)],
    )


def test_slope_is_fitted_only_when_raw_discharge_varies(run):
    rows = []
    for site, step in (("VARIES", 1e-7), ("CONSTANT", 5e-10)):
        rows += make_series([1000, 1000 + step] * 60, site) + make_series(
            [10, 11] * 60, site, "00010"
        )
    slopes = run("temperature_discharge_fit", rows).select(
        "monitoring_location_id", "flow_slope"
    )
    assert_rows(slopes, [("VARIES", 1001 / 1e-7), ("CONSTANT", 0.0)], tolerance=1e-3)


def test_water_year_starts_in_october_and_low_flow_window_can_start_earlier(run):
    start = date(2023, 9, 25)
    years = run("water_year_flows", make_series([9, 9, 1, 1, 1, 0, 7], start=start))
    assert_rows(
        years.select("water_year", "peak_day", "low_flow"),
        [(2023, start, None), (2024, date(2023, 10, 1), 4.0)],
    )


# Reports


def test_trailing_means_end_on_latest_day_and_percentile_rank_excludes_ties(run):
    values = {90: 4, 61: 2, 60: 6, 31: 4, 1: 14, 0: 1}
    latest = run(
        "latest_site_readings", [version(n, v, None) for n, v in values.items()]
    )
    assert_rows(latest, [("L1", "00060", day(90), 4.0, "ft^3/s", 3.0, 4.0, 6.0, 2 / 6)])


def test_monthly_statistics_include_all_sensors_and_compare_year_over_year(run):
    rows = (
        make_series([7, 9], start=date(2023, 1, 31))
        + make_series([1])
        + make_series([3], time_series_id="B")
    )
    rows += make_series([99], time_series_id="MAX", statistic_id="00001")
    assert_rows(
        run("monthly_site_statistics", rows).drop(
            "monitoring_location_id", "parameter_code"
        ),
        [
            (date(2023, 1, 1), 1, 1, 7.0, 7.0, 7.0, None, None),
            (date(2023, 2, 1), 1, 1, 9.0, 9.0, 9.0, None, None),
            (date(2024, 1, 1), 2, 1, 1.0, 3.0, 2.0, 2**0.5, 7.0),
        ],
    )


def test_percentiles_use_linear_interpolation(run):
    assert_rows(
        run(
            "site_value_percentiles", make_series([10, 0, 20]) + make_series([-7], "L2")
        ),
        [
            ("L1", "00060", 3, 1.0, 5.0, 10.0, 15.0, 19.0),
            ("L2", "00060", 1, *[-7.0] * 5),
        ],
    )


def test_rollup_separates_null_regions_from_subtotals_and_groups_counties_by_state(run):
    rows = (
        make_series([0, "inf"]) + make_series([4], "L2") + make_series([8], "UNLISTED")
    )
    sites = [listing("L1"), listing("L2", state_name="South")]
    rollup = run("regional_rollup", rows, monitoring_locations=sites)
    assert_rows(
        rollup.select(
            "level", "state_name", "county_name", "sites", "zero_obs", "mean_value"
        ),
        [
            ("county", "North", "Elm County", 1, 1, 0.0),
            ("county", "South", "Elm County", 1, 0, 4.0),
            ("county", None, None, 1, 0, 8.0),
            ("state", "North", None, 1, 1, 0.0),
            ("state", "South", None, 1, 0, 4.0),
            ("state", None, None, 1, 0, 8.0),
            ("all", None, None, 3, 1, 4.0),
        ],
    )


def test_selection_bounds_are_inclusive_and_empty_selection_returns_a_row(run):
    base_request = {
        "requested_at": instant(7),
        "state_name": "North",
        "county_name": "Elm County",
    }
    requests = [
        base_request
        | {"request_id": request_id, "requested_codes": codes, "window_days": days}
        for request_id, (codes, days) in enumerate(
            [
                (["00060", "00060", None], 6),
                (["00060"], -1),
                (["00060"], None),
                (None, 6),
            ]
        )
    ]
    end = datetime(2024, 1, 8)
    summaries = run(
        "selection_summaries", make_series(range(1, 10)), analysis_requests=requests
    )
    assert_rows(
        summaries.drop("parameter_code"),
        [
            (0, 7, 1, 2.0, 8.0, 5.0, end),
            (1, 0, 0, *[None] * 4),
            (2, 8, 1, 1.0, 8.0, 4.5, end),
        ],
    )


# Charts


def test_downsampling_keeps_weekly_endpoints_and_first_of_tied_extremes(run):
    rows = make_series([5, 9, 1, 9, 1, 4, 6, 7]) + [
        observation(time=None, code="00010")
    ]
    assert_rows(
        run("chart_series_downsample", rows).select(
            "point_no", "week_start", "week_points"
        ),
        [*((point_no, day(0), 7) for point_no in (1, 2, 3, 7)), (8, day(7), 1)],
    )


THREE_PARAMETERS = {
    "observations": [
        *make_series([1, 2]),
        *(
            observation(time=time, code="00010")
            for time in ("2024-01-02T12:00:00", None)
        ),
        *(
            observation("L2", time, code="00065")
            for time in ("2024-01-01", "2024-01-01", None)
        ),
        *make_series([3], "L3"),
        *make_series([4], "L3", "00011"),
    ],
    "monitoring_locations": [
        listing("L1", "B"),
        listing("L2", "B"),
        listing("L3", "A"),
    ],
    "parameter_codes": [*PARAMETER_CODES, {"id": "00065", "parameter_name": "Stage"}],
}


def test_site_search_groups_by_name_for_any_parameter_pair(run):
    default_result = run("sites_with_both_parameters", **THREE_PARAMETERS)
    assert_rows(default_result, [("A", 1, 1, 1), ("B", 2, 2, 1)])
    settings = {"parameters": ("Stage", "Temperature, water")}
    custom_result = run(
        "sites_with_both_parameters", settings=settings, **THREE_PARAMETERS
    )
    assert_rows(
        custom_result.select("primary_rows", "secondary_rows", "shared_days"),
        [(3, 2, 0)],
    )
    assert_rows(run("pick_first_site", settings=settings, **THREE_PARAMETERS), [("B",)])


def test_shared_days_match_on_date_and_scatter_points_on_null_safe_timestamp(run):
    assert_rows(
        run("chartable_parameter_pairs", **THREE_PARAMETERS),
        [
            ("A", "Discharge", "Temperature, water", 1, 1, 1, day(0), day(0), 1),
            ("B", "Discharge", "Stage", 2, 3, 1, day(0), day(0), 2),
            ("B", "Discharge", "Temperature, water", 2, 2, 1, day(1), day(1), 0),
            ("B", "Stage", "Temperature, water", 3, 2, 0, None, None, 1),
        ],
    )


def test_intraday_and_midnight_readings_share_a_day_but_no_scatter_point(run):
    discharge_times = [
        "1969-12-31T23:59:59",
        "2024-01-01",
        "2024-01-01T08:00:00",
        "2024-01-02T08:00:00",
    ]
    temperature_times = [
        "1969-12-31T01:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00.000001",
        discharge_times[3],
    ]
    rows = [observation(time=time) for time in discharge_times]
    rows += [observation(time=time, code="00010") for time in temperature_times]
    expected = (
        "A",
        "Discharge",
        "Temperature, water",
        4,
        4,
        3,
        date(1969, 12, 31),
        day(1),
        2,
    )
    assert_rows(run("chartable_parameter_pairs", rows), [expected])


def test_parameter_pairs_count_duplicates_and_null_keys_but_exclude_null_names(run):
    rows = [observation(None, None), observation(None, "", code=None)] * 2
    rows += [
        observation(None, code="99999"),
        observation(None, value="Ice", code="00010"),
    ]
    rows += [
        observation(site, code=code)
        for site in ("L1", "L2")
        for code in ("00060", "00010")
    ]
    pairs = run(
        "chartable_parameter_pairs",
        rows,
        monitoring_locations=[
            listing(None, ""),
            listing(None, ""),
            listing("L1", None),
        ],
        parameter_codes=[*PARAMETER_CODES, {"id": None, "parameter_name": ""}],
    )
    assert_rows(pairs, [("", "", "Discharge", 4, 4, 0, None, None, 16)])


def test_scatter_dataset_includes_all_ids_for_site_name(run):
    settings = {"site": "B", "parameters": ("Discharge", "Stage")}
    pairs = run("scatter_dataset", settings=settings, **THREE_PARAMETERS)
    assert_rows(
        pairs.select("monitoring_location_name", "date_label"),
        [("B", "2024-01-01")] * 2,
    )
    assert run("scatter_dataset", settings={"site": "B"}, **THREE_PARAMETERS).isEmpty()


# Joins, profiling and data quality checks


def test_site_join_is_case_sensitive_and_null_safe(run):
    sites = [listing("L1", "A"), listing("L1", "B"), listing("l1", "NO ID", id=None)]
    rows = [observation("L1"), observation("l1"), observation(None)]
    joined = run("join_observations_sites", rows, monitoring_locations=sites)
    assert_rows(
        joined.select("monitoring_location_id", "monitoring_location_name"),
        [("L1", "A"), ("L1", "B"), ("l1", None), (None, "NO ID")],
    )


def test_distinct_site_count_uses_raw_ids_and_ignores_nulls(run):
    rows = map(observation, ["L1", "L1", "l1", "L1 ", "", None])
    assert_rows(run("count_distinct_sites", rows), [(4,)])


def test_duplicate_site_listing_is_ambiguous_but_duplicate_code_row_is_not(run):
    rows = [*make_series([1, "Ice"]), observation(None, code="60")]
    assert_rows(
        run("lookup_key_audit", rows, monitoring_locations=[listing("L1")] * 3),
        [
            ("site", "L1", "ambiguous", 3, 2, 4),
            ("site", None, "unmatched", 0, 1, 0),
            ("parameter", "60", "unmatched", 0, 1, 0),
        ],
    )


def test_blended_groups_count_distinct_unit_spellings_but_ignore_null_units(run):
    rows = [observation(), observation(unit_of_measure=None)]
    rows += [observation("L2", unit_of_measure="cfs")]
    rows += [observation(code="00010"), observation(code="00010", unit_of_measure=None)]
    sites = [listing("L1", "A"), listing("L2", "A")]
    blended = run("blended_report_groups", rows, monitoring_locations=sites)
    assert_rows(blended, [("A", "Discharge", 3, 2, 1, 1, 2, "cfs|ft^3/s")])


def test_top_zero_sites_breaks_ties_by_code_point(run):
    rows = (
        make_series([0], "a")
        + make_series([0, 1], "B")
        + make_series(["0.0", "-0"], "c")
        + make_series([1], "A")
    )
    ranked = run("top_zero_sites", rows + make_series([0] * 3, None), {"count": 3})
    assert_rows(
        ranked.select("zero_rank", "monitoring_location_id", "zero_pct"),
        [(1, "c", 100.0), (2, "B", 50.0), (3, "a", 100.0)],
    )


def test_row_is_counted_once_per_distinct_qualifier(run):
    rows = [observation(value=None, qualifier=[" ice", "ICE", "e"])]
    rows += [observation(qualifier=flags) for flags in ([None, ""], None, ["E"])]
    assert_rows(
        run("qualifier_breakdown", rows).drop("parameter_code"),
        [("ICE", 1, 1, 0.25), ("E", 2, 1, 0.5), (None, 2, 0, 0.5)],
    )


def test_valid_range_bounds_are_inclusive(run):
    rows = (
        make_series([0, -0.01])
        + make_series([-5, 45, 45.1], code="00010")
        + make_series([-9], code="00065")
    )
    rows += make_series([23, 113, "-inf"], code="00011")
    assert_rows(
        run("out_of_range_values", rows).select("value", "finding", "limit_value"),
        [
            (-0.01, "negative_discharge", 0.0),
            (45.1, "too_hot", 45.0),
            (-1e999, "too_cold", 23.0),
        ],
    )


def test_equal_or_missing_statistics_are_not_order_violations(run):
    rows = make_series([2, 3, None, 9], time_series_id="MIN", statistic_id="00002")
    rows += make_series([2, 2, 6]) + make_series(
        [2, None, 5], time_series_id="MAX", statistic_id="00001"
    )
    assert_rows(
        run("statistic_order_violations", rows).drop(
            "monitoring_location_id", "parameter_code"
        ),
        [(day(1), 3.0, 2.0, 2.0, None), (day(2), None, 6.0, 6.0, 5.0)],
    )


def test_quarantine_repair_applies_only_unambiguous_fixes_and_is_idempotent(
    spark, run, tmp_path
):
    rows = [
        observation(" l1 ", " 02/29/2024\n", code="60", statistic_id="3"),
        observation(),
    ]
    rows += [
        observation("Ab", "02/30/2024", code="61"),
        observation(time="2/1/2024", value="Ice"),
    ]
    sites = [listing("L1"), listing("L1"), listing("AB"), listing("ab")]
    job = "repair_quarantined_observations"
    settings = {"output_dir": str(tmp_path)}
    for _ in range(2):
        repaired = run(job, rows, settings, monitoring_locations=sites)
    assert_rows(
        repaired.select(
            "monitoring_location_id", "time", "parameter_code", "remaining_reasons"
        ),
        [
            ("L1", "2024-02-29", "00060", None),
            ("Ab", "02/30/2024", "61", "bad_time,unknown_site,unknown_parameter"),
            ("L1", "2/1/2024", "00060", "bad_value,bad_time"),
        ],
    )
    released = spark.read.parquet(str(tmp_path / "repaired/verdict=released"))
    assert_rows(released.select("id", "statistic_id"), [(rows[0]["id"], "00003")])
    assert set(rows[0]) <= set(released.columns)

    custom_format_result = run(
        job, [observation(time="01.02.2024")], {"date_format": "DD.MM.YYYY"}
    )
    assert_rows(custom_format_result.select("time", "released"), [("2024-02-01", True)])
    with pytest.raises(SettingsError, match="date_format"):
        run(job, settings={"date_format": "MM/YYYY"})


def test_reconciliation_accounts_for_duplicates_null_keys_and_ambiguous_lookups(run):
    rows = [observation(id="a")] * 2 + [
        observation(value="Ice"),
        observation(None, None),
    ]
    rows += [observation("UNLISTED", last_modified=""), observation(None, code=None)]
    report = run(
        "validate_cleaned_dataset",
        rows,
        monitoring_locations=[
            listing("L1", ""),
            listing("L1", 'A,\n"B"'),
            listing(None, "C"),
        ],
        parameter_codes=[*PARAMETER_CODES, {"id": "00060", "parameter_name": "Flow"}],
    )
    assert_rows(report, [(6, 9, 2, 6, 13, 0, 2, 2, 3, True, False)])


def test_reconciliation_passes_when_all_rows_are_dropped(run):
    report = run(
        "validate_cleaned_dataset", [observation(value=None), observation(value="")]
    )
    assert_rows(report, [(2, 2, 2, 0, 0, 0, 0, 0, 0, True, True)])


# Downloads


def test_download_runs_are_compared_on_overlapping_date_range(run):
    def make_response(run_at: datetime, *readings: tuple) -> dict:
        rows = [
            observation(time=f"2024-{month_day}", value=value)
            for month_day, value in readings
        ]
        return response(collection(rows), run_at=run_at)

    log = [
        make_response(
            OLD_RUN, ("01-11", 7), ("01-12", 1), ("02-01", "2.0"), ("02-02", 3)
        ),
        make_response(
            NEW_RUN,
            ("02-01", "2"),
            ("02-02", 9),
            ("02-02", 4),
            ("04-01", 5),
            ("04-02", 7),
        ),
    ]
    changes = run("compare_download_runs", daily_responses=log)
    assert_rows(
        changes.selectExpr("string(day)", "change", "old_value", "new_value"),
        [
            ("2024-01-12", "removed", 1.0, None),
            ("2024-02-02", "revised", 3.0, 4.0),
            ("2024-04-01", "added", None, 5.0),
        ],
    )


def test_download_resumes_at_first_incomplete_page(run):
    first_page = collection([{}, {}], "more")
    last_page = collection([{}])
    log = [
        response(last_page, http_status=503),
        response(first_page),
        response(last_page, page_no=2),
    ]
    log += [
        response(first_page, batch_no=5),
        response(last_page, batch_no=5, page_no=3),
    ]
    log = [row | {"run_at": OLD_RUN} for row in log] + [
        response(first_page[:-1], run_at=NEW_RUN)
    ]
    assert_rows(
        run("resume_stopped_download", daily_responses=log),
        [
            (OLD_RUN, 1, "complete", None, 2, 3),
            (OLD_RUN, 5, "interrupted", 2, 1, 2),
            (NEW_RUN, 1, "interrupted", 1, 0, 0),
            (NEW_RUN, 5, "not_started", 1, 0, 0),
        ],
    )


def test_preview_sorts_by_arrival_order_then_site_listing_order(run):
    log = [
        response(collection(map(observation, sites)))
        for sites in (["L2", "L1"], ["L3", "L1"])
    ]
    sites = [listing("L1", "Z"), listing("L1", "A")]
    preview = run(
        "preview_rows", daily_responses=log[::-1], monitoring_locations=sites[::-1]
    )
    assert_rows(
        preview.select("row_no", "monitoring_location_id", "monitoring_location_name"),
        [
            (1, "L2", None),
            (2, "L1", "Z"),
            (3, "L1", "A"),
            (4, "L3", None),
            (5, "L1", "Z"),
        ],
    )


def test_schema_drift_counts_null_properties_but_not_missing_ones(run):
    log = [response(collection([{"a": 1}, {"a": None}, {}]), run_at=OLD_RUN)]
    log += [response(collection([{"a": 2.5, "b": {"c": "x"}}]), run_at=NEW_RUN)]
    assert_rows(
        run("property_drift_by_run", daily_responses=log),
        [
            (OLD_RUN, "a", "number", 1, 3, True),
            (OLD_RUN, "a", "null", 1, 3, True),
            (NEW_RUN, "a", "number", 1, 1, False),
            (NEW_RUN, "b.c", "string", 1, 1, True),
        ],
    )


# Streaming


def test_stream_deduplicates_records_but_fans_out_on_duplicate_site_listings(run):
    rows = [
        observation(id="a"),
        observation("UNLISTED", None, id="b"),
        observation(value="Ice"),
    ]
    cleaned = run(
        "stream_clean_observations", rows * 2, monitoring_locations=[listing("L1")] * 2
    )
    assert_rows(
        cleaned.select("id", "state_name"),
        [("a", "North"), ("a", "North"), ("b", None)],
    )


def test_stream_pairs_require_daily_means_with_equal_timestamps(run):
    rows = [observation(id="q")] * 2 + [
        observation(code=c, id=c) for c in ("00010", "00011")
    ]
    rows += [
        observation(time="2024-01-01T00:00:01", code="00010"),
        observation("l1", code="00010"),
    ]
    pairs = run(
        "stream_parameter_pairs",
        [*rows, observation(code="00010", statistic_id="00001")],
    )
    assert_rows(
        pairs.select("discharge_id", "temperature_id"), [("q", "00010"), ("q", "00011")]
    )


def test_late_arriving_reading_is_counted_but_does_not_replace_latest(run):
    rows = [observation(time=day(5), value=1)] * 2 + [observation(value=8)]
    expected = ("A", "A", "Discharge", "ft^3/s", 3, 1.0, 8.0, 3.33, 1.0, "2024-01-06")
    assert_rows(run("stream_site_summary", rows), [expected])


def test_delay_of_exactly_168_hours_is_not_late_and_week_ends_on_sunday(run):
    rows = [
        version(0, 0, "2024-01-08T00:00:00Z"),
        version(6, "Ice", "2024-01-14T00:00:01Z"),
    ]
    rows += [version(7, 1, None), observation(None)]
    assert_rows(
        run("stream_weekly_quality", rows),
        [("L1", day(0), 2, 1, 1, 1, 0.5), ("L1", day(7), 1, 0, 0, 0, 0.0)],
    )
