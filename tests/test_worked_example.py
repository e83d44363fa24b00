"""Hand-computed results for 13 synthetic observations, from raw text to report and charts."""

import csv
from datetime import UTC, datetime

import pytest

from gaugeflow.operators import cleaning as cleaning_operators
from gaugeflow.plans import charts, cleaning, ingest, quality, reports, steps
from gaugeflow.sources.tables import read_lookups, read_table
from tests.builders import create_data_folder, listing, observation
from tests.compare import assert_rows, collect_rows

ALPHA = "ALPHA CREEK, NM"
FIRST = datetime(2024, 1, 1)
SECOND = datetime(2024, 1, 2)

EXPECTED_REPORT = [
    ("ALPHA CREEK", "Discharge", "ft^3/s", 1, 10.0, 10.0, 10.0, 10.0, "2024-01-01"),
    ("ALPHA CREEK", "Discharge", "ft^3/s", 2, 0.0, 10.0, 5.0, 0.0, "2024-01-02"),
    ("ALPHA CREEK", "Temperature, water", "degC", 3, 4.0, 6.0, 5.17, 5.5, "2024-01-02"),
    ("BETA RIVER", "Discharge", "ft^3/s", 2, 0.12, 1.01, 0.57, 1.01, "2024-01-02"),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return create_data_folder(
        tmp_path_factory.mktemp("example"),
        monitoring_locations=[
            listing("L1", ALPHA),
            listing("L2", "BETA RIVER, NM"),
            listing("L3", "GAMMA WASH, NM", id=None),
            listing("L4", "ALPHA CREEK"),
        ],
        daily_values=[
            observation("L1", "2024-01-01", "10"),
            observation("L1", " 2024-01-02 ", "0"),
            observation("L1", "2024-01-03", None),
            observation("L1", "2024-01-01", "4.0", "00010"),
            observation("L1", "2024-01-01", "6.0", "00010", statistic_id="00001"),
            observation("L1", "2024-01-02", "5.5", "00010"),
            observation("L2", "2024-01-01", "Ice"),
            observation("L2", "2024-01-02", "0.125"),
            observation("L2", "bad", "1.015"),
            observation("L3", "2024-01-01", "7"),
            observation("L1", "2024-01-01", "1", "99999"),
            observation("L4", "2024-01-01", "1e1", statistic_id="99999"),
            observation("L9", "2024-01-01", "NaN"),
        ],
    )


def test_report_is_returned_and_saved_in_order(spark, example, tmp_path):
    report_df = reports.site_summary_report(spark, example, str(tmp_path))
    assert collect_rows(report_df.drop("site_name")) == EXPECTED_REPORT
    (csv_path,) = (tmp_path / "report").glob("*.csv")
    header, *csv_rows = csv.reader(csv_path.read_text().splitlines())
    assert ",".join(header) == "Site,Parameter,Unit,Obs,Min,Max,Avg,Recent,Recent Date"
    assert csv_rows == [list(map(str, row)) for row in EXPECTED_REPORT]


def test_totals_count_sites_by_short_name(spark, example):
    assert collect_rows(reports.report_totals(spark, example)) == [(2, 2, 8)]


def test_cleaning_drops_only_rows_without_numeric_value(spark, example):
    last_modified_df = cleaning.cleaned_rows(spark, example).select("last_modified")
    assert (
        collect_rows(last_modified_df)
        == [(datetime(2024, 1, 6, 6, 30, tzinfo=UTC),)] * 10
    )


def test_cleaning_does_not_require_qualifier_column(spark, example):
    raw_df = read_table(spark, example, "daily_values").drop("qualifier")
    cleaned_df = cleaning_operators.clean_observations(
        raw_df, read_lookups(spark, example)
    )
    assert_rows(cleaned_df, collect_rows(cleaning.cleaned_rows(spark, example)))


def test_row_counts_reconcile(spark, example):
    reconciliation_df = quality.validate_cleaned_dataset(spark, example)
    assert collect_rows(reconciliation_df) == [
        (13, 13, 3, 0, 10, 0, 1, 0, 2, True, False)
    ]


def test_quarantined_and_accepted_rows_sum_to_input_count(spark, example, tmp_path):
    quarantined_df = quality.quarantine_bad_observations(spark, example, str(tmp_path))
    assert sorted(row.reasons for row in quarantined_df.collect()) == [
        *("bad_time", "bad_value", "bad_value,unknown_site", "missing_value"),
        *("unknown_parameter", "unknown_site", "unknown_statistic"),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "screened/verdict=accepted")).count()
        == 13 - 7
    )


def test_site_quality(spark, example):
    expected = [
        ("L1", 7, 6, 1, 1, 14.29, 16.67),
        ("L2", 3, 2, 1, 0, 33.33, 0.0),
        ("L3", 1, 1, 0, 0, 0.0, 0.0),
        ("L4", 1, 1, 0, 0, 0.0, 0.0),
        ("L9", 1, 0, 1, 0, 100.0, None),
    ]
    assert_rows(quality.site_quality(spark, example), expected)


def test_missing_profile_counts_nulls_before_casting(spark, example):
    profile = {
        row[0]: row[1:3]
        for row in collect_rows(quality.missing_profile(spark, example))
    }
    assert profile["qualifier"] == (13, 100.0)
    assert profile["monitoring_location_name"] == (2, 15.38)
    assert profile["value"] == (1, 7.69)


def test_requests_include_site_with_only_a_feature_id(spark, example):
    requests_df = ingest.plan_daily_requests(spark, example, days=1, batch_size=3)
    period = "2024-09-29T00:00:00Z/2024-09-30T00:00:00Z"
    assert_rows(requests_df, [(1, 3, "L1,L2,L3", period), (2, 1, "L4", period)])


def test_dual_series_is_saved_in_time_order(spark, example):
    points_df = charts.dual_series_dataset(spark, example).drop("parameter_name")
    assert collect_rows(points_df) == [
        (ALPHA, "primary", 1, FIRST, 10, "ft^3/s"),
        (ALPHA, "primary", 2, SECOND, 0, "ft^3/s"),
        (ALPHA, "secondary", 1, FIRST, 4, "degC"),
        (ALPHA, "secondary", 2, FIRST, 6, "degC"),
        (ALPHA, "secondary", 3, SECOND, 5.5, "degC"),
    ]


def test_series_are_sorted_with_unparseable_times_last(spark, example):
    values = [row.value for row in steps.sort_series_by_time(spark, example).collect()]
    assert values == [10, 10, 0, 4, 6, 5.5, 0.125, 1.015]


def test_single_site_series_selects_by_site_and_parameters(spark, example):
    swapped_parameters = ("Temperature, water", "Discharge")
    points_df = charts.single_site_series(spark, example, ALPHA, swapped_parameters)
    assert_rows(
        points_df.filter("axis = 'secondary'").select("value"), [(10.0,), (0.0,)]
    )
    assert charts.single_site_series(spark, example, "BETA RIVER, NM").isEmpty()


def test_scatter_keeps_all_value_pairs_per_timestamp(spark, example):
    pairs_df = charts.scatter_dataset(spark, example).select(
        "time", "param1_value", "param2_value"
    )
    assert_rows(pairs_df, [(FIRST, 10.0, 4.0), (FIRST, 10.0, 6.0), (SECOND, 0.0, 5.5)])
