"""Properties of the physical plans that the jobs depend on at scale."""

import re

import pytest
from gaugeflow.plans import cleaning, quality, reports
from gaugeflow.plans.catalogue import JOBS
from gaugeflow.session import TUNING_DEFAULTS, session_settings
from gaugeflow.sources.tables import read_table, stream_table


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def find_observation_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "daily_values" in line
    ]


@pytest.fixture(autouse=True)
def unabridged(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_site_quality_prunes_unused_columns(spark, small_dir):
    (scan,) = find_observation_scans(
        get_final_plan(quality.site_quality(spark, small_dir))
    )
    assert "ReadSchema: struct<monitoring_location_id:string,value:string>" in scan


def test_parameter_code_filter_is_pushed_down(spark, small_dir):
    discharge_df = cleaning.cleaned_rows(spark, small_dir).filter(
        "parameter_code = '00060'"
    )
    (scan,) = find_observation_scans(get_final_plan(discharge_df))
    assert "EqualTo(parameter_code,00060)" in scan


def test_each_value_is_parsed_once(spark, small_dir):
    assert (
        get_final_plan(cleaning.cleaned_rows(spark, small_dir)).count("RLIKE(value")
        == 1
    )


def test_report_aggregates_observations_before_any_join_or_shuffle(spark, small_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(reports.report_rows(spark, small_dir))
    above_scan = plan.partition(*find_observation_scans(plan))[0]
    assert "Broadcast" not in plan
    assert above_scan.rindex("partial_count") > max(
        map(above_scan.rindex, ["Join", "Exchange"])
    )


def test_latest_site_readings_reuses_one_scan(spark, small_dir):
    assert (
        len(
            find_observation_scans(
                get_final_plan(reports.latest_site_readings(spark, small_dir))
            )
        )
        == 1
    )


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Capture the physical plan whenever a DataFrame is written or returns results to the driver."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    for name in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, capture_plan(getattr(dataframe_cls, name))
        )
    return plans


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("chart_series_downsample", "In(parameter_code"),
        ("dual_series_dataset", "In(parameter_code"),
        ("first_unit_per_series", "In(parameter_code"),
        ("sample_scatter_points", "In(parameter_code"),
        ("scatter_dataset", "In(parameter_code"),
        ("single_site_series", "In(parameter_code"),
        ("fetch_daily_values", "GreaterThanOrEqual(time,2024-07-02)"),
        ("filter_trailing_window", "GreaterThanOrEqual(time,2024-07-02)"),
    ],
)
def test_observations_are_scanned_once_with_filter_pushdown(
    spark, small_dir, plans_run, name, pushed
):
    JOBS[name](spark, small_dir).collect()
    (scan,) = find_observation_scans("\n".join(plans_run))
    assert pushed in scan.partition("PushedFilters")[2]


def test_download_is_validated_and_counted_in_one_pruned_scan(
    spark, small_dir, plans_run
):
    JOBS["fetch_daily_values"](spark, small_dir)
    (read_schema,) = re.findall(
        r"ReadSchema: .*\bfeatures:array.*", "\n".join(plans_run)
    )
    assert "properties" not in read_schema


def test_validation_cleans_once_and_reads_back_only_the_csv(
    spark, small_dir, plans_run
):
    quality.validate_cleaned_dataset(spark, small_dir).collect()
    scans = [
        line for plan in plans_run for line in plan.splitlines() if "FileScan" in line
    ]
    (output_scan,) = [scan for scan in scans if small_dir not in scan]
    assert "FileScan csv" in output_scan
    _, count_scan = find_observation_scans("\n".join(plans_run))
    assert (
        "ReadSchema: struct<monitoring_location_id:string,value:string>" in count_scan
    )


def test_reading_a_table_does_not_modify_session_config(spark, small_dir):
    new_session = spark.newSession()
    read_table(new_session, small_dir, "daily_values")
    stream_table(new_session, small_dir, "daily_values")
    assert {new_session.conf.get(key, None) for key in TUNING_DEFAULTS} == {None}
