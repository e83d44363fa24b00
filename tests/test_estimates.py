"""Test sketches, sampling and numerical jobs against exact or brute-force results."""

import itertools
import json
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from gaugeflow.operators import sketches
from gaugeflow.operators.regression import fit_least_squares
from gaugeflow.plans import charts, hydrology, ingest, reports
from gaugeflow.plans.charts_sql import SCATTER_DATASET
from gaugeflow.plans.cleaning_sql import TYPED_OBSERVATIONS
from gaugeflow.plans.hydrology_sql import SITE_DAILY_TABLE
from tests.builders import (
    collection,
    create_data_folder,
    listing,
    response,
    make_series,
)
from tests.compare import assert_rows, collect_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT parameter_code, date_trunc('month', time)::DATE AS first_day, count(*),
            count(DISTINCT monitoring_location_id), count(DISTINCT time_series_id),
            count(DISTINCT id)
        FROM ({TYPED_OBSERVATIONS})
        WHERE parameter_code IS NOT NULL AND time IS NOT NULL AND value IS NOT NULL
        GROUP BY parameter_code, ROLLUP (first_day)""",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_active_sites(spark, data_dir))
    }
    assert len(actual) == len(exact)
    for code, month, row_count, *distinct_counts in collect_rows(exact):
        assert actual[code, month][0] == row_count
        assert actual[code, month][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT parameter_code, month(time), list(value) FROM ({TYPED_OBSERVATIONS})
        WHERE parameter_code IS NOT NULL AND time IS NOT NULL AND isfinite(value) GROUP BY ALL""",
        data_dir,
    )
    groups = {
        (code, month): np.array(values) for code, month, values in collect_rows(exact)
    }
    actual = collect_rows(reports.approx_value_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == [
        (*group, percentile)
        for group in sorted(groups)
        for percentile in (1, 25, 50, 75, 99)
    ]
    for code, month, percentile, reading_count, estimate in actual:
        values = groups[code, month]
        assert reading_count == len(values) and estimate in values
        assert 100 * (values < estimate).mean() <= percentile + 0.5
        assert 100 * (values <= estimate).mean() >= percentile - 0.5


def assert_frequent_values(actual: list[tuple], counts: Counter) -> None:
    totals = Counter()
    for (code, _), count in counts.items():
        totals[code] += count
    assert {row[:2] for row in actual} >= {
        k for k, n in counts.items() if n * 100 >= totals[k[0]]
    }
    for code, value, parameter_rows, estimate in actual:
        assert parameter_rows == totals[code]
        assert counts[code, value] >= 0.005 * parameter_rows
        assert abs(estimate - counts[code, value]) <= 0.005 * parameter_rows


def test_reports_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    raw_rows = collect_rows(
        run_sql("SELECT parameter_code, value FROM daily_values", data_dir)
    )
    counts = Counter(pair for pair in raw_rows if None not in pair)
    assert_frequent_values(
        collect_rows(reports.approx_frequent_values(spark, data_dir)), counts
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id < 2000 THEN '' WHEN id % 210 = 0 THEN 'rare' ELSE string(id) END"
    )
    raw_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "'p' AS parameter_code", f"{value_expr} AS value"
    )
    assert_frequent_values(
        collect_rows(sketches.frequent_values(raw_df)), Counter(collect_rows(raw_df))
    )


def test_sample_is_subset_of_pairs_and_matches_time_distribution(spark, data_dir):
    columns = "monitoring_location_name, time, param1_value, param2_value"
    population = run_sql(
        f"SELECT {columns} FROM ({SCATTER_DATASET}) WHERE time NOTNULL", data_dir
    )
    sample = charts.sample_scatter_points(spark, data_dir).toArrow()
    assert not Counter(collect_rows(sample.select(columns.split(", ")))) - Counter(
        collect_rows(population)
    )

    sample_by_site = sample.to_pandas().groupby("monitoring_location_name")
    for site, pairs in population.to_pandas().groupby("monitoring_location_name"):
        site_sample = sample_by_site.get_group(site)
        assert sorted(site_sample.sample_no) == list(range(1, min(100, len(pairs)) + 1))
        assert set(site_sample.site_pairs) == {len(pairs)}
        for time in pairs.time.unique():
            assert (
                abs((site_sample.time <= time).mean() - (pairs.time <= time).mean())
                < 0.011
            )


def test_pairs_are_sampled_uniformly(spark, tmp_path):
    sites = [f"S{i}" for i in range(700)]
    rows = []
    for site in sites:
        rows += make_series([1, 2], site) + make_series([3], site)
        rows += make_series([4, 5], site, "00010") + make_series([6], site, "00010")
        rows += make_series([7], site, "00011")
    listings = [listing(site, site) for site in sites]
    folder = create_data_folder(
        tmp_path, daily_values=rows, monitoring_locations=listings
    )
    sample = collect_rows(charts.sample_scatter_points(spark, folder, count=2))
    assert len({(row[0], *row[-2:]) for row in sample}) == 1400
    pair_counts = Counter(row[-2:] for row in sample)
    assert len(pair_counts) == 7 and all(
        155 < count < 245 for count in pair_counts.values()
    )


def test_baseflow_matches_reference_implementation(spark, data_dir):
    def apply_filter_pass(flows: list[float]) -> list[float]:
        baseflow = flows[:1]
        for prev_flow, flow in itertools.pairwise(flows):
            baseflow.append(
                min(flow, 0.925 * baseflow[-1] + 0.0375 * (flow + prev_flow))
            )
        return baseflow

    daily_rows = collect_rows(
        run_sql(f"FROM ({SITE_DAILY_TABLE}) WHERE discharge NOTNULL", data_dir)
    )
    expected = []
    for _, consecutive_rows in itertools.groupby(
        enumerate(sorted(daily_rows)),
        lambda item: (item[1][0], item[1][1] - timedelta(item[0])),
    ):
        sites, dates, flows = zip(*(row[:3] for _, row in consecutive_rows))
        baseflow = apply_filter_pass(
            apply_filter_pass(apply_filter_pass(list(flows))[::-1])[::-1]
        )
        expected += zip(sites, dates, itertools.repeat(dates[0]), flows, baseflow)
    assert_rows(hydrology.baseflow_separation(spark, data_dir), expected)


def least_squares_by_site(data_dir: str) -> list[tuple]:
    daily_pdf = run_sql(
        f"SELECT *, dayofyear(day) AS n FROM ({SITE_DAILY_TABLE})", data_dir
    ).to_pandas()
    fits = []
    for site, site_pdf in daily_pdf.dropna().groupby("monitoring_location_id"):
        angle = 2 * np.pi * site_pdf.n / 365.25
        log_flow = np.log1p(site_pdf.discharge) * (np.ptp(site_pdf.discharge) > 1e-9)
        design = np.column_stack(
            [np.ones(len(site_pdf)), log_flow, np.sin(angle), np.cos(angle)]
        )
        weights = np.linalg.lstsq(design, site_pdf.temperature_c)[0]
        rmse = np.sqrt(np.mean((design @ weights - site_pdf.temperature_c) ** 2))
        fits.append((site, len(site_pdf), *weights.tolist(), float(rmse)))
    return [fit for fit in fits if fit[1] >= 120]


def test_temperature_fits_match_numpy(spark, data_dir):
    expected = least_squares_by_site(data_dir)
    assert expected
    assert_rows(hydrology.temperature_discharge_fit(spark, data_dir), expected, 1e-8)


def test_constant_discharge_has_zero_slope(spark, tmp_path):
    rows = make_series([7.3] * 130) + make_series(
        [n % 11 + n / 20 for n in range(130)], code="00010"
    )
    folder = create_data_folder(tmp_path, daily_values=rows)
    fits_df = hydrology.temperature_discharge_fit(spark, folder)
    assert fits_df.first().flow_slope == 0
    assert_rows(fits_df, least_squares_by_site(folder), 1e-8)


def test_collinear_feature_has_zero_weight(spark):
    df = spark.range(50).selectExpr("id / 7 AS a", "3 * a + 1 AS b", "2 * a - 5 AS y")
    assert_rows(
        fit_least_squares(df, [], ["a", "b"], "y"), [(50, -5.0, 2.0, 0.0, 0.0)], 1e-6
    )


def test_flatten_properties_matches_pandas(spark, tmp_path):
    features = [
        {
            "id": "A",
            "datum": {"height": {"value": 1.5}, "name": "x"},
            "tags": ["p", "q"],
        },
        {
            "id": "B",
            "null": "a member called null",
            "live": True,
            "contact": {},
            "note": None,
        },
        {},
    ]
    folder = create_data_folder(
        tmp_path, site_responses=[response(collection(features))]
    )
    wide_df = ingest.flatten_properties(spark, folder).orderBy("feature_index")
    flat_pdf = pd.json_normalize(features).sort_index(axis=1).replace({np.nan: None})
    expected = flat_pdf.map(
        lambda v: (
            v
            if v is None or isinstance(v, str)
            else json.dumps(v, separators=(",", ":"))
        )
    )
    assert wide_df.columns[2:] == list(flat_pdf.columns)
    assert [row[2:] for row in collect_rows(wide_df)] == list(
        expected.itertuples(index=False, name=None)
    )


def test_flatten_handles_deep_nesting_and_duplicate_keys(spark, tmp_path):
    nested_json = '{"n": ' * 60 + '"bottom"' + "}" * 60
    members = f'"deep": {nested_json}, "twice": {{"a": 1, "a": 2}}, "huge": {10**45}, "": 1, "": false'
    body = f'{{"features": [{{"properties": {{{members}}}}}]}}'
    folder = create_data_folder(tmp_path, site_responses=[response(body)])
    leaves_df = ingest.flatten_unknown_properties(spark, folder)
    expected = [
        ("deep" + ".n" * 60, "string", "bottom", None),
        ("twice.a", "number", None, 2.0),
        ("huge", "number", None, 1e45),
        ("", "boolean", "false", None),
    ]
    assert_rows(
        leaves_df.select("property", "json_type", "text_value", "number_value"),
        expected,
    )
