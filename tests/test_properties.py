"""Test ingestion of features with unusual or unknown properties. All test data is synthetic."""

import json
from gaugeflow.plans import ingest
from tests.builders import collection, create_data_folder, response
from tests.compare import assert_rows, collect_rows

NUMBER_LITERALS = [
    "1.50",
    "12345678.9",
    "0.12345678901234567890",
    "1e999",
    "1E+2",
    "-0",
    "-0.0",
    "17",
]


def create_site_responses_folder(tmp_path, *features: dict) -> str:
    return create_data_folder(tmp_path, site_responses=[response(collection(features))])


def test_string_columns_preserve_number_literals(spark, tmp_path):
    values = [*NUMBER_LITERALS, '{"value":2.50}', r'"a\":1.50,"']
    features = ",".join(
        f'{{"id":{v},"properties":{{"id":{v},"value" :\n{v} }}}}' for v in values
    )
    # The second body contains a non-feature element, which forces per-element parsing.
    responses = [
        response(f'{{"features":[{features}{suffix}]}}') for suffix in ("", ",5")
    ]
    folder = create_data_folder(
        tmp_path, daily_responses=responses, site_responses=responses
    )
    expected = [(text, text) for text in [*values[:-1], 'a":1.50,'] * 2 + [None]]
    assert_rows(
        ingest.load_daily_responses(spark, folder).select("id", "value"), expected
    )
    assert_rows(
        ingest.load_site_responses(spark, folder).select("feature_id", "id"), expected
    )


def test_duplicate_json_keys_keep_last_value_in_new_session(spark, tmp_path):
    responses = [
        response('{"features": [{"properties": {"x": "first", "x": "last"}}]}')
    ]
    folder = create_data_folder(tmp_path, site_responses=responses)
    new_session = spark.newSession()
    leaves_df = ingest.flatten_unknown_properties(new_session, folder)
    assert_rows(leaves_df.select("property", "text_value"), [("x", "last")])


def test_flatten_properties_resolves_column_name_collisions(spark, tmp_path):
    feature = {
        "response_id": "mine",
        "Name": "A",
        "name": "b",
        "name_2": "c",
        "": "d",
        "e`": [1],
    }
    folder = create_site_responses_folder(
        tmp_path, feature | {"x": {"y": 1}, "x.y": 2}, {}
    )
    wide_df = ingest.flatten_properties(spark, folder)
    wide_df.write.parquet(str(tmp_path / "wide"))
    expected = {"_2": "d", "Name": "A", "e`": "[1]", "name_3": "b", "name_2": "c"}
    expected |= {"response_id_2": "mine", "x.y": '["2","1"]'}
    assert wide_df.columns == ["response_id", "feature_index", *expected]
    assert_rows(
        [row[1:] for row in collect_rows(wide_df)],
        [(0, *expected.values()), (1, *[None] * 7)],
    )
