"""Tests that partial downloads never overwrite complete ones. All responses are synthetic."""

import json

import pytest
from gaugeflow.plans import ingest
from tests.builders import (
    collection,
    create_data_folder,
    listing,
    observation,
    response,
)

UNAVAILABLE_RESPONSE = {"body": "<p>busy</p>", "http_status": 503}


def site_page(number: int) -> dict:
    """Build one of three pages. Links to the same page differ in parameter order and encoding."""
    links = [{"rel": "self", "href": f"/items?f=a,b&offset={number}"}]
    if number < 2:
        links.append({"rel": "next", "href": f"/items?offset={number + 1}&f=a%2Cb"})
    return {"body": collection([listing("XYZ"[number])], links=links)}


def make_daily_page(number: int, is_last: bool, batch_no: int = 1) -> dict:
    body = collection([observation(value=number)], None if is_last else "more")
    return {"body": body, "page_no": number, "batch_no": batch_no}


@pytest.fixture
def sites_after(spark, tmp_path):
    def load_site_ids(attempts: list[dict], refresh: bool) -> str:
        data_dir = create_data_folder(
            tmp_path, site_responses=[response(**row) for row in attempts]
        )
        sites_df = ingest.load_site_responses(
            spark, data_dir, str(tmp_path / "out"), refresh
        )
        return "".join(sorted(row.id for row in sites_df.collect()))

    return load_site_ids


def test_only_complete_site_list_replaces_stored_list(sites_after):
    first, middle, last = map(site_page, range(3))
    assert (
        sites_after([{"body": collection(map(listing, "ABC"))}], refresh=False) == "ABC"
    )
    for incomplete_download in (
        [first, middle, UNAVAILABLE_RESPONSE],
        [first, UNAVAILABLE_RESPONSE, last],
        [UNAVAILABLE_RESPONSE, middle, last],
        [{"body": collection([listing("A")], "more")}, UNAVAILABLE_RESPONSE],
        [{"body": '{"code": "error"}'}],
    ):
        assert sites_after(incomplete_download, refresh=True) == "ABC"
    assert (
        sites_after([first, UNAVAILABLE_RESPONSE, last, middle], refresh=True) == "XYZ"
    )


def test_partial_initial_site_list_is_returned_but_not_persisted(sites_after):
    assert sites_after([site_page(0), UNAVAILABLE_RESPONSE], refresh=False) == "X"
    assert sites_after([*map(site_page, range(3))], refresh=False) == "XYZ"


def test_sample_site_list_is_treated_as_complete(spark, small_dir, tmp_path):
    ingest.load_site_responses(spark, small_dir, str(tmp_path / "out"))
    assert (tmp_path / "out/raw/monitoring-locations/_versions").exists()


TIMESTAMPED_RESPONSE = {
    "body": collection([{}, {}], timeStamp="noon"),
    "response_id": 0,
}
