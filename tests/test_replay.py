"""Tests for replaying downloads from recorded traffic, checked against a sequential client."""

import json
from datetime import timedelta
from itertools import batched
from urllib.parse import parse_qsl, urlsplit

from gaugeflow.plans import replay
from tests.builders import (
    RUN_AT,
    collection,
    create_data_folder,
    listing,
    observation,
    read_table_rows,
)
from tests.compare import assert_rows


class RunFailed(Exception):
    pass


def parse_request_url(url: str, **overrides: str) -> tuple:
    return urlsplit(url).path, dict(parse_qsl(urlsplit(url).query)) | overrides


def fetch(traffic: list[dict], request: tuple, timeout: int) -> list[dict]:
    """Return all features, using each page's latest successful response within the timeout."""
    features, visited = [], []
    while request not in visited:
        visited.append(request)
        responses = [
            row["document"]
            for row in traffic
            if row["request"] == request and row["elapsed_ms"] <= 1000 * timeout
        ]
        if not responses:
            break
        if isinstance(responses[-1].get("features"), list):
            features += responses[-1]["features"]
        next_urls = [
            link["href"]
            for link in responses[-1].get("links", [])
            if link["rel"] == "next"
        ]
        if not next_urls:
            return features
        request = parse_request_url(next_urls[0])
    raise RunFailed


def read_usable_recordings(data_dir: str) -> list[dict]:
    recordings = []
    for row in sorted(
        read_table_rows(data_dir, "service_traffic"), key=lambda row: row["exchange_id"]
    ):
        try:
            document = json.loads(row["body"] or "")
        except ValueError:
            continue
        if row["http_status"] == 200 and isinstance(document, dict):
            recordings.append(
                row | {"request": parse_request_url(row["url"]), "document": document}
            )
    return recordings


def get_feature_property(feature: dict, name: str):
    properties = feature.get("properties")
    return properties.get(name) if isinstance(properties, dict) else None


def download(traffic: list[dict], run: dict) -> list[tuple]:
    timeout = run["timeout_seconds"]
    end = run["run_at"]
    sites, *_ = (
        fetch(traffic, parse_request_url(run[f"{name}_url"]), timeout)
        for name in ("sites", "parameter_codes", "statistic_codes")
    )
    site_ids = dict.fromkeys(
        filter(
            None, (get_feature_property(site, "id") or site.get("id") for site in sites)
        )
    )
    period = "/".join(
        f"{t:%Y-%m-%dT%H:%M:%SZ}" for t in (end - timedelta(run["window_days"]), end)
    )
    rows = []
    for batch_no, batch in enumerate(
        batched(map(str, site_ids), run["batch_size"]), start=1
    ):
        request = parse_request_url(
            run["daily_url"], monitoring_location_id=",".join(batch), time=period
        )
        features = fetch(traffic, request, timeout)
        rows += [
            (run["download_id"], batch_no, get_feature_property(feature, "id"))
            for feature in features
        ]
    return rows


def test_replayed_runs_match_sequential_client(spark, medium_dir):
    traffic, expected = read_usable_recordings(medium_dir), []
    for run in read_table_rows(medium_dir, "download_settings"):
        if all(run.values()):
            try:
                expected += download(traffic, run)
            except RunFailed:
                continue
    assert len({download_id for download_id, _, _ in expected}) > 3
    replayed_df = replay.replay_downloads(spark, medium_dir)
    assert_rows(replayed_df.select("download_id", "batch_no", "id"), expected)


def test_errors_timeouts_and_pagination_loops_fail_only_affected_run(spark, tmp_path):
    # Synthetic service traffic.
    period = "2024-10-02T06:00:00Z%2F2024-10-03T06:00:00Z"
    recordings = [
        ("/codes", collection([]), 200, 1),
        (
            "/sites?a=1&b=x%20y",
            collection([listing("B")], "/sites?cursor=2%3D"),
            200,
            1,
        ),
        ("/sites?cursor=2=", collection([listing("A"), listing("B")]), 200, 2000),
        ("/sites?cursor=2=", "busy", 503, 1),
        ("/circle", collection([listing("A")], "/circle?cursor=2"), 200, 1),
        ("/circle?cursor=2", collection([], "/circle"), 200, 1),
        (
            f"/daily?time={period}&monitoring_location_id=B,A",
            collection([observation()]),
            200,
            1,
        ),
        (
            f"/daily?time={period}&monitoring_location_id=B",
            collection([observation()]),
            200,
            1,
        ),
        (
            f"/daily?time={period}&monitoring_location_id=A",
            collection([observation()]),
            500,
            1,
        ),
    ]
    defaults = {
        "run_at": RUN_AT,
        "batch_size": 2,
        "window_days": 1,
        "timeout_seconds": 2,
    }
    defaults |= {"sites_url": "/sites?b=x%20y&a=1", "daily_url": "/daily?time=P7D"}
    defaults |= {"parameter_codes_url": "/codes", "statistic_codes_url": "/codes"}
    runs = [
        ({}, "complete"),
        ({"timeout_seconds": 1}, "failed"),
        ({"sites_url": "/circle"}, "failed"),
        ({"batch_size": 1}, "failed"),
        ({"statistic_codes_url": "/never-recorded"}, "failed"),
        ({"sites_url": "/codes"}, "no_sites"),
        ({"batch_size": 0}, "invalid_settings"),
    ]
    columns = ("exchange_id", "url", "body", "http_status", "elapsed_ms")
    data_dir = create_data_folder(
        tmp_path,
        service_traffic=[
            dict(zip(columns, (n, *row))) for n, row in enumerate(recordings)
        ],
        download_settings=[
            defaults | overrides | {"download_id": n}
            for n, (overrides, _) in enumerate(runs)
        ],
    )
    replayed_df = replay.replay_downloads(spark, data_dir, str(tmp_path))
    assert_rows(replayed_df.select("download_id", "batch_no", "page_no"), [(0, 1, 1)])
    outcomes_df = spark.read.parquet(str(tmp_path / "download_outcomes"))
    assert_rows(
        outcomes_df.select("download_id", "outcome"),
        [(n, r[1]) for n, r in enumerate(runs)],
    )
    assert_rows(
        replay.replay_site_lists(spark, data_dir).select(
            "download_id", "page_no", "id"
        ),
        [
            (download_id, *page)
            for download_id in (0, 3, 4)
            for page in ((1, "B"), (2, "A"), (2, "B"))
        ],
    )
