"""Tests for the HTTP client using in-memory stubs. No network is used."""

import io
import json
from urllib.error import HTTPError

import pytest
from gaugeflow.sources import web
from gaugeflow.sources.web import Client, ServiceError
from tests.builders import collection

BASE_URL = "https://water.example.invalid/api"


def make_stub_client(*responses) -> Client:
    """Build a client whose transport returns the given responses in order, raising any exceptions."""
    remaining = list(responses)

    def transport(url: str, timeout: float):
        response = remaining.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    return Client(pause=0, transport=transport)


def test_timeouts_and_rate_limited_requests_are_retried():
    client = make_stub_client(TimeoutError(), (429, ""), (200, "{}"))
    assert list(client.pages(BASE_URL)) == ["{}"]


@pytest.mark.parametrize(
    "answers, message",
    [
        ([(404, "")], "HTTP status 404"),
        ([(503, "")] * 3, "HTTP status 503"),
        ([TimeoutError()] * 3, "TimeoutError"),
        ([(200, '{"features": [')], "no JSON object"),
        ([(200, '{"features": [NaN]}')], "no JSON object"),
        ([(200, "[]")], "no JSON object"),
        ([(200, collection([], "?page=2"))] * 2, "loops or leaves"),
        ([(200, collection([], "https://other.example.invalid/"))], "loops or leaves"),
    ],
)
def test_bad_response_raises_without_leaking_query_string(answers, message):
    # The API key is a dummy value for this test.
    with pytest.raises(ServiceError, match=message) as exc_info:
        list(make_stub_client(*answers).pages(f"{BASE_URL}?api_key=not-a-real-key"))
    assert "not-a-real-key" not in str(exc_info.value)


def test_default_transport_passes_timeout_and_returns_status_codes(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("missing"):
            raise HTTPError(request.full_url, 404, "Not Found", None, None)
        response = io.BytesIO(f"é after {timeout}".encode())
        response.status = 200
        return response

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.http_get(BASE_URL, 7) == (200, "é after 7")
    assert web.http_get(f"{BASE_URL}/missing", 7) == (404, "")
