"""Read collections from a live web service that implements the OGC API Features standard."""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode, urljoin, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow import codes
from gaugeflow.operators.requests import assign_batches, plan_requests
from gaugeflow.schemas import SITE_ID
from gaugeflow.settings import DownloadSettings, require, require_positive_int
from gaugeflow.sources.services import as_response_log

_PAGE_SCHEMA = (
    "batch_no bigint, page_no int, fetched_at timestamp, http_status int, body string"
)
_TEMPORARY_STATUSES = (429, 500, 502, 503, 504)


class ServiceError(RuntimeError):
    """The service did not return a usable response."""


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the response status and body."""
    try:
        request = Request(
            url, headers={"Accept": "application/geo+json, application/json"}
        )
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8-sig")
    except HTTPError as error:
        return error.code, ""


@dataclass(frozen=True)
class Client:
    """HTTP client with retries and pagination, used inside Spark tasks.

    Attributes:
        timeout: Request timeout in seconds.
        attempts: Maximum attempts per page on transient failures, such as timeouts or overload.
        pause: Initial retry backoff in seconds, doubled for each subsequent retry.
        transport: Function that takes a URL and timeout and returns the status and body.
    """

    timeout: float = 30
    attempts: int = 3
    pause: float = 2
    transport: Callable[[str, float], tuple[int, str]] = http_get

    def __post_init__(self):
        is_number = isinstance(self.timeout, (int, float))
        require(
            is_number and self.timeout > 0, "timeout", "a positive number", self.timeout
        )
        require_positive_int("attempts", self.attempts)

    def fetch(self, requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each page as it arrives, so a task holds only one page in memory at a time."""
        for batch in requests:
            for request in batch.to_pylist():
                for page_no, body in enumerate(self.pages(request["url"]), start=1):
                    yield pa.record_batch(
                        {
                            "batch_no": pa.array([request["batch_no"]], pa.int64()),
                            "page_no": pa.array([page_no], pa.int32()),
                            "fetched_at": pa.array([datetime.now(UTC)]),
                            "http_status": pa.array([200], pa.int32()),
                            "body": [body],
                        }
                    )

    def pages(self, url: str) -> Iterator[str]:
        """Yield the body of each page, starting at `url` and following `next` links."""
        origin, visited_urls = urlsplit(url)[:2], set()
        while url:
            if url in visited_urls or urlsplit(url)[:2] != origin:
                raise ServiceError(
                    f"A next link loops or leaves the service: {_redact_url(url)}"
                )
            visited_urls.add(url)
            body = self._get(url)
            next_url = _get_next_link(body, url)
            yield body
            url = next_url

    def _get(self, url: str) -> str:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, self.timeout)
            except (OSError, HTTPException) as error:
                last_error = repr(error)
                continue
            if status == 200:
                return body
            last_error = f"HTTP status {status}"
            if status not in _TEMPORARY_STATUSES:
                break
        raise ServiceError(f"{last_error} from {_redact_url(url)}")


def _get_next_link(body: str, url: str) -> str | None:
    try:
        # Python's parser accepts NaN and Infinity, which are invalid JSON; `int` rejects them.
        links = json.loads(body, parse_constant=int).get("links")
    except (ValueError, AttributeError):
        raise ServiceError(
            f"The answer from {_redact_url(url)} is no JSON object"
        ) from None
    for link in links if isinstance(links, list) else []:
        if isinstance(link, dict) and link.get("rel") == "next":
            return urljoin(url, link.get("href"))
    return None


def _redact_url(url: str) -> str:
    """Strip the query string, which may contain an access key, for use in error messages."""
    return url.partition("?")[0]


@dataclass(frozen=True)
class WebService:
    """Client for the live service. Requests are planned as DataFrame rows and sent by executors.

    Every action on a returned response log resends the requests, so write it to storage before
    use, as the jobs do.

    Attributes:
        base_url: URL prefix for `/collections/<name>/items`.
        params: Query parameters by collection name. Pass a list of parameter sets, such as one per
            state, to fetch the site list or a code collection in parallel.
        connections: Maximum number of concurrent requests.
    """

    spark: SparkSession
    base_url: str
    params: Mapping[str, Mapping | Sequence[Mapping]] = field(default_factory=dict)
    connections: int = 8
    client: Client = Client()

    def __post_init__(self):
        is_http_url = urlsplit(str(self.base_url)).scheme in ("http", "https")
        require(is_http_url, "base_url", "an http or https address", self.base_url)
        require(isinstance(self.params, Mapping), "params", "an object", self.params)
        require_positive_int("connections", self.connections)

    def collection(self, name: str) -> DataFrame:
        param_sets = self.params.get(name, {})
        param_sets = [param_sets] if isinstance(param_sets, Mapping) else param_sets
        urls = F.lit([self._url(name, params) for params in param_sets])
        requests = self.spark.tvf.posexplode(urls).selectExpr(
            "pos + 1L AS batch_no", "col AS url"
        )
        return as_response_log(
            self._fetch(requests, min(len(param_sets), self.connections))
        )

    def daily(self, sites: DataFrame, download: DownloadSettings) -> DataFrame:
        """Fetch daily values. Each batch's site IDs and time range override those in `params`."""
        batches = assign_batches(sites, download.batch_size)
        daily_params = self.params.get(codes.DAILY, {})
        base_params = {
            name: value
            for name, value in daily_params.items()
            if name not in (SITE_ID, "time")
        }
        url = F.concat(
            F.lit(self._url(codes.DAILY, {**base_params, SITE_ID: ""})),
            F.url_encode("site_ids"),
            F.lit("&time="),
            F.url_encode("time_range"),
        )
        requests = plan_requests(batches, download.as_of, download.days)
        pages = self._fetch(
            requests.select("batch_no", url.alias("url")), self.connections
        )
        return as_response_log(pages, download)

    def _url(self, name: str, params: Mapping) -> str:
        endpoint = f"{self.base_url.rstrip('/')}/collections/{name}/items"
        return f"{endpoint}?{urlencode(params, doseq=True)}" if params else endpoint

    def _fetch(self, requests: DataFrame, num_partitions: int) -> DataFrame:
        return requests.repartition(num_partitions, "batch_no").mapInArrow(
            self.client.fetch, _PAGE_SCHEMA
        )
