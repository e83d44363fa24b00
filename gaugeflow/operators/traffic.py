"""Replay download runs against recorded web service traffic.

All runs are replayed together by joining on request URL. Because clients retry, each request is
matched to its latest usable response that arrived within the run's timeout. A run fails if any
request has no such response, or if its `next` links form a cycle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow import codes
from gaugeflow.functions.dates import format_time_range
from gaugeflow.functions.urls import request_key, with_parameters
from gaugeflow.operators.downloads import link_sql
from gaugeflow.operators.joins import join_on
from gaugeflow.operators.ordering import SkewSafeWindow
from gaugeflow.operators.sites import identified_listings
from gaugeflow.schemas import SITE_ID, SITE_PROPERTIES
from gaugeflow.sources import geojson
from gaugeflow.sources.folders import ScratchSpace, materialize

RUN_ID = "download_id"

_VALID_SETTINGS = (
    "coalesce(batch_size > 0 AND window_days > 0 AND timeout_seconds > 0 AND sites_url <> ''"
    " AND parameter_codes_url <> '' AND statistic_codes_url <> '' AND daily_url <> '', false)"
)
_REQUEST_KEYS = ("timeout_seconds", "request")
_PAGINATION_KEYS = ("timeout_seconds", "first_request")


class Recording:
    """Recorded HTTP traffic to replay for the download runs defined in `settings`."""

    def __init__(self, traffic_df: DataFrame, settings: DataFrame):
        self._settings = settings.withColumn("is_valid", F.expr(_VALID_SETTINGS))
        self._runs = self._settings.filter("is_valid")
        self._traffic = traffic_df.withColumnRenamed("exchange_id", "response_id")
        next_url = F.expr(
            f"nvl2({link_sql('next')}, coalesce({link_sql('next')}.href, ''), NULL)"
        )
        usable_df = geojson.parse_responses(self._traffic).filter("usable")
        self._answers = materialize(
            usable_df.select(
                request_key(F.col("url")).alias("request"),
                request_key(next_url).alias("following"),
                "response_id",
                "elapsed_ms",
            )
            # Timeouts are whole seconds with few distinct values, so the explode stays small.
            .withColumn(
                "timeouts", self._runs.select(F.collect_set("timeout_seconds")).scalar()
            )
            .withColumn("timeout_seconds", F.explode("timeouts"))
            .filter("elapsed_ms <= 1000L * timeout_seconds")
            .groupBy(*_REQUEST_KEYS)
            .agg(F.expr("max(struct(response_id, following)) AS latest"))
            .select(*_REQUEST_KEYS, "latest.*")
        )

    def lookup_pages(self) -> DataFrame:
        """Return the `pages` of the site list and code collections for every valid run."""
        urls_sql = (
            f"stack(3, '{codes.SITES}', sites_url, '{codes.PARAMETER_CODES}', parameter_codes_url,"
            f" '{codes.STATISTIC_CODES}', statistic_codes_url) AS (collection, url)"
        )
        return self.pages(
            self._runs.selectExpr(RUN_ID, "timeout_seconds", "1L AS batch_no", urls_sql)
        )

    def sites(self, pages_df: DataFrame) -> DataFrame:
        """Return listings, with `page_no` and `feature_index`, for runs with a complete site list."""
        site_pages_df = _drop_interrupted_runs(
            pages_df.filter(F.col("collection") == codes.SITES)
        )
        listings_df = geojson.extract_sites(
            self._parsed(site_pages_df, geojson.SITE_PROPERTIES_TYPE)
        )
        return join_on(
            site_pages_df, listings_df.select("list_position.*", "*"), ["response_id"]
        ).select(RUN_ID, "page_no", "feature_index", "feature_id", *SITE_PROPERTIES)

    def daily_pages(self, lookup_pages_df: DataFrame) -> DataFrame:
        """Return the `pages` of daily values for runs that completed all three lookups.

        Each run's distinct site IDs are batched in site list order. The batch's IDs and the run's
        time range override the corresponding query parameters in the run's URL.
        """
        listings_df = identified_listings(
            self.sites(_drop_interrupted_runs(lookup_pages_df))
        )
        site_ids_df = listings_df.groupBy(RUN_ID, "site_id").agg(
            F.expr("min(struct(page_no, feature_index)) at")
        )
        ranked_df = SkewSafeWindow([RUN_ID], ["at"]).apply(materialize(site_ids_df))
        batches_df = (
            join_on(ranked_df, self._runs, [RUN_ID])
            .withColumn("batch_no", F.expr("(position - 1) DIV batch_size + 1"))
            .withColumn("time", format_time_range("run_at", F.col("window_days")))
            .groupBy(RUN_ID, "timeout_seconds", "batch_no", "daily_url", "time")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(position, site_id))).site_id AS ids"
                )
            )
        )
        query_params = {SITE_ID: F.array_join("ids", ","), "time": F.col("time")}
        url = with_parameters(F.col("daily_url"), **query_params)
        return self.pages(
            batches_df.withColumns({"collection": F.lit(codes.DAILY), "url": url})
        )

    def observations(self, daily_pages_df: DataFrame) -> DataFrame:
        """Return raw observations and their download position for runs that received every page."""
        pages_df = _drop_interrupted_runs(daily_pages_df).select(
            RUN_ID, "batch_no", "page_no", "response_id"
        )
        raw_df = geojson.observation_rows(
            self._parsed(pages_df, geojson.OBSERVATION_PROPERTIES_TYPE), "response_id"
        )
        return join_on(pages_df, raw_df, ["response_id"]).drop("response_id")

    def outcomes(self, pages_df: DataFrame) -> DataFrame:
        """Return each run's `outcome`, number of `pages` received, and failed request, if any."""
        totals_df = pages_df.groupBy(RUN_ID).agg(
            F.expr("count(response_id) AS pages"),
            F.expr("min(request) FILTER (WHERE breaks_off) AS failed_request"),
            F.expr(f"bool_or(collection = '{codes.DAILY}') AS has_sites"),
        )
        return join_on(self._settings, totals_df, [RUN_ID], "left").selectExpr(
            RUN_ID,
            "CASE WHEN NOT is_valid THEN 'invalid_settings' WHEN failed_request IS NOT NULL THEN"
            " 'failed' WHEN has_sites THEN 'complete' ELSE 'no_sites' END AS outcome",
            "coalesce(pages, 0) AS pages",
            "failed_request",
        )

    def pages(self, requests_df: DataFrame) -> DataFrame:
        """Paginate from each request's `url`, returning one row per page with its `response_id`.

        `breaks_off` flags a last page that has no response or links back to a visited page.
        """
        initial_df = materialize(
            requests_df.withColumn("first_request", request_key(F.col("url")))
        )
        visited_df = self._follow_links(initial_df.select(*_PAGINATION_KEYS).distinct())
        last_page_df = visited_df.groupBy(*_PAGINATION_KEYS).agg(
            F.expr("max(page_no) AS last_page")
        )
        pages_df = join_on(
            join_on(visited_df, last_page_df, _PAGINATION_KEYS),
            self._answers,
            _REQUEST_KEYS,
            "left",
        )
        is_incomplete = "response_id IS NULL OR following IS NOT NULL"
        return materialize(
            join_on(initial_df, pages_df, _PAGINATION_KEYS).selectExpr(
                *(
                    RUN_ID,
                    "collection",
                    "batch_no",
                    "page_no",
                    "request",
                    "response_id",
                ),
                f"page_no = last_page AND ({is_incomplete}) AS breaks_off",
            )
        )

    def _follow_links(self, initial_df: DataFrame) -> DataFrame:
        """Find all requests reachable from the initial requests through `next` links.

        Uses pointer jumping, so each iteration doubles the number of pages covered.
        """
        spark = initial_df.sparkSession
        visited_store = ScratchSpace(spark)
        jump_store = ScratchSpace(spark)
        visited_df = initial_df.selectExpr(
            *_PAGINATION_KEYS, "first_request AS request", "1 AS page_no"
        )
        jumps_df = self._answers.filter("following IS NOT NULL").drop("response_id")
        visited_count, stride = visited_df.count(), 1
        while True:
            next_pages_df = join_on(visited_df, jumps_df, _REQUEST_KEYS).selectExpr(
                *_PAGINATION_KEYS, "following", f"page_no + {stride}"
            )
            by_request = visited_df.union(next_pages_df).groupBy(
                *_PAGINATION_KEYS, "request"
            )
            visited_df = visited_store.replace(
                by_request.agg(F.expr("min(page_no) AS page_no"))
            )
            prev_count = visited_count
            visited_count = visited_df.count()
            stride = 2 * stride
            if visited_count == prev_count:
                return visited_df
            first_jump_df = jumps_df.toDF("timeout_seconds", "origin", "request")
            doubled_df = (
                join_on(first_jump_df, jumps_df, _REQUEST_KEYS)
                .drop("request")
                .toDF(*jumps_df.columns)
            )
            jumps_df = jump_store.replace(doubled_df)

    def _parsed(self, pages_df: DataFrame, properties_type: str) -> DataFrame:
        """Parse each response referenced by `pages_df` once, even if several runs share it."""
        responses_df = self._traffic.join(
            pages_df.select("response_id"), "response_id", "left_semi"
        )
        return geojson.parse_responses(responses_df, properties_type)


def _drop_interrupted_runs(pages_df: DataFrame) -> DataFrame:
    return join_on(
        pages_df, pages_df.filter("breaks_off").select(RUN_ID), [RUN_ID], "left_anti"
    )
