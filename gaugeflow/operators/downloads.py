"""Derive received data, pending requests and changes between runs from the download log.

A run is identified by its timestamp, `run_at`. It makes paginated requests for each site batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.codes import TRAILING_DAYS
from gaugeflow.functions.dates import format_time_range
from gaugeflow.functions.documents import json_string
from gaugeflow.functions.urls import request_key
from gaugeflow.operators.cleaning import cast_observations
from gaugeflow.operators.joins import join_on
from gaugeflow.operators.requests import in_trailing_days
from gaugeflow.operators.revisions import reading_versions
from gaugeflow.schemas import READING_KEY, SERIES_ID
from gaugeflow.sources import geojson
from gaugeflow.sources.folders import materialize

# Sort key for an observation's position in the log; later deliveries sort higher.
DELIVERY_ORDER = ("response_id", "feature_index")

_BATCH_KEYS = ("run_at", "batch_no")
_FEATURE_COUNT = "coalesce(array_size(features), 0)"

# Matches the query string of any page after a collection's first.
_LATER_PAGE_PATTERN = r"(?i)[?&](cursor=[^&]|(offset|startindex)=0*[1-9])"


def extract_observations(responses: DataFrame) -> DataFrame:
    """Extract raw observations from usable responses, with their run and delivery order."""
    parsed = geojson.parse_responses(responses, geojson.OBSERVATION_PROPERTIES_TYPE)
    return geojson.observation_rows(parsed, "run_at", "response_id")


def latest_run_time(responses: DataFrame) -> Column:
    """Return the latest run's timestamp as a scalar subquery."""
    return responses.select(F.max("run_at")).scalar()


def drop_superseded_attempts(attempts: DataFrame) -> DataFrame:
    """Keep the latest usable attempt and all unusable attempts for an unpaginated collection."""
    flagged = geojson.mark_usable(attempts)
    last_usable_id = flagged.filter("usable").select(F.max("response_id")).scalar()
    return flagged.filter(
        ~F.col("usable") | (F.col("response_id") == last_usable_id)
    ).drop("usable")


def run_totals(parsed: DataFrame) -> DataFrame:
    """Return one row per run with its totals and the `response_id` of its first usable response.

    `whole` is true if each of the run's batches has a features array on every page up to the last.
    Features are counted because a body's `numberReturned` may be wrong. Counting only their ids
    lets column pruning skip their properties when reading a stored log.
    """
    pages = parsed.withColumn("features", F.array_size("features.id"))
    valid_page_no = "if(features IS NOT NULL AND page_no >= 1, page_no, NULL)"
    last_page = f"max(struct({valid_page_no} AS page, response_id, {link_sql('next')} IS NULL AS ends))"
    is_complete = f"coalesce({last_page}.ends AND {last_page}.page = size(collect_set({valid_page_no})), false)"
    batch_totals = pages.groupBy(*_BATCH_KEYS).agg(
        F.expr("max(batch_size) AS batch_size"),
        F.expr("sum(coalesce(features, 0)) AS features"),
        F.expr("count_if(NOT usable) AS failed"),
        F.expr(
            "min(struct(batch_no, page_no, response_id)) FILTER (WHERE usable) AS first_usable"
        ),
        F.expr(f"{is_complete} AS whole"),
    )
    return batch_totals.groupBy("run_at").agg(
        F.expr("count(batch_no) AS batches"),
        F.expr("max(batch_size) AS batch_size"),
        F.expr("sum(features) AS total_features"),
        F.expr("sum(failed) AS failed_responses"),
        F.expr("min(first_usable).response_id AS response_id"),
        F.expr("bool_and(whole) AS whole"),
    )


def run_manifests(
    responses: DataFrame, runs: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Return one row per run with its totals and the `envelope` of its first usable response.

    `runs` is the output of `run_totals`, precomputed because it is used twice. Only the response
    body that supplies each run's envelope is parsed again.
    """
    body_fields = F.from_json("body", "map<string,variant>")
    metadata = F.from_json("body", "type variant, timeStamp variant")
    envelopes = responses.join(runs, "response_id", "left_semi").select(
        "response_id",
        json_string(metadata["type"]).alias("envelope_type"),
        json_string(metadata["timeStamp"]).alias("envelope_timestamp"),
        F.map_filter(body_fields, lambda name, _: name != "features").alias("envelope"),
    )
    return runs.join(envelopes, "response_id", "left").select(
        "run_at",
        "batches",
        "batch_size",
        "total_features",
        F.expr("total_features AS number_returned"),
        "failed_responses",
        format_time_range("run_at", days).alias("time_range"),
        "envelope_type",
        "envelope_timestamp",
        "envelope",
    )


def page_log(parsed: DataFrame) -> DataFrame:
    """Reduce a parsed log to page metadata, including the feature count and next-page link."""
    return parsed.selectExpr(
        *_BATCH_KEYS,
        "page_no",
        "response_id",
        "usable",
        f"{_FEATURE_COUNT} AS feature_count",
        f"{link_sql('next')} AS next_link",
    )


def link_sql(relation: str) -> str:
    """Build SQL for a parsed response's first link with the given relation, or null if absent."""
    return f"get(filter(links, link -> link.rel = '{relation}'), 0)"


def has_all_numbered_pages(runs: DataFrame) -> bool:
    """Return whether the `run_totals` output is non-empty and every run has all of its pages."""
    return {run.whole for run in runs.select("whole").collect()} == {True}


def has_all_linked_pages(parsed: DataFrame) -> bool:
    """Return whether a parsed log without page numbers has a first page and every `next` page.

    Pages are identified by their `self` links. If those don't distinguish the pages, fall back to
    checking that there is a first page and that the last page received has no `next` link.
    """
    pages = materialize(
        parsed.filter("features IS NOT NULL").select(
            "response_id",
            request_key(F.expr(f"{link_sql('self')}.href")).alias("own"),
            request_key(F.expr(f"{link_sql('next')}.href")).alias("following"),
            F.expr(f"{link_sql('prev')} IS NULL AS opens"),
            F.expr(f"{link_sql('next')} IS NULL AS ends"),
        )
    )
    is_first = F.col("opens") & ~F.coalesce(
        F.col("own").rlike(_LATER_PAGE_PATTERN), F.lit(False)
    )
    has_first, has_last, latest_is_last_page, has_distinct_self_links = pages.select(
        F.bool_or(is_first),
        F.bool_or("ends"),
        F.max_by("ends", "response_id"),
        F.min("own") != F.max("own"),
    ).first()
    if not (has_first and has_last and has_distinct_self_links):
        return bool(has_first and latest_is_last_page)
    expected_pages = pages.filter("NOT ends").selectExpr("following AS own")
    return expected_pages.join(pages, "own", "left_anti").isEmpty()


def batch_progress(pages: DataFrame) -> DataFrame:
    """Compute pagination progress for every combination of run and batch in a `page_log`.

    Each batch is traversed from page 1 until a page is missing or was fetched with no `next` link.
    """
    fetched_pages = (
        pages.filter("usable AND page_no >= 1")
        .groupBy(*_BATCH_KEYS, F.expr("bigint(page_no) AS page"))
        .agg(F.expr("max_by(struct(feature_count, next_link), response_id) AS last"))
        .select(*_BATCH_KEYS, "page", "last.*")
    )
    # This array has one element per run; it doesn't grow with site count or data volume.
    all_runs = pages.select(F.collect_set("run_at")).scalar()
    batch_runs = pages.select("batch_no").distinct().withColumn("runs", all_runs)
    expected_pages = batch_runs.selectExpr(
        "explode(runs) AS run_at", "batch_no", "1L AS page", "string(NULL) AS url"
    ).union(
        fetched_pages.filter("next_link IS NOT NULL").selectExpr(
            *_BATCH_KEYS, "page + 1", "next_link.href"
        )
    )
    stop_pages = (
        expected_pages.join(fetched_pages, [*_BATCH_KEYS, "page"], "left")
        .filter("next_link IS NULL")
        .groupBy(*_BATCH_KEYS)
        .agg(
            F.expr(
                "min(struct(page, feature_count IS NOT NULL AS complete, url)) AS stop"
            )
        )
    )
    fetched_totals = (
        join_on(fetched_pages, stop_pages, _BATCH_KEYS)
        .filter("page <= stop.page")
        .groupBy(*_BATCH_KEYS)
        .agg(
            F.expr("count(*) AS pages_done"),
            F.expr("sum(feature_count) AS features_done"),
        )
    )
    attempts = pages.groupBy(*_BATCH_KEYS).agg(F.expr("count(*) AS attempts"))
    state = (
        "if(stop.complete, 'complete', nvl2(attempts, 'interrupted', 'not_started'))"
    )
    return join_on(
        join_on(stop_pages, fetched_totals, _BATCH_KEYS, "left"),
        attempts,
        _BATCH_KEYS,
        "left",
    ).selectExpr(
        *_BATCH_KEYS,
        f"{state} AS state",
        "int(if(stop.complete, NULL, stop.page)) AS next_page",
        "coalesce(pages_done, 0) AS pages_done",
        "coalesce(features_done, 0) AS features_done",
        "if(stop.complete, NULL, stop.url) AS next_url",
    )


def pending_requests(progress: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Return each incomplete batch's next page, with its URL if known and its run's time range."""
    return progress.filter("state <> 'complete'").select(
        *_BATCH_KEYS,
        "next_page",
        "next_url",
        format_time_range("run_at", days).alias("time_range"),
    )


def complete_batch_observations(
    parsed: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Return complete batches' typed observations with a series id, in the requested time range."""
    complete_batches = batch_progress(page_log(parsed)).filter("state = 'complete'")
    observations = join_on(
        geojson.observation_rows(parsed, *_BATCH_KEYS),
        complete_batches,
        _BATCH_KEYS,
        "left_semi",
    )
    in_requested_range = in_trailing_days(F.col("time"), F.col("run_at"), days)
    return reading_versions(cast_observations(observations)).filter(in_requested_range)


def replace_window(
    existing: DataFrame, updates: DataFrame, in_window: Column
) -> DataFrame:
    """For each series in `updates`, replace its existing rows in the window with the new rows."""
    updated_series = updates.selectExpr(f"{SERIES_ID} AS renewed_series").distinct()
    is_stale = F.expr(f"{SERIES_ID} <=> renewed_series") & in_window
    return existing.join(updated_series, is_stale, "left_anti").unionByName(updates)


def compare_runs(responses: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Diff the readings of the first and latest runs over the time range that both requested."""
    first_and_latest = responses.withColumns(
        {
            "old_run": responses.select(F.min("run_at")).scalar(),
            "new_run": latest_run_time(responses),
        }
    ).filter("run_at IN (old_run, new_run)")
    parsed = geojson.parse_responses(
        first_and_latest, geojson.OBSERVATION_PROPERTIES_TYPE
    )
    observations = geojson.observation_rows(
        parsed, "run_at", "old_run", "new_run", "response_id"
    )
    versions = reading_versions(cast_observations(observations))
    for run_column in ("old_run", "new_run"):
        versions = versions.filter(
            in_trailing_days(F.col("time"), F.col(run_column), days)
        )

    latest_version = (
        f"max_by(struct(value, approval_status), struct({', '.join(DELIVERY_ORDER)}))"
    )
    comparison = versions.groupBy(*READING_KEY).agg(
        F.expr(f"{latest_version} FILTER (WHERE run_at = old_run) AS old"),
        F.expr(f"{latest_version} FILTER (WHERE run_at = new_run) AS new"),
    )
    return comparison.filter("NOT old <=> new").selectExpr(
        *READING_KEY,
        "nvl2(old, nvl2(new, 'revised', 'removed'), 'added') AS change",
        "old.value AS old_value",
        "new.value AS new_value",
        "old.approval_status AS old_status",
        "new.approval_status AS new_status",
    )
