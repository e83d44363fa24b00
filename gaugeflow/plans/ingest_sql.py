"""DuckDB SQL equivalents of the ingest jobs."""

from gaugeflow.plans.cleaning_sql import parse_timestamp_ntz, cast_observations, to_utc
from gaugeflow.schemas import OBSERVATION_COLUMNS, SITE_DETAIL_COLUMNS

_SITE_DETAIL_COLUMNS = ", ".join(SITE_DETAIL_COLUMNS)
SITE_ID = "coalesce(nullif(id, ''), nullif(feature_id, ''))"


def _parse_response_bodies(table: str) -> str:
    return f"""
SELECT * EXCLUDE (body, document), CASE WHEN json_type(document) = 'OBJECT' THEN document END AS doc
FROM (SELECT *, try_cast(CASE WHEN http_status = 200 THEN body END AS JSON) AS document FROM {table})
"""


def _extract_json_array(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'ARRAY' THEN (doc -> '$.{field}[*]') END"


def _explode_features(table: str) -> str:
    return f"""
SELECT * EXCLUDE (items), unnest(items) AS feature,
    (generate_subscripts(items, 1) - 1)::INT AS feature_index
FROM (SELECT * EXCLUDE (doc), {_extract_json_array("features")} AS items FROM ({_parse_response_bodies(table)}))"""


def _select_properties(*names: str) -> str:
    return ", ".join(f"feature ->> '$.properties.{name}' AS {name}" for name in names)


def _leaves(table: str) -> str:
    return f"""
WITH RECURSIVE nodes(response_id, feature_index, path, node) AS (
    SELECT response_id, feature_index, []::VARCHAR[], feature -> '$.properties'
    FROM ({_explode_features(table)})
    UNION ALL
    SELECT response_id, feature_index, list_append(path, unnest(json_keys(node))),
        unnest(node -> '$.*')
    FROM nodes WHERE json_type(node) = 'OBJECT')
SELECT response_id, feature_index, array_to_string(path, '.') AS property, node,
    CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
FROM nodes WHERE len(path) > 0 AND json_type(node) <> 'OBJECT'"""


def _latest_usable_response_id(collection: str) -> str:
    return f"""(SELECT max(response_id) FROM ({_parse_response_bodies("code_responses")})
        WHERE collection_name = '{collection}' AND doc IS NOT NULL)"""


def select_downloaded_codes(collection: str, label_column: str) -> str:
    return f"""SELECT {_select_properties("id", label_column)} FROM ({_explode_features("code_responses")})
        WHERE response_id = {_latest_usable_response_id(collection)}"""


def time_range(run_at: str) -> str:
    return f"""strftime({to_utc(run_at)} - INTERVAL 90 DAY, '%Y-%m-%dT%H:%M:%SZ')
        || '/' || strftime({to_utc(run_at)}, '%Y-%m-%dT%H:%M:%SZ')"""


SITE_COLLECTION = f"""
SELECT response_id, feature_index, feature ->> '$.id' AS feature_id,
    {_select_properties("id", *SITE_DETAIL_COLUMNS)},
    try_cast(feature ->> '$.properties.drainage_area' AS DOUBLE) AS drainage_area,
    {_select_properties("remarks")}
FROM ({_explode_features("site_responses")})"""

LOAD_SITE_RESPONSES = (
    f"SELECT * EXCLUDE (drainage_area, remarks) FROM ({SITE_COLLECTION})"
)

LOAD_DAILY_RESPONSES = f"""
SELECT response_id, feature_index, run_at,
    {_select_properties("id", "time_series_id", "monitoring_location_id", "parameter_code", "statistic_id")},
    {_select_properties("time", "value", "unit_of_measure", "approval_status")},
    CASE WHEN json_type(feature, '$.properties.qualifier') = 'ARRAY'
        AND list_has_all(['VARCHAR', 'NULL'], json_type(feature, '$.properties.qualifier[*]'))
        THEN (feature -> '$.properties.qualifier')::VARCHAR[] END AS qualifier,
    {_select_properties("last_modified")}
FROM ({_explode_features("daily_responses")})"""

STORE_LATEST_DOWNLOAD = f"""
SELECT r.batch_no, o.* EXCLUDE (run_at)
FROM ({LOAD_DAILY_RESPONSES}) o JOIN daily_responses r USING (response_id)
WHERE r.run_at = (SELECT max(run_at) FROM daily_responses)"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM f.{c} THEN '{c}' END"
    for c in sorted(SITE_DETAIL_COLUMNS)
)
_MERGED_COLUMN_EXPRS = ", ".join(
    f"if(f.site_id IS NULL, s.{c}, f.{c}) AS {c}" for c in SITE_DETAIL_COLUMNS
)

MERGE_SITE_LIST = f"""
WITH s AS (
    SELECT {SITE_ID} AS site_id, {_SITE_DETAIL_COLUMNS} FROM monitoring_locations WHERE site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY list_position) = 1),
f AS (
    SELECT {SITE_ID} AS site_id, {_SITE_DETAIL_COLUMNS} FROM ({LOAD_SITE_RESPONSES}) WHERE site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY response_id, feature_index) = 1)
SELECT coalesce(s.site_id, f.site_id) AS site_id,
    CASE WHEN s.site_id IS NULL THEN 'added' WHEN f.site_id IS NULL THEN 'retired'
        WHEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) = '' THEN 'unchanged' ELSE 'changed' END AS action,
    CASE WHEN action = 'changed' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns, {_MERGED_COLUMN_EXPRS}
FROM s FULL JOIN f ON s.site_id = f.site_id"""

SITE_ALIAS_GROUPS = f"""
WITH RECURSIVE listings AS (
    SELECT {SITE_ID} AS site_id, nullif(monitoring_location_name, '') AS name
    FROM monitoring_locations WHERE site_id IS NOT NULL),
reach(site_id, other) AS (
    SELECT site_id, site_id FROM listings
    UNION
    SELECT r.site_id, b.site_id
    FROM reach r JOIN listings a ON r.other = a.site_id JOIN listings b ON a.name = b.name)
SELECT r.site_id, min(other) AS group_id, count(DISTINCT other) AS group_sites,
    count(DISTINCT name) AS group_names
FROM reach r JOIN listings l ON r.other = l.site_id GROUP BY r.site_id"""

REFRESH_CODE_LOOKUPS = f"""
SELECT 'parameter-codes' AS collection_name, id, parameter_name AS label, 'downloaded' AS origin
FROM ({select_downloaded_codes("parameter-codes", "parameter_name")})
UNION SELECT 'parameter-codes', id, parameter_name, 'stored' FROM parameter_codes
    WHERE {_latest_usable_response_id("parameter-codes")} IS NULL
UNION SELECT 'statistic-codes', id, statistic_description, 'stored' FROM statistic_codes"""

SITE_BATCHES = f"""
SELECT site_id, row_number() OVER (ORDER BY min(list_position)) AS position,
    (position - 1) // 25 + 1 AS batch_no
FROM (SELECT {SITE_ID} AS site_id, list_position FROM monitoring_locations)
WHERE site_id IS NOT NULL GROUP BY site_id"""

PLAN_DAILY_REQUESTS = f"""
SELECT batch_no, count(*)::INT AS site_count, string_agg(site_id, ',' ORDER BY position) site_ids,
    '2024-07-02T00:00:00Z/2024-09-30T00:00:00Z' AS time_range
FROM ({SITE_BATCHES}) GROUP BY batch_no"""

TRAILING_OBSERVATIONS = f"""
FROM daily_values
WHERE {parse_timestamp_ntz("time")} BETWEEN TIMESTAMP '2024-07-02' AND TIMESTAMP '2024-09-30'"""

FETCH_DAILY_VALUES = f"""
SELECT b.batch_no, o.*
FROM ({TRAILING_OBSERVATIONS}) o JOIN ({SITE_BATCHES}) b ON o.monitoring_location_id = b.site_id"""

INGEST_MANIFEST = f"""
WITH runs AS (
    SELECT run_at, count(DISTINCT batch_no) AS batches, max(batch_size) AS batch_size,
        coalesce(sum(len({_extract_json_array("features")})), 0)::BIGINT AS total_features,
        total_features AS number_returned, count(*) - count(doc) AS failed_responses,
        {time_range("run_at")} AS time_range,
        first(doc ORDER BY batch_no, page_no, response_id) FILTER (doc IS NOT NULL) AS head
    FROM ({_parse_response_bodies("daily_responses")}) GROUP BY run_at)
SELECT * EXCLUDE (head),
    if(json_type(head, '$.type') = 'VARCHAR', head ->> '$.type', NULL) AS envelope_type,
    if(json_type(head, '$.timeStamp') = 'VARCHAR', head ->> '$.timeStamp', NULL) envelope_timestamp
FROM runs"""

RESUME_STOPPED_DOWNLOAD = f"""
WITH RECURSIVE done AS (
    SELECT run_at, batch_no, page_no, coalesce(len({_extract_json_array("features")}), 0) AS features,
        coalesce(len(list_filter({_extract_json_array("links")}, lambda l: (l ->> '$.rel') = 'next')), 0) > 0
            AS has_next
    FROM ({_parse_response_bodies("daily_responses")}) WHERE doc IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY run_at, batch_no, page_no)),
walk(run_at, batch_no, pages_done, features_done, goes_on) AS (
    SELECT run_at, batch_no, 0::BIGINT, 0::BIGINT, true
    FROM (SELECT DISTINCT run_at FROM daily_responses),
        (SELECT DISTINCT batch_no FROM daily_responses)
    UNION ALL
    SELECT w.run_at, w.batch_no, pages_done + 1, features_done + features, has_next
    FROM walk w JOIN done d
        ON (d.run_at, d.batch_no) = (w.run_at, w.batch_no) AND d.page_no = pages_done + 1
    WHERE goes_on)
SELECT run_at, batch_no,
    CASE WHEN NOT goes_on THEN 'complete'
        WHEN EXISTS (FROM daily_responses r WHERE r.run_at = w.run_at AND r.batch_no = w.batch_no)
        THEN 'interrupted' ELSE 'not_started' END AS state,
    if(goes_on, pages_done + 1, NULL)::INT AS next_page, pages_done, features_done
FROM walk w QUALIFY pages_done = max(pages_done) OVER (PARTITION BY run_at, batch_no)"""

COMPARE_DOWNLOAD_RUNS = f"""
WITH runs AS (SELECT min(run_at) AS old_run, max(run_at) AS new_run FROM daily_responses),
readings AS (
    SELECT *, time::DATE AS day FROM ({cast_observations(LOAD_DAILY_RESPONSES)}), runs
    WHERE time_series_id IS NOT NULL
        AND time BETWEEN {to_utc("new_run")} - INTERVAL 90 DAY AND {to_utc("old_run")}
    QUALIFY row_number() OVER (
        PARTITION BY run_at, time_series_id, day ORDER BY response_id DESC, feature_index DESC) = 1)
SELECT time_series_id, day,
    CASE WHEN o.run_at IS NULL THEN 'added' WHEN n.run_at IS NULL THEN 'removed'
        ELSE 'revised' END AS change,
    o.value AS old_value, n.value AS new_value,
    o.approval_status AS old_status, n.approval_status AS new_status
FROM (FROM readings WHERE run_at = old_run) o
FULL JOIN (FROM readings WHERE run_at = new_run) n USING (time_series_id, day)
WHERE change <> 'revised' OR old_value IS DISTINCT FROM new_value
    OR old_status IS DISTINCT FROM new_status"""


def _flatten_properties(table: str) -> str:
    return f"""
SELECT response_id, feature_index, property, json_type,
    CASE WHEN json_type IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE WHEN json_type = 'number' THEN try_cast(node AS DOUBLE) END AS number_value,
    CASE WHEN json_type = 'array' THEN json_array_length(node)::INT END AS item_count
FROM ({_leaves(table)})"""


FLATTEN_UNKNOWN_PROPERTIES = _flatten_properties("site_responses")

JOIN_DELIVERED_PROPERTIES = f"""
SELECT response_id, feature_index, o.id, monitoring_location_id, time, value, list_position,
    monitoring_location_name, property, json_type, text_value, number_value, item_count
FROM ({LOAD_DAILY_RESPONSES}) o
LEFT JOIN (FROM ({_flatten_properties("daily_responses")}) WHERE property NOT IN {OBSERVATION_COLUMNS})
    USING (response_id, feature_index)
LEFT JOIN monitoring_locations s ON o.monitoring_location_id IS NOT DISTINCT FROM s.id"""

PROPERTY_DRIFT_BY_RUN = f"""
WITH totals AS (
    SELECT run_at, count(*) AS run_features FROM ({_explode_features("daily_responses")}) GROUP BY run_at)
SELECT run_at, property, json_type,
    count(DISTINCT (response_id, feature_index)) AS feature_count, run_features,
    run_at = min(run_at) OVER (PARTITION BY property, json_type) AS is_new
FROM ({_leaves("daily_responses")}) JOIN daily_responses USING (response_id)
JOIN totals USING (run_at)
GROUP BY run_at, property, json_type, run_features"""
