"""DuckDB SQL equivalents of the profiling and validation jobs."""

from string import ascii_lowercase, ascii_uppercase

from gaugeflow.plans import cleaning_sql
from gaugeflow.plans.cleaning_sql import parse_timestamp_ntz, instant, number
from gaugeflow.plans.ingest_sql import LOAD_DAILY_RESPONSES
from gaugeflow.plans.reports_sql import rounded
from gaugeflow.plans.revisions_sql import SERIES_POINTS
from gaugeflow.schemas import OBSERVATION_COLUMNS, SITE_DETAIL_COLUMNS

_JOINED = cleaning_sql.JOIN_OBSERVATIONS_SITES
_CLEANED = cleaning_sql.CLEAN_OBSERVATIONS


def percent(numerator: str, denominator: str) -> str:
    return rounded(f"{numerator} / nullif({denominator}, 0) * 100")


TABLE_OVERVIEW = f"WITH joined AS ({_JOINED})\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS column_name, {position} AS column_no,"
    f" '{'array<string>' if name == 'qualifier' else 'string'}' AS data_type,"
    f" count(*) AS row_count, count({name}) AS non_null_count FROM joined"
    for position, name in enumerate(
        [*OBSERVATION_COLUMNS, "site_id", *SITE_DETAIL_COLUMNS], start=1
    )
)

MISSING_PROFILE = f"""
SELECT column_name, row_count - non_null_count AS missing_count,
    {percent("missing_count", "row_count")} AS missing_pct,
    (row_number() OVER (ORDER BY non_null_count, column_name))::INT AS missing_rank
FROM ({TABLE_OVERVIEW})"""

PREVIEW_ROWS = f"""
SELECT (row_number() OVER (ORDER BY response_id, feature_index, list_position))::INT AS row_no,
    response_id, feature_index, o.id, monitoring_location_id, monitoring_location_name,
    parameter_code, statistic_id, time, value
FROM ({LOAD_DAILY_RESPONSES}) o
LEFT JOIN monitoring_locations s ON monitoring_location_id IS NOT DISTINCT FROM s.id
QUALIFY row_no <= 5"""

COUNT_DISTINCT_SITES = """
SELECT count(DISTINCT monitoring_location_id) AS unique_sites FROM daily_values"""

SITE_QUALITY = f"""
SELECT *, {percent("missing_value_count", "total_rows")} AS missing_pct,
    {percent("zero_value_count", "total_non_null_obs")} AS zero_pct
FROM (
    SELECT monitoring_location_id, count(*) AS total_rows, count(value) AS total_non_null_obs,
        count(*) FILTER (value IS NULL) AS missing_value_count,
        count(*) FILTER (value = 0) AS zero_value_count
    FROM ({cleaning_sql.cast_observations(_JOINED)}) WHERE monitoring_location_id IS NOT NULL GROUP BY ALL)"""

TOP_ZERO_SITES = f"""
SELECT (row_number() OVER (ORDER BY zero_value_count DESC, monitoring_location_id))::INT zero_rank,
    *
FROM ({SITE_QUALITY}) QUALIFY zero_rank <= 20"""

QUALIFIER_BREAKDOWN = f"""
WITH flagged AS (
    SELECT parameter_code, {number("value")} AS amount,
        count(*) OVER (PARTITION BY parameter_code) AS parameter_rows,
        list_distinct(list_transform(qualifier, lambda q: nullif(translate(
            trim(q, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''))) flags
    FROM daily_values)
SELECT parameter_code, flag, count(*) AS row_count, count(*) - count(amount) AS missing_values,
    count(*) / max(parameter_rows) AS share
FROM (SELECT *, unnest(if(len(flags) > 0, flags, [NULL])) AS flag FROM flagged)
GROUP BY parameter_code, flag"""


def _count_lookup_matches(lookup_name: str, join_key: str, lookup_query: str) -> str:
    return f"""
    SELECT '{lookup_name}' AS lookup, key_value, observations,
        (SELECT count(*) FROM ({lookup_query}) l WHERE l.id IS NOT DISTINCT FROM key_value) AS matches
    FROM (SELECT {join_key} AS key_value, count(*) AS observations FROM daily_values GROUP BY ALL)"""


_PARAMETER_LOOKUP = "SELECT DISTINCT id, parameter_name FROM parameter_codes"
_STATISTIC_LOOKUP = "SELECT DISTINCT id, statistic_description FROM statistic_codes"

LOOKUP_KEY_AUDIT = f"""
SELECT lookup, key_value, if(matches = 0, 'unmatched', 'ambiguous') AS problem, matches,
    observations, if(matches = 0, 0, observations * (matches - 1)) AS extra_rows
FROM ({_count_lookup_matches("site", "monitoring_location_id", "FROM monitoring_locations")}
    UNION ALL {_count_lookup_matches("parameter", "parameter_code", _PARAMETER_LOOKUP)}
    UNION ALL {_count_lookup_matches("statistic", "statistic_id", _STATISTIC_LOOKUP)})
WHERE matches <> 1"""

BLENDED_REPORT_GROUPS = f"""
SELECT monitoring_location_name AS site_name, parameter_name AS parameter, count(*) AS obs,
    count(DISTINCT monitoring_location_id) AS site_ids,
    count(DISTINCT parameter_code) AS parameter_codes, count(DISTINCT statistic_id) AS statistics,
    count(DISTINCT unit_of_measure) AS units,
    coalesce(string_agg(DISTINCT unit_of_measure, '|' ORDER BY unit_of_measure), '') AS unit_list
FROM ({_CLEANED}) WHERE monitoring_location_name IS NOT NULL AND parameter_name IS NOT NULL
GROUP BY monitoring_location_name, parameter_name
HAVING site_ids > 1 OR parameter_codes > 1 OR statistics > 1 OR units > 1"""

_QUARANTINE_REASONS = f"""concat_ws(',',
    if(value IS NULL, 'missing_value', NULL),
    if(value IS NOT NULL AND {number("value")} IS NULL, 'bad_value', NULL),
    if({parse_timestamp_ntz("time")} IS NULL, 'bad_time', NULL),
    if({instant("last_modified")} IS NULL, 'bad_modified', NULL),
    if(monitoring_location_id IN (SELECT id FROM monitoring_locations), NULL, 'unknown_site'),
    if(parameter_code IN (SELECT id FROM parameter_codes), NULL, 'unknown_parameter'),
    if(statistic_id IN (SELECT id FROM statistic_codes), NULL, 'unknown_statistic'))"""

QUARANTINE_BAD_OBSERVATIONS = f"""
FROM (
    SELECT id, monitoring_location_id, parameter_code, statistic_id, time, value, last_modified,
        {_QUARANTINE_REASONS} AS reasons
    FROM daily_values)
WHERE reasons <> ''"""


def _zero_pad_code(column: str, lookup_name: str) -> str:
    return f"""CASE WHEN reasons LIKE '%unknown_{lookup_name}%'
        AND regexp_full_match({column}, '[0-9]{{1,4}}')
        AND lpad({column}, 5, '0') IN (SELECT id FROM {lookup_name}_codes)
        THEN lpad({column}, 5, '0') ELSE {column} END AS {column}"""


def _normalize_text(column: str) -> str:
    return f"translate(trim({column}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


REPAIR_QUARANTINED_OBSERVATIONS = rf"""
SELECT *, nullif({_QUARANTINE_REASONS}, '') AS remaining_reasons, {_QUARANTINE_REASONS} = '' AS released
FROM (
    SELECT * REPLACE (
        coalesce((
            SELECT if(count(DISTINCT l.id) = 1, min(l.id), NULL) FROM monitoring_locations l
            WHERE l.id <> '' AND {_normalize_text("l.id")} = {_normalize_text("q.monitoring_location_id")}
        ), monitoring_location_id) AS monitoring_location_id,
        {_zero_pad_code("parameter_code", "parameter")},
        {_zero_pad_code("statistic_id", "statistic")},
        coalesce(CASE WHEN regexp_full_match(time, '[ \t\r\n]*\d\d/\d\d/\d{{4}}[ \t\r\n]*')
            THEN strftime(try_strptime(time, '%m/%d/%Y'), '%Y-%m-%d') END, time) AS time)
    FROM ({QUARANTINE_BAD_OBSERVATIONS}) q)"""

OUT_OF_RANGE_VALUES = f"""
SELECT id, monitoring_location_id, parameter_code, time, value, finding, limit_value::DOUBLE
    AS limit_value
FROM ({cleaning_sql.TYPED_OBSERVATIONS})
JOIN (VALUES ('00060', 'negative_discharge', 0), ('00010', 'too_cold', -5),
        ('00010', 'too_hot', 45), ('00011', 'too_cold', 23), ('00011', 'too_hot', 113))
    rules(parameter_code, finding, limit_value) USING (parameter_code)
WHERE if(finding = 'too_hot', value > limit_value, value < limit_value)"""

STATISTIC_ORDER_VIOLATIONS = f"""
SELECT monitoring_location_id, parameter_code, day,
    min(value) FILTER (statistic_id = '00002') AS day_min,
    min(value) FILTER (statistic_id = '00003') AS lowest_mean,
    max(value) FILTER (statistic_id = '00003') AS highest_mean,
    max(value) FILTER (statistic_id = '00001') AS day_max
FROM ({SERIES_POINTS}) WHERE monitoring_location_id IS NOT NULL AND parameter_code IS NOT NULL
GROUP BY monitoring_location_id, parameter_code, day
HAVING day_min > day_max OR day_min > lowest_mean OR highest_mean > day_max"""

VALIDATE_CLEANED_DATASET = f"""
SELECT raw_rows, joined_rows, dropped_rows,
    cleaned_rows - joined_rows + dropped_rows AS added_by_lookups, cleaned_rows, null_values,
    null_times, null_modified, unreported_rows, null_values = 0 AS passed,
    null_values + null_times = 0 AS passed_strict
FROM (SELECT count(*) AS raw_rows FROM daily_values),
    (SELECT count(*) AS joined_rows, count(*) - count({number("value")}) AS dropped_rows
    FROM ({_JOINED})),
    (SELECT count(*) AS cleaned_rows, count(*) - count(value) AS null_values,
        count(*) - count(time) AS null_times, count(*) - count(last_modified) AS null_modified,
        count(*) - count(monitoring_location_name || parameter_name) AS unreported_rows
    FROM ({_CLEANED}))"""
