"""DuckDB reference queries for the cleaning jobs, run against views named after the tables."""

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?"
)
_NUMBER_PATTERN = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))"


def _trim_whitespace(column: str) -> str:
    return f"trim({column}, ' ' || chr(9) || chr(10) || chr(13))"


def number(column: str) -> str:
    trimmed = _trim_whitespace(column)
    return f"CASE WHEN regexp_full_match({trimmed}, '{_NUMBER_PATTERN}') THEN try_cast({trimmed} AS DOUBLE) END"


def parse_timestamp_ntz(column: str) -> str:
    trimmed = _trim_whitespace(column)
    return rf"""CASE WHEN regexp_full_match({trimmed}, '{_TIMESTAMP_PATTERN}') THEN try_cast(
        regexp_extract({trimmed}, '^{_DATE_PATTERN}({_TIME_PATTERN}(\.\d{{1,6}})?)?') AS TIMESTAMP) END"""


def instant(column: str) -> str:
    offset = (
        rf"nullif(regexp_extract({_trim_whitespace(column)}, '[+-]\d\d:\d\d$'), '')"
    )
    return f"try_cast(({parse_timestamp_ntz(column)})::VARCHAR || coalesce({offset}, 'Z') AS TIMESTAMPTZ)"


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def cast_observations(raw_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (qualifier) REPLACE (
    {parse_timestamp_ntz("r.time")} AS time,
    {number("r.value")} AS value,
    {instant("r.last_modified")} AS last_modified)
FROM ({raw_sql}) r"""


def joined(raw_sql: str, sites_sql: str = "FROM monitoring_locations") -> str:
    return f"""
SELECT o.*, s.id AS site_id, s.agency_name, s.monitoring_location_name, s.country_name,
    s.state_name, s.county_name, s.site_type
FROM ({raw_sql}) o LEFT JOIN ({sites_sql}) s ON o.monitoring_location_id IS NOT DISTINCT FROM s.id"""


def join_code_labels(
    joined_sql: str,
    parameters_sql: str = "FROM parameter_codes",
    statistics_sql="FROM statistic_codes",
) -> str:
    return f"""
SELECT o.*, p.parameter_name, s.statistic_description
FROM ({cast_observations(joined_sql)}) o
LEFT JOIN (SELECT DISTINCT id, parameter_name FROM ({parameters_sql})) p
    ON o.parameter_code IS NOT DISTINCT FROM p.id
LEFT JOIN (SELECT DISTINCT id, statistic_description FROM ({statistics_sql})) s
    ON o.statistic_id IS NOT DISTINCT FROM s.id
WHERE o.value IS NOT NULL"""


def cleaned(raw_sql: str) -> str:
    return f"""
SELECT id, monitoring_location_id, monitoring_location_name, site_type, time, last_modified,
    parameter_code, parameter_name, value, unit_of_measure, statistic_id, statistic_description,
    approval_status, agency_name, state_name, county_name
FROM ({join_code_labels(joined(raw_sql))})"""


TYPED_OBSERVATIONS = cast_observations("FROM daily_values")

MEASURED_OBSERVATIONS = f"FROM ({TYPED_OBSERVATIONS}) WHERE value IS NOT NULL"

JOIN_OBSERVATIONS_SITES = joined("FROM daily_values")

CLEAN_OBSERVATIONS = CLEANED_ROWS = cleaned("FROM daily_values")

EXPORT_SITES_CSV = """
SELECT nullif(id, '') AS id, nullif(agency_name, '') AS agency_name,
    nullif(monitoring_location_name, '') AS monitoring_location_name,
    nullif(country_name, '') AS country_name, nullif(state_name, '') AS state_name,
    nullif(county_name, '') AS county_name, nullif(site_type, '') AS site_type,
    CASE WHEN NOT isnan(drainage_area) THEN drainage_area END AS drainage_area,
    nullif(remarks, '') AS remarks
FROM monitoring_locations"""
