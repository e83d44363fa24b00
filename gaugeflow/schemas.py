"""Column lists and schemas for the input and output tables."""

SITE_ID = "monitoring_location_id"
SITE_NAME = "monitoring_location_name"
SERIES_ID = "time_series_id"

# A reading is keyed by series and day; the API may return multiple versions of it.
READING_KEY = (SERIES_ID, "day")

# Join keys from observations to the lookup tables.
LOOKUP_KEYS = (SITE_ID, "parameter_code", "statistic_id")

OBSERVATION_COLUMNS = (
    "id",
    "time_series_id",
    "monitoring_location_id",
    "parameter_code",
    "statistic_id",
    "time",
    "value",
    "unit_of_measure",
    "approval_status",
    "qualifier",
    "last_modified",
)

# Site columns used to enrich observations.
SITE_DETAIL_COLUMNS = (
    "agency_name",
    "monitoring_location_name",
    "country_name",
    "state_name",
    "county_name",
    "site_type",
)
SITE_PROPERTIES = ("id", *SITE_DETAIL_COLUMNS, "drainage_area", "remarks")

# Output columns of the cleaned dataset, in published order.
CLEANED_COLUMNS = (
    "id",
    "monitoring_location_id",
    "monitoring_location_name",
    "site_type",
    "time",
    "last_modified",
    "parameter_code",
    "parameter_name",
    "value",
    "unit_of_measure",
    "statistic_id",
    "statistic_description",
    "approval_status",
    "agency_name",
    "state_name",
    "county_name",
)
CLEANED_TYPES = {
    "time": "timestamp_ntz",
    "last_modified": "timestamp",
    "value": "double",
}

READING_COLUMNS = (
    *READING_KEY,
    "id",
    *LOOKUP_KEYS,
    "value",
    "unit_of_measure",
    "approval_status",
    "last_modified",
)


def build_ddl(columns, **types: str) -> str:
    """Build a DDL schema string. Columns default to `string` unless overridden in `types`."""
    return ", ".join(f"`{name}` {types.get(name, 'string')}" for name in columns)


SITE_SCHEMA = build_ddl(SITE_PROPERTIES, drainage_area="double")
CLEANED_SCHEMA = build_ddl(CLEANED_COLUMNS, **CLEANED_TYPES)

_RESPONSE_FIELDS_DDL = "fetched_at timestamp, http_status int, body string"

TABLE_SCHEMAS = {
    "daily_values": build_ddl(OBSERVATION_COLUMNS, qualifier="array<string>"),
    "monitoring_locations": f"list_position bigint, feature_id string, {SITE_SCHEMA}",
    "parameter_codes": build_ddl(
        ["id", "parameter_name", "unit_of_measure", "parameter_description"]
    ),
    "statistic_codes": build_ddl(["id", "statistic_description"]),
    "daily_responses": (
        "response_id bigint, run_at timestamp, batch_size int, batch_no bigint, page_no int, "
        + _RESPONSE_FIELDS_DDL
    ),
    "site_responses": f"response_id bigint, {_RESPONSE_FIELDS_DDL}",
    "code_responses": f"response_id bigint, collection_name string, {_RESPONSE_FIELDS_DDL}",
    "analysis_requests": (
        "request_id bigint, requested_at timestamp, state_name string, county_name string, "
        "requested_codes array<string>, window_days int"
    ),
    "download_settings": (
        "download_id bigint, run_at timestamp, sites_url string, parameter_codes_url string, "
        "statistic_codes_url string, daily_url string, batch_size int, window_days int, "
        "timeout_seconds int"
    ),
    "service_traffic": (
        "exchange_id bigint, url string, elapsed_ms int, http_status int, body string"
    ),
}
