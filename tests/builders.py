"""Builders for small input tables. All sites, readings and responses are synthetic test data."""

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeflow.schemas import TABLE_SCHEMAS

RUN_AT = datetime(2024, 10, 3, 6, tzinfo=UTC)

PARAMETER_CODES = [
    {"id": "00060", "parameter_name": "Discharge"},
    {"id": "00060", "parameter_name": "Discharge"},
    {"id": "00010", "parameter_name": "Temperature, water"},
    {"id": "00011", "parameter_name": "Temperature, water"},
]
STATISTIC_CODES = [
    {"id": "00003", "statistic_description": "Mean"},
    {"id": "00001", "statistic_description": "Maximum"},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_NON_PROPERTY_COLUMNS = ("feature_id", "list_position")
_id_counter = itertools.count(1)


def day(offset: int, start: date = date(2024, 1, 1)) -> date:
    return start + timedelta(days=offset)


def observation(
    site="L1", time="2024-01-01", value="1", code="00060", **columns
) -> dict:
    """Build a raw daily mean observation. The id defaults to a unique, increasing value."""
    return {
        "id": f"r{next(_id_counter):08d}",
        "time_series_id": f"{site}-{code}",
        "monitoring_location_id": site,
        "parameter_code": code,
        "statistic_id": "00003",
        "time": time and str(time),
        "value": None if value is None else str(value),
        "unit_of_measure": "ft^3/s" if code == "00060" else "degC",
        "approval_status": "Provisional",
        "qualifier": None,
        "last_modified": "2024-01-05T23:30:00-07:00",
    } | columns


def make_series(
    values, site="L1", code="00060", start=date(2024, 1, 1), **columns
) -> list[dict]:
    """Build one observation per day, skipping days whose value is None."""
    return [
        observation(site, day(offset, start), value, code, **columns)
        for offset, value in enumerate(values)
        if value is not None
    ]


def listing(site, name="A CREEK, NM", **columns) -> dict:
    return {
        "list_position": next(_id_counter),
        "feature_id": site,
        "id": site,
        "agency_name": "Example Agency",
        "monitoring_location_name": name,
        "country_name": "Examplia",
        "state_name": "North",
        "county_name": "Elm County",
        "site_type": "Stream",
    } | columns


def collection(
    rows, next_url: str | None = None, indent: int | None = None, **members
) -> str:
    """Serialize rows as a GeoJSON FeatureCollection with one feature per row."""
    features = [
        {
            "type": "Feature",
            "id": row.get("feature_id", row.get("id")),
            "properties": {
                k: v for k, v in row.items() if k not in _NON_PROPERTY_COLUMNS
            },
            "geometry": {"type": "Point", "coordinates": [1.5, 2.5]},
        }
        for row in rows
    ]
    links = [{"rel": "self", "href": "."}]
    if next_url:
        links.append({"rel": "next", "href": next_url})
    document = {
        "type": "FeatureCollection",
        "features": features,
        "links": links,
    } | members
    return json.dumps(document, indent=indent)


def response(body, **columns) -> dict:
    """Build a row for any of the three response logs, with an increasing response id."""
    return {
        "response_id": next(_id_counter),
        "run_at": RUN_AT,
        "batch_size": 3,
        "batch_no": 1,
        "page_no": 1,
        "fetched_at": RUN_AT,
        "http_status": 200,
        "body": body,
    } | columns


def append_table_file(folder, table: str, rows) -> None:
    """Append rows to a table as a new Parquet file."""
    fields = [
        field.replace("`", "").split() for field in TABLE_SCHEMAS[table].split(", ")
    ]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{next(_id_counter)}.parquet",
    )


def create_data_folder(parent, **tables) -> str:
    """Create a data folder. Omitted tables are empty, except code lookups, which get defaults."""
    folder = Path(parent) / f"data-{next(_id_counter)}"
    tables = {
        "parameter_codes": PARAMETER_CODES,
        "statistic_codes": STATISTIC_CODES,
    } | tables
    for table in TABLE_SCHEMAS:
        append_table_file(folder, table, tables.get(table, []))
    return str(folder)


def read_table_rows(folder, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()
