"""Edge-case data for a small monitoring network. All of it, including corruption, is synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

from tests.builders import (
    PARAMETER_CODES,
    STATISTIC_CODES,
    collection,
    create_data_folder,
    day,
    listing,
    observation,
    response,
)

FIRST_DAY, DAYS = date(2024, 5, 1), 165

# Midnight of 8 September 2024 doesn't exist in the test session's time zone (DST gap).
RUN_TIMESTAMPS = [
    datetime(2024, 9, 8, 0, 30, tzinfo=UTC),
    datetime(2024, 9, 20, 6, tzinfo=UTC),
]
RUN_TIMESTAMPS.append(datetime(2024, 10, 1, tzinfo=UTC))

SITE_NAMES = {
    "L1": "ALPHA CREEK, NM",
    "L2": "ALPHA CREEK",
    "L3": ' "RÍO", NM \\ ABOVE, NM\r\nDAM\r ',
    "L4": "ALPHA CREEK, NM",
    "L5": "",
    "L6": None,
    "l1": "\U0001f30a WAVE",
    "Ａ": "Ａ WIDE",
    "": "#BLANK ID",
}
EDGE_CASE_VALUES = [
    None,
    "",
    "Ice",
    "NaN",
    "1,250",
    "12d",
    "0x1p3",
    "１２",
    " 7.5\t",
    "+.5",
    "5.",
    "1E1",
]
EDGE_CASE_VALUES += [
    "-0.0",
    "0.00",
    "-3",
    "-999999",
    "0.125",
    "1.015",
    "45",
    "113",
    "12345678901.25",
]
EDGE_CASE_TIME_TEMPLATES = [
    "{} ",
    "{}T00:30:00",
    "{} 23:59:59.9999999",
    "{}T12:00:00+05:30",
    "{}T24:00:00",
]
EDGE_CASE_TIME_TEMPLATES += ["{}T12:00", "{}Z", "2023-02-29", "01/05/2024", "2024", ""]
EDGE_CASE_QUALIFIERS = [
    [],
    [None],
    ["", " "],
    ["ice", " ICE ", "ESTIMATED"],
    ["é", "É"],
    ['a"b,c'],
]
TIMESTAMP_SUFFIXES = ["Z", "+00:00", "-07:00", "", ".25+02:00", ".1234567", " (local)"]


def _build_observations(rng: random.Random) -> list[dict]:
    baseline = [20 + 15 * math.sin(n / 9) + rng.uniform(0, 5) for n in range(DAYS)]
    rows = []
    for site in [*SITE_NAMES, "L7", "UNLISTED", None]:
        for code in (
            "00060",
            "00010",
            rng.choice(["00011", "00060", "00065", "60", None]),
        ):
            series_key = {"time_series_id": f"{site}/{code}/{rng.randrange(99)}"}
            statistic = rng.choice(["00003"] * 6 + ["00001", "00002"])
            flatline_value = None
            noise = rng.choice([1, 4, 30])
            for day_offset in range(rng.randrange(20), DAYS - rng.randrange(20)):
                if rng.random() < 0.08:
                    flatline_value = (
                        rng.choice([None, None, None, 0, 4]) if noise > 1 else None
                    )
                value = (
                    flatline_value
                    if flatline_value is not None
                    else baseline[day_offset] + rng.uniform(0, noise)
                )
                for _ in range(rng.choice([0] + [1] * 10 + [2, 3])):
                    event_date = day(day_offset, FIRST_DAY)
                    row = observation(
                        site, event_date, f"{value:.2f}", code, statistic_id=statistic
                    )
                    rows.append(_inject_edge_cases(row | series_key, event_date, rng))
    rows += [
        observation("L1", "2024-08-01", "inf", "00065"),
        observation("L2", "2024-08-01", "-Infinity", "00065"),
        observation("L2", "2024-08-02", "+INF", "00065"),
        observation("L3", "2024-08-02", "1e30", "00065"),
        observation("L5", "2024-08-03", "1e999", "00010"),
    ]
    rows += rng.sample(rows, 80) + rows[:1] * 150
    rng.shuffle(rows)
    return rows


def _inject_edge_cases(row: dict, event_date: date, rng: random.Random) -> dict:
    modified_date = event_date + timedelta(days=rng.choice([1, 1, 7, 8, 40]))
    row["id"] = f"{rng.getrandbits(48):012x}"
    row["last_modified"] = (
        f"{modified_date}T00:{rng.choice(['00', '30'])}:00{rng.choice(TIMESTAMP_SUFFIXES)}"
    )
    row["approval_status"] = rng.choice(
        ["Provisional", "Approved", " APPROVED ", "provisional"]
    )
    edge_cases = {
        "value": (0.06, EDGE_CASE_VALUES),
        "time": (
            0.04,
            [
                None,
                *(template.format(event_date) for template in EDGE_CASE_TIME_TEMPLATES),
            ],
        ),
        "qualifier": (0.2, EDGE_CASE_QUALIFIERS),
        "last_modified": (0.05, [None, str(modified_date), "soon"]),
        "unit_of_measure": (0.1, [None, "", "ft³/s"]),
        "approval_status": (0.03, [None, "Approved\t"]),
        "time_series_id": (0.01, [None, ""]),
        "parameter_code": (0.01, [None]),
        "statistic_id": (0.01, [None, "99999"]),
    }
    return row | {
        name: rng.choice(values)
        for name, (p, values) in edge_cases.items()
        if rng.random() < p
    }


def _build_listings() -> list[dict]:
    return [
        *(listing(site, name) for site, name in SITE_NAMES.items()),
        listing(
            "L2", "BETA RIVER, NM", county_name="Oak County", drainage_area=math.nan
        ),
        listing(
            "L3", SITE_NAMES["L3"], remarks='line\n"two"\\', drainage_area=0.1 + 0.2
        ),
        listing("L8", "BETA RIVER, NM", remarks="", state_name=None),
        listing("L8", "GAMMA", remarks="x" * 20_000),
        listing("L9", "GAMMA", drainage_area=math.inf),
        listing("L7", "FEATURE ONLY", id=None, county_name=None),
        listing(None, "NO ID AT ALL", state_name=None),
        listing("007", "LEADING ZEROS", id=""),
        *(listing(f"IDLE{n}", f"IDLE {n // 2}") for n in range(45)),
    ]


def _build_edge_case_bodies(valid_body: str, feature: dict) -> list[str | None]:
    def build_body(features) -> str:
        return json.dumps({"type": 5, "features": features, "links": "none"})

    malformed = [
        1,
        None,
        "text",
        [feature],
        {},
        {"properties": [1]},
        {"id": 17, "properties": "x"},
    ]
    double_encoded = [
        json.dumps(feature),
        {"properties": json.dumps(feature["properties"])},
    ]
    return [
        build_body([*malformed, feature, *double_encoded]),
        build_body(feature),
        build_body(json.dumps([feature])),
        build_body(None),
        " {\r\n} ",
        *(None, "", "[]", "null", '"{}"', "<html>busy</html>", "{'features': []}"),
        *(
            valid_body[:-1],
            valid_body[: len(valid_body) // 2],
            valid_body + "}",
            valid_body + valid_body,
            f"[{valid_body}]",
        ),
    ]


def _build_daily_responses(rows: list[dict], rng: random.Random) -> list[dict]:
    def perturb_row(row: dict) -> dict:
        overrides = [
            {
                "id": f"{rng.getrandbits(48):012x}",
                "value": rng.choice([3, 17.0, "8", None, True]),
            },
            {
                "id": f"{rng.getrandbits(48):012x}",
                "last_modified": "2025-01-01T00:00:00Z",
            },
            {"id": None, "value": "2.5"},
            {"time": "2024-09-25", "value": "9"},
            {"time_series_id": "NEW", "qualifier": rng.choice(["ICE", [1], {"a": 1}])},
            rng.choice([{"a: STRING, b": "x"}, {"a": "x", "b": "x"}]),
            {
                "method": {"code": "m", "probe": {"depth": 1.5}, "none": {}},
                "method.code": "n",
            },
        ]
        return row | (rng.choice(overrides) if rng.random() < 0.3 else {})

    source_rows, responses = rows[:500], []
    for run_at in RUN_TIMESTAMPS:
        for batch_no in (1, 2, 3, 5, 6)[: 2 if run_at == RUN_TIMESTAMPS[1] else None]:
            for page_no in (0, 1, 2, 2, 3, 4):
                page_key = {"run_at": run_at, "batch_no": batch_no, "page_no": page_no}
                page = [perturb_row(row) for row in rng.sample(source_rows, 20)]
                next_url = None if page_no == 3 else "more"
                body = collection(page, next_url, rng.choice([None, 2]), timeStamp="t")
                status = (
                    rng.choice([500, None]) if (batch_no, page_no) == (2, 2) else 200
                )
                responses.append(response(body, http_status=status, **page_key))
    bodies = _build_edge_case_bodies(
        responses[1]["body"], {"properties": source_rows[0]}
    )
    responses += [
        response(body, run_at=RUN_TIMESTAMPS[2], batch_no=n)
        for n, body in enumerate(bodies, start=-20)
    ]
    return [*responses, response("", run_at=RUN_TIMESTAMPS[1] + timedelta(days=1))]


def _build_site_responses(listings: list[dict]) -> list[dict]:
    updated = [
        {k: v for k, v in row.items() if k != "drainage_area"} for row in listings[:-3]
    ]
    updated[0] |= {
        "site_type": None,
        "agency_name": "",
        "deep": {"a": {"b": {"c": {"d": [1, {}]}}}},
    }
    updated[1] |= {
        "Flag": True,
        "flag": None,
        "drainage_area": 12.5,
        "e": {},
        "tiny": 1e-40,
    }
    updated.append(listing(None, "NUMBERED {", feature_id=1234))
    pages = [collection(updated[:20], "more", indent=2), collection(updated[18:])]
    bodies = [
        *pages,
        *_build_edge_case_bodies(pages[1], {"properties": {"id": "EXTRA"}}),
    ]
    return [*map(response, bodies), response(pages[0], http_status=503)]


def _build_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": RUN_TIMESTAMPS[0]
            + timedelta(minutes=30 * rng.choice([-1, 0, -4801, 999, 9999])),
            "state_name": rng.choice(["North"] * 8 + ["north", None]),
            "county_name": rng.choice(["Elm County"] * 5 + ["Oak County", None]),
            "requested_codes": rng.choice(
                [
                    None,
                    [],
                    [None],
                    ["00060"],
                    ["00060", "00010", "00060", None, "x", "00065"],
                ]
            ),
            "window_days": rng.choice(
                [None, 0, 1, 7, 30, 365, -1, 2**31 - 1, -(2**31)]
            ),
        }
        for request_id in range(150)
    ]


def create_edge_case_folder(parent) -> str:
    rng = random.Random(7)
    rows = _build_observations(rng)
    listings = _build_listings()
    parameters = [
        *PARAMETER_CODES,
        *({"id": "00065", "parameter_name": name} for name in ("Stage", "", None)),
        {"id": None, "parameter_name": "Discharge"},
    ]
    statistics = [
        *STATISTIC_CODES,
        {"id": "00001", "statistic_description": "Peak"},
        {},
    ]
    return create_data_folder(
        parent,
        daily_values=rows,
        monitoring_locations=listings,
        parameter_codes=parameters,
        statistic_codes=statistics,
        daily_responses=_build_daily_responses(rows, rng),
        site_responses=_build_site_responses(listings),
        code_responses=[
            response(collection(parameters[:1]), collection_name="parameter-codes"),
            response(collection(parameters[1:]), collection_name="parameter-codes"),
            response(collection(parameters)[:-9], collection_name="parameter-codes"),
            response(
                collection(statistics),
                collection_name="statistic-codes",
                http_status=500,
            ),
        ],
        analysis_requests=_build_requests(rng),
    )
