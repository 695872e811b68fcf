"""Generate a test dataset covering every edge case the schemas allow. All values, including malformed lines, are synthetic."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from flightlens.columns import FLIGHT_TYPES
from tests.rows import FLIGHT_SCHEMA, make_arrow_table

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "hub",
    "HUB ",
    "UNK",
    "__OTHER__",
    "NA",
    "00123",
    "O'K",
    'Q"Q',
    "Ａ",
    "\U0001f6eb",
]
AIRPORTS = [f"A{number:02}" for number in range(80)]
AIRLINES = [f"L{number}" for number in range(70)]
EDGE_CASE_NUMBERS = [
    "",
    "NA",
    '"NaN"',
    "12:30",
    '"1,204"',
    "0005",
    "959.9",
    "-0.9",
    "1e2",
    "+7",
    " 8 ",
    ".5",
    "30.",
    "1e999",
]
EDGE_CASE_NUMBERS += [
    "2147483648",
    "-2147483648",
    "0x1F",
    "1d",
    "Infinity",
    "\t4",
    "٣",
    "1_0",
    " ",
    '"42"',
    "n/a",
    "--1",
]
EDGE_CASE_TEXTS = [
    "",
    "null",
    '"NULL"',
    " NA",
    '"a,b"',
    '"say ""hi"""',
    "007",
    " x ",
    "é",
    "back\\slash",
    '""',
    '""""',
]


def _maybe_edge_case(draw: random.Random, default, edge_cases: list):
    return draw.choice(edge_cases) if draw.random() < 0.08 else default


def _generate_airport(draw: random.Random) -> str | None:
    return _maybe_edge_case(
        draw, "HUB" if draw.random() < 0.35 else draw.choice(AIRPORTS), EDGE_CASE_CODES
    )


def _generate_scheduled_flight(draw: random.Random) -> dict:
    return {
        "year": _maybe_edge_case(
            draw,
            draw.choice([2020, 2021, 2022]),
            [None, 0, 1, 1985, 2100, 9999, INT_MAX],
        ),
        "month": _maybe_edge_case(
            draw, draw.choice([1, 4, 6, 7, 11, 12]), [None, 0, 2, 13, -3, INT_MIN]
        ),
        "day": _maybe_edge_case(
            draw,
            draw.choice([1, 3, 4, 18, 19, 24, 25, 31]),
            [None, 0, 29, 30, 32, INT_MIN],
        ),
        "day_of_week": _maybe_edge_case(
            draw, draw.randint(1, 7), [None, 0, 9, INT_MIN]
        ),
        "airline": _maybe_edge_case(
            draw, draw.choice(AIRLINES[: draw.choice([3, 70])]), EDGE_CASE_CODES
        ),
        "flight_number": _maybe_edge_case(draw, draw.randint(1, 99), [None]),
        "origin_airport": _generate_airport(draw),
        "destination_airport": _generate_airport(draw),
        "scheduled_departure": _maybe_edge_case(
            draw, draw.randint(0, 2359), [None, -5, -130, 2400, INT_MIN, INT_MAX]
        ),
        "scheduled_time": _maybe_edge_case(
            draw, draw.uniform(30, 400), [None, math.nan, 0.0, -12.0]
        ),
        "distance": _maybe_edge_case(
            draw, float(draw.randint(50, 3000)), [None, math.nan, -0.0, 0.0]
        ),
    }


def _generate_flights(draw: random.Random) -> list:
    rows = []
    for index in range(1500):
        flight = _generate_scheduled_flight(draw) | {
            "tail_number": _maybe_edge_case(
                draw, f"Q{draw.randint(1, 20)}", EDGE_CASE_CODES
            ),
            "departure_delay": _maybe_edge_case(
                draw, draw.expovariate(0.04) - 20, [None, math.nan, 15.0, -80.0, 900.0]
            ),
            "cancelled": _maybe_edge_case(draw, 0, [None, 1, 2]),
            "diverted": _maybe_edge_case(draw, 0, [None, 1, -1]),
        }
        remarks = _maybe_edge_case(draw, None, ["", 'two\nlines, "quoted"', "é", "é"])
        for duplicate_index in range(_maybe_edge_case(draw, 1, [2, 3])):
            flight_id = (index - 100) * 2**33 + duplicate_index
            rows.append(
                [
                    flight_id,
                    *[flight[name] for name in FLIGHT_TYPES],
                    math.nan,
                    None,
                    remarks,
                ]
            )
    return rows


def _generate_lines(draw: random.Random) -> list:
    known_columns = [name.upper() for name in FLIGHT_TYPES]
    headers = {
        "plain.csv": known_columns,
        "_re ordered+/é.csv": [*known_columns[::-1], "REMARKS", "Year"],
        "bare.csv": [
            name
            for name in known_columns
            if name not in ("TAIL_NUMBER", "DIVERTED", "DISTANCE")
        ],
    }
    rows = [
        ("only_header.csv", 1, "YEAR"),
        ("no_header.csv", 2, "2021,1"),
        ("no_header.csv", 3, "2021"),
    ]
    rows += [("null_header.csv", 1, None), ("null_header.csv", 2, "2021,1")]
    for file_name, header in headers.items():
        rows.append(
            (
                file_name,
                1,
                ",".join(f'"{name}"' if name == "DAY" else name for name in header),
            )
        )
        for line_no in range(2, 400, 2):
            string_mask = [
                FLIGHT_TYPES.get(name.lower(), "string") == "string" for name in header
            ]
            fields = [
                draw.choice(
                    EDGE_CASE_TEXTS if is_string else EDGE_CASE_NUMBERS + ["0"] * 30
                )
                for is_string in string_mask
            ]
            line = ",".join(
                _maybe_edge_case(
                    draw,
                    fields,
                    [fields[:4], [*fields, ""], [*fields, "x", "y"], header],
                )
            )
            rows.append(
                (
                    file_name,
                    line_no,
                    _maybe_edge_case(draw, line, [None, "", "   ", ","]),
                )
            )
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_forecasts(draw: random.Random) -> list:
    rows = [
        ("single", 0.5, 3.0, 16.0),
        ("flat", 0.1, 180.0, 500.0),
        ("flat", 0.9, 180.0, 200.0),
    ]
    for _ in range(600):
        observed = _maybe_edge_case(
            draw, draw.expovariate(0.04) - 20, [None, math.nan, 15.0, -80.0, 900.0]
        )
        predicted = _maybe_edge_case(draw, draw.gauss(5, 40), [None, math.nan])
        probability = _maybe_edge_case(
            draw, draw.random(), [math.nan, 0.5, 0.0, -0.0, -3.0, 7.0]
        )
        rows += [
            (
                _maybe_edge_case(draw, 'fine "é".x', [None, ""]),
                probability,
                predicted,
                observed,
            ),
            ("coarse", round(probability, 1), predicted, observed),
            ("Crowded", 0.3 + probability * 1e-9, None, observed),
            ("lucky", probability, predicted, -5.0),
        ]
    return [(forecast_id, *row) for forecast_id, row in enumerate(rows)]


def _generate_airport_master(draw: random.Random) -> list:
    rows = []
    for code in ["HUB", *AIRPORTS[:70], *AIRPORTS[:15], *EDGE_CASE_CODES]:
        name = _maybe_edge_case(
            draw,
            "Field",
            [None, "", ' St. "É", Intl ', "NA", "two\nlines", "a\r\nb", "\\"],
        )
        state = _maybe_edge_case(
            draw, f"S{draw.randint(1, 40)}", [None, "UNK", "NA", ""]
        )
        coordinates = [
            _maybe_edge_case(draw, draw.uniform(-90, 90), [None, math.nan])
            for _ in range(2)
        ]
        rows.append([code, name, "Town", state, "XX", *coordinates])
    draw.shuffle(rows)
    return [(3 * index - 50, *row) for index, row in enumerate(rows)][::-1]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    draw = random.Random(seed)
    scheduled_flights = [
        _generate_scheduled_flight(draw)
        | _maybe_edge_case(draw, {}, [{"airline": "new"}, {"origin_airport": "new"}])
        for _ in range(300)
    ]
    schedule = [
        (schedule_id, *flight.values())
        for schedule_id, flight in enumerate(scheduled_flights)
    ]
    geocoded_airports = ["HUB", "HUB", "nowhere", *AIRPORTS[:40], *EDGE_CASE_CODES]
    tables = {
        "flights": (
            f"{FLIGHT_SCHEMA}, taxi_out double, cancellation_reason string, remarks string",
            _generate_flights(draw),
        ),
        "flight_lines": (
            "line_id bigint, file_name string, line_no bigint, line_text string",
            _generate_lines(draw),
        ),
        "flight_schedule": (
            "schedule_id bigint, "
            + ", ".join(
                f"{name} {FLIGHT_TYPES[name]}" for name in scheduled_flights[0]
            ),
            schedule + schedule[::7],
        ),
        "delay_forecasts": (
            "forecast_id bigint, forecaster string, probability double, predicted_delay double, observed_delay double",
            _generate_forecasts(draw),
        ),
        "airports": (
            "row_id bigint, iata_code string, airport string, city string, state string, country string,"
            "latitude double, longitude double",
            _generate_airport_master(draw),
        ),
        "airports_geo": (
            "iata string, lat double, lon double",
            [
                (
                    code,
                    _maybe_edge_case(draw, draw.uniform(0, 60), [None, math.nan]),
                    draw.uniform(-99, 0),
                )
                for code in geocoded_airports
            ],
        ),
        "airlines": (
            "iata_code string, airline string",
            [("L0", "Zero Air"), ("L1", None), ("unused", "Idle Air")],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
