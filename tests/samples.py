"""Test data builders. All data is synthetic, including the deliberately malformed files and lines."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hailway.schemas import (
    DROPOFF,
    PARSED_WEATHER_FILE_SCHEMA,
    PICKUP,
    TRIP_SCHEMA,
    WEATHER_FILE_SCHEMA,
    ZONE_ATTRIBUTE_COLUMNS,
)

SCHEMAS = {
    "taxi_trips": to_arrow_schema(TRIP_SCHEMA),
    "taxi_trips_reissue": to_arrow_schema(TRIP_SCHEMA),
    "taxi_zones": pa.schema(
        {"locationid": pa.int64(), **dict.fromkeys(ZONE_ATTRIBUTE_COLUMNS, pa.string())}
    ),
    "zone_csv_lines": pa.schema(
        {"downloaded_on": pa.date32(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "weather_obs": to_arrow_schema(PARSED_WEATHER_FILE_SCHEMA),
    "weather_files": to_arrow_schema(WEATHER_FILE_SCHEMA),
}

NOON = datetime(2026, 1, 5, 12)
CONDITIONS = [
    "Clear",
    "Clear",
    "Clouds",
    "Rain",
    "Rain",
    "Drizzle",
    "Snow",
    "Thunderstorm",
    "rain",
    " Clear",
    "",
    None,
]
ZONE_HEADER = '"LocationID","Borough","Zone","service_zone"'


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def to_epoch_seconds(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=timezone.utc).timestamp())


def trip(pickup: datetime | None = NOON, minutes: float = 10, **overrides) -> dict:
    """Build a default card-payment trip row with ``overrides`` applied."""
    return {
        "vendorid": 1,
        PICKUP: pickup,
        DROPOFF: pickup and pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "file_month": date(2026, 1, 1),
    } | overrides


def zone(locationid: int, borough: str | None = "North") -> dict:
    return {
        "locationid": locationid,
        "borough": borough,
        "zone_name": f"Zone {locationid}",
        "service_zone": "Core",
    }


def document(
    observed_at: datetime,
    condition: str | None = "Clear",
    temp=5.0,
    humidity=50,
    speed=3.0,
) -> dict:
    return {
        "main": {"temp": temp, "humidity": humidity},
        "wind": {"speed": speed},
        "weather": [{"main": condition, "id": 800}],
        "dt": to_epoch_seconds(observed_at),
    }


def observation(
    observed_at: datetime, condition: str | None = "Clear", **readings
) -> dict:
    """Build a parsed weather observation row for the city."""
    file_name = f"{observed_at:%Y%m%d_%H%M%S}_{condition}.json"
    return {
        "file_name": file_name,
        "landed_at": observed_at,
        **document(observed_at, condition, **readings),
    }


def weather_file(
    file_name: str, body: dict | str, place_id: int = 1, landed_at: datetime = NOON
) -> dict:
    text = (
        body
        if isinstance(body, str)
        else json.dumps(body, indent=4, ensure_ascii=False)
    )
    return {
        "file_name": file_name,
        "place_id": place_id,
        "landed_at": landed_at,
        "body": text,
    }


def edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a dataset with nulls, ties, boundary values, DST transitions and hot keys."""
    rng = random.Random(seed)
    trips = _edge_case_trips(rng, 900)
    trips += [
        trip(
            datetime(2025, 11, 2, 1, 30),
            45,
            file_month=date(2025, 11, 1),
            total_amount=30.0,
        )
    ] * 450
    december_trips = [row for row in trips if row["file_month"] == date(2025, 12, 1)]
    recent_trips = [
        row for row in december_trips if row[PICKUP] is None or row[PICKUP].year > 2000
    ]
    new_month_trips = [
        row | {"file_month": date(2026, 2, 1)} for row in _edge_case_trips(rng, 20)
    ]
    boroughs = [
        "North",
        "North",
        "North",
        "Süd ",
        "Süd ",
        "NORTH",
        None,
        "N/A",
        "Quiet",
    ]
    return {
        "taxi_trips": trips,
        "taxi_trips_reissue": recent_trips[20:] + recent_trips[30:40] + new_month_trips,
        "taxi_zones": [
            zone(zone_id, borough) for zone_id, borough in enumerate(boroughs, start=1)
        ],
        "zone_csv_lines": _edge_case_zone_lines(rng),
        "weather_obs": _edge_case_city_weather(rng),
        "weather_files": _edge_case_weather_files(rng),
    }


def _edge_case_time(rng: random.Random) -> datetime:
    sundays = [datetime(2025, 10, 5) + timedelta(weeks=week) for week in range(6)]
    boundary_times = [
        datetime(1969, 12, 31, 20),
        datetime(2025, 12, 31, 20),
        datetime(2026, 1, 31, 20),
        datetime(2026, 3, 8),
    ]
    seconds = rng.choice([0, 0, 900, 3599, rng.randrange(3600)])
    return rng.choice(sundays + boundary_times) + timedelta(
        hours=rng.randrange(8), seconds=seconds
    )


def _edge_case_trips(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        row = trip(
            _edge_case_time(rng)
            + timedelta(microseconds=rng.choice([0, 0, 1, 999_999])),
            rng.choice(
                [
                    -5,
                    0,
                    0.005,
                    10,
                    30,
                    60,
                    1440,
                    1441,
                    rng.uniform(1, 90),
                    rng.uniform(1, 20),
                ]
            ),
            vendorid=rng.choice([1, 2]),
            passenger_count=rng.choice([-1, 0, 1, 1, 2, 6, 7]),
            trip_distance=rng.choice(
                [-3.0, 0.0, 2 / 1.609, 5 / 1.609, 200.0, 9000.5, rng.uniform(0, 9)]
            ),
            store_and_fwd_flag=rng.choice(["N", "n", "N ", ""]),
            pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, -1, 2**40]),
            dolocationid=rng.choice([1, 2, 2, 3, 4, 5, 7, 999]),
            payment_type=rng.choice([1, 1, 1, 1, *range(-1, 8), 2**32 + 1]),
            fare_amount=rng.choice(
                [-8.0, 0.0, 8.0, 8.0, 9.5, 10.0, 10.0, 12.25, 640.0]
            ),
            tip_amount=rng.choice([-1.0, 0.0, 1.5, 2.0, 3.25, 8.0, 20.0]),
            total_amount=rng.choice([0.0, 12.0, 25.5, 700.25]),
            file_month=rng.choice(
                [date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1)]
            ),
        )
        row |= {
            column: None
            for column in row
            if column != "file_month" and rng.random() < 0.04
        }
        reversal = row | {"total_amount": row["total_amount"] and -row["total_amount"]}
        redelivered = row | {"file_month": date(2026, 1, 1)}
        rows += [
            row,
            *rng.choice(
                [[]] * 12 + [[row], [reversal], [reversal, reversal], [redelivered]]
            ),
        ]
    return rows


def _edge_case_document(rng: random.Random, observed_at: datetime) -> dict:
    readings = {
        "temp": rng.choice(
            [
                None,
                -60.0,
                300.5,
                round(rng.uniform(-5, 20), 2),
                round(rng.uniform(0, 9), 1),
            ]
        ),
        "humidity": rng.choice([None, -1, 100, 140, rng.randrange(100)]),
        "speed": rng.choice([None, -0.5, 5.0, 10.0, round(rng.uniform(0, 15), 2)]),
    }
    base_doc = document(observed_at, rng.choice(CONDITIONS), **readings)
    missing_value_overrides = [
        {"main": None},
        {"wind": None},
        {"weather": None},
        {"weather": []},
        {"dt": None},
    ]
    missing_value_overrides.append({"weather": [None, {"main": "Rain", "id": 500}]})
    return base_doc | rng.choice([{}] * 25 + missing_value_overrides)


def _edge_case_city_weather(rng: random.Random) -> list[dict]:
    timestamps = [
        _edge_case_time(rng) + timedelta(hours=rng.choice([0, 4])) for _ in range(160)
    ]
    timestamps += [datetime(2025, 11, 2, hour, 30) for hour in (1, 1, 5, 6)]
    delays = [
        timedelta(seconds=5),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=3),
    ]
    return [
        {
            "file_name": f"{rng.choice('aZé')}{file_index}.json",
            "landed_at": observed_at + rng.choice(delays),
            **_edge_case_document(rng, observed_at),
        }
        for file_index, observed_at in enumerate(timestamps)
    ]


def _edge_case_weather_files(rng: random.Random) -> list[dict]:
    files = []
    for file_index in range(400):
        place_id = rng.choice([7_000_000_001] * 4 + [7_000_000_002, 3, -4])
        start = datetime(1969, 12, 31) if place_id < 0 else datetime(2025, 10, 30, 12)
        observed_at = start + timedelta(
            hours=rng.randrange(70), seconds=rng.choice([0, 0, 0, 1, 1800])
        )
        base_doc = _edge_case_document(rng, observed_at) | {
            "name": "Über 𝄞",
            "rain": {"1h": 0.5},
        }
        text = json.dumps(base_doc, indent=4)
        malformed_bodies = [
            "",
            " \n\t",
            text[: rng.randrange(len(text))],
            text + " x",
            f"[{text}]",
            "null",
            '{"cod": "429"}',
        ]
        mistyped_docs = [
            base_doc | {"dt": to_epoch_seconds(observed_at) * 1000},
            base_doc | {"dt": str(to_epoch_seconds(observed_at))},
            base_doc | {"main": {"temp": "4.5", "humidity": 40}},
            base_doc | {"main": {"temp": 4, "humidity": 40.5}},
            base_doc | {"wind": {"speed": [1]}},
            base_doc | {"main": 7},
        ]
        body = rng.choice([base_doc] * 60 + malformed_bodies + mistyped_docs)
        for copy_index in range(rng.choice([1, 1, 1, 2])):
            landed_at = observed_at + timedelta(hours=rng.choice([0, 0, 1, 30]))
            files.append(
                weather_file(
                    f"{place_id}/{file_index}_{copy_index}.json",
                    body,
                    place_id,
                    landed_at,
                )
            )
    return [
        *files,
        weather_file("5/only.json", document(datetime(2025, 11, 1), "Rain"), 5),
    ]


def _edge_case_zone_lines(rng: random.Random) -> list[dict]:
    line_templates = [
        *['{},"North","Old Town","Core"'] * 8,
        ' {} ,"North","Old Town","Core","extra"',
        '"00{}",Süd ,"Dock, ""East""",""',
        "+{},,N/A",
        '{}b,"North","Old Town","Core"',
        '{}0000000000,"North","Old Town","Core"',
        "",
        "   ",
    ]
    rows = []
    for week in range(6):
        zone_ids = [] if week == 2 else [*range(1, 9), 1, 2]
        lines = [
            ZONE_HEADER,
            *[rng.choice(line_templates).format(zone_id) for zone_id in zone_ids],
        ]
        downloaded_on = date(2025, 10, 1) + timedelta(weeks=week)
        rows += [
            {"downloaded_on": downloaded_on, "line_no": n, "line_text": text}
            for n, text in enumerate(lines, start=1)
        ]
    rng.shuffle(rows)
    return rows
