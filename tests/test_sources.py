"""Tests for reading source files. All malformed documents and lines are synthetic."""

import csv
import json
import random
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hailway.plans.facts import trip_facts
from hailway.plans.feed import schema_drift
from hailway.plans.weather import with_file_status
from hailway.plans.zones import zone_history
from hailway.schemas import TRIP_SCHEMA, SchemaError
from hailway.sources.trips import read_mixed_trips, read_trips
from hailway.sources.weather import read_weather_files
from hailway.sources.zones import parse_zone_lines, read_zones
from tests.compare import assert_same_rows
from tests.samples import NOON, SCHEMAS, ZONE_HEADER, document, trip, weather_file, zone


def published_trips() -> pa.Table:
    """Return trips in the published schema: mixed-case names, 32-bit IDs, counts as doubles, no month column."""
    table = pa.Table.from_pylist([trip()], SCHEMAS["taxi_trips"]).drop_columns(
        "file_month"
    )
    column_types = {
        "pulocationid": pa.int32(),
        "passenger_count": pa.float64(),
        "payment_type": pa.float64(),
    }
    for name, data_type in column_types.items():
        table = table.set_column(
            table.column_names.index(name), name, table[name].cast(data_type)
        )
    return table.rename_columns({"pulocationid": "PULocationID"}).append_column(
        "New_fee", [[0.75]]
    )


def strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def malformed_bodies() -> list[str]:
    """Return every prefix of a JSON document, randomly mutated copies and handwritten edge cases."""
    rng = random.Random(1)
    text = json.dumps(
        {
            "name": "a\\b",
            **document(NOON, "Rain", temp=-4.25),
            "rain": {"1h": [1, None]},
        },
        indent=1,
    )
    bodies = [text[:length] for length in range(len(text) + 1)]
    for _ in range(6000):
        body = rng.choice([text, text, text[: rng.randrange(1, len(text))]])
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(body) + 1)
            inserted = rng.choice(["", *"{}[]\",:.-e1 '\\\n", "NaN", "null"])
            body = body[:position] + inserted + body[position + rng.randint(0, 2) :]
        bodies.append(body)
    bodies += [
        text + '],"x":[1',
        text + '],"complete":true}',
        text + ',{"complete":true}]}',
        '{"x":[1',
    ]
    return [
        *bodies,
        text + text,
        f"{text},{text}",
        text + ',"x":1',
        text + "}",
        f"[{text}]",
        "null",
        "5",
        "{}",
    ]


def zone_download(day: int, *lines: str) -> list[dict]:
    numbered = enumerate([ZONE_HEADER, *lines], start=1)
    return [
        {"downloaded_on": date(2026, 1, day), "line_no": number, "line_text": text}
        for number, text in numbered
    ]


def test_loads_trip_files_in_published_schema(spark, dataset, tmp_path):
    pq.write_table(published_trips(), tmp_path / "trips_2025-12.parquet")
    fact = trip_facts(
        read_trips(spark, str(tmp_path)), dataset(taxi_zones=[zone(1)]).zones()
    ).first()
    assert (fact.file_month, fact.borough, fact.new_fee) == (
        date(2025, 12, 1),
        "North",
        0.75,
    )
    assert fact.type_paiement == "Credit card"


def test_preserves_column_added_in_later_month(spark, tmp_path):
    pq.write_table(
        published_trips().drop_columns("New_fee"), tmp_path / "trips_2025-11.parquet"
    )
    pq.write_table(published_trips(), tmp_path / "trips_2025-12.parquet")
    assert [
        row.new_fee
        for row in read_trips(spark, str(tmp_path)).orderBy("file_month").collect()
    ] == [None, 0.75]


def test_merges_months_with_different_column_types(spark, tmp_path):
    pq.write_table(published_trips(), tmp_path / "trips 2025-12.parquet")
    int64_table = pa.Table.from_pylist(
        [trip(pulocationid=2**40)], SCHEMAS["taxi_trips"]
    )
    pq.write_table(
        int64_table.select(int64_table.column_names[::-1]),
        tmp_path / "trips 2026-01.parquet",
    )
    trips = read_trips(spark, str(tmp_path))
    assert trips.dtypes == [
        *[(field.name, field.dataType.simpleString()) for field in TRIP_SCHEMA],
        ("new_fee", "double"),
    ]
    assert sorted(
        trips.select(
            "file_month", "pulocationid", "passenger_count", "new_fee"
        ).collect()
    ) == [
        (date(2025, 12, 1), 1, 1, 0.75),
        (date(2026, 1, 1), 2**40, 1, None),
    ]


def test_schema_merge_error_reports_file_and_column(spark, tmp_path):
    pq.write_table(published_trips(), tmp_path / "trips_2025-11.parquet")
    incomplete_table = published_trips().drop_columns("passenger_count")
    pq.write_table(incomplete_table, tmp_path / "trips_2025-12.parquet")
    with pytest.raises(
        SchemaError, match="trips_2025-12.parquet: passenger_count is missing"
    ):
        read_mixed_trips(spark, str(tmp_path))
    pq.write_table(
        incomplete_table.append_column("passenger_count", [[1.5]]),
        tmp_path / "trips_2025-12.parquet",
    )
    with pytest.raises(
        PySparkException,
        match="trips_2025-12.parquet has the value 1.5 in passenger_count",
    ):
        read_mixed_trips(spark, str(tmp_path)).collect()


def test_trip_file_name_must_include_month(spark, tmp_path):
    pq.write_table(published_trips(), tmp_path / "trips.parquet")
    with pytest.raises(
        PySparkException, match="no month in the name of trip file trips.parquet"
    ):
        read_trips(spark, str(tmp_path)).collect()


def test_schema_error_reports_all_invalid_trip_columns(spark, tmp_path):
    table = (
        published_trips()
        .drop_columns(["tip_amount", "fare_amount"])
        .append_column("fare_amount", [["ten"]])
    )
    pq.write_table(table, tmp_path / "trips_2025-12.parquet")
    with pytest.raises(
        SchemaError,
        match="fare_amount has the unusable type string; tip_amount is missing",
    ):
        read_trips(spark, str(tmp_path))


def test_weather_parsing_matches_strict_json_parser(dataset):
    def get_typed_field(parsed, allowed_types, *path):
        for segment in path:
            if isinstance(segment, int):
                parsed = (
                    parsed[segment] if isinstance(parsed, list) and parsed else None
                )
            else:
                parsed = parsed.get(segment) if isinstance(parsed, dict) else None
        is_valid = type(parsed) in allowed_types and (
            allowed_types != [int] or -(2**31) <= parsed < 2**31
        )
        return parsed if is_valid else None

    data = dataset(
        weather_files=[
            weather_file(str(n), body) for n, body in enumerate(malformed_bodies())
        ]
    )
    df = with_file_status(data.weather_files()).selectExpr(
        "* EXCEPT (timestamp)", "unix_seconds(timestamp) AS dt"
    )
    for row in df.collect():
        parsed = strict_json(row.body)
        assert (row.status in ("empty", "malformed")) == (parsed is None), row.body
        assert (
            row.temperature,
            row.humidity,
            row.wind_speed,
            row.condition,
            row.dt,
        ) == (
            get_typed_field(parsed, [int, float], "main", "temp"),
            get_typed_field(parsed, [int], "main", "humidity"),
            get_typed_field(parsed, [int, float], "wind", "speed"),
            get_typed_field(parsed, [str], "weather", 0, "main"),
            get_typed_field(parsed, [int], "dt"),
        ), row.body


def test_assigns_first_matching_status(dataset):
    valid_doc = document(NOON)
    cases = [
        ("empty", " \r\n"),
        ("malformed", "{'dt': 1}"),
        ("no_time", valid_doc | {"dt": 2**31, "main": {"temp": "3"}}),
        ("bad_type", valid_doc | {"main": {"humidity": 40.0}, "weather": []}),
        ("bad_type", valid_doc | {"wind": {"speed": True}}),
        ("bad_type", valid_doc | {"main": {"temp": ""}}),
        ("no_condition", valid_doc | {"weather": [None, {"main": "Rain"}]}),
        ("no_condition", valid_doc | {"weather": [7, {"main": "Rain"}]}),
        ("ok", valid_doc | {"weather": [{"main": "Rain"}, 7]}),
        ("ok", valid_doc | {"weather": [{"main": 5}]}),
        (
            "ok",
            valid_doc
            | {
                "main": {"temp": None},
                "wind": None,
                "weather": [{"main": "", "id": "x"}],
                "new": 1,
            },
        ),
    ]
    files = dataset(
        weather_files=[weather_file(str(n), body) for n, (_, body) in enumerate(cases)]
    ).weather_files()
    assert [row.status for row in with_file_status(files).collect()] == [
        status for status, _ in cases
    ]


def test_schema_drift_counts_each_path_and_type_once_per_file(dataset):
    bodies = [
        '{"dt": 1, "weather": [{"main": "a"}, {"main": "b"}, null], "Main": {"temp": 5.0}}',
        '{"dt": %s, "x": [[1e3, true], []], "main": {}}' % ("9" * 60),
        '{"dt": 1',
        '{"dt": NaN}',
        "[1]",
    ]
    files = dataset(
        weather_files=[weather_file(str(n), body) for n, body in enumerate(bodies)]
    ).weather_files()
    assert sorted(
        (row.path, row.json_type, row.files, row.declared)
        for row in schema_drift(files).collect()
    ) == [
        ("Main", "object", 1, False),
        ("Main.temp", "decimal", 1, False),
        ("dt", "integer", 2, True),
        ("main", "object", 1, True),
        ("weather", "array", 1, True),
        ("weather[]", "null", 1, True),
        ("weather[]", "object", 1, True),
        ("weather[].main", "string", 1, True),
        ("x", "array", 1, False),
        ("x[]", "array", 1, False),
        ("x[][]", "boolean", 1, False),
        ("x[][]", "decimal", 1, False),
    ]


def test_schema_drift_matches_reference_traversal_on_malformed_documents(dataset):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
        float: "decimal",
    }

    def walk(path, value):
        yield path, type_names.get(type(value), "null")
        if isinstance(value, dict | list):
            for key, child in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                yield from walk(
                    f"{path}.{key}" if isinstance(value, dict) else f"{path}[]", child
                )

    bodies = malformed_bodies()
    expected = Counter(
        typed_path
        for parsed in filter(None, map(strict_json, bodies))
        for typed_path in {
            typed_path
            for key, value in parsed.items()
            for typed_path in walk(key, value)
        }
    )
    files = dataset(
        weather_files=[weather_file(str(n), body) for n, body in enumerate(bodies)]
    ).weather_files()
    assert {
        (row.path, row.json_type): row.files for row in schema_drift(files).collect()
    } == expected


def test_json_directory_matches_parquet_source(spark, awkward, tmp_path):
    parquet_df = awkward.weather_files()
    for file in parquet_df.collect():
        (tmp_path / file.file_name).parent.mkdir(exist_ok=True)
        (tmp_path / file.file_name).write_text(file.body, encoding="utf-8")
    json_df = read_weather_files(spark, str(tmp_path))
    assert not parquet_df.filter("body = ''").isEmpty()
    assert_same_rows(json_df.drop("landed_at"), parquet_df.drop("landed_at"))


def test_zone_ids_must_be_32_bit_integers(dataset):
    ids = {" 7 ": 7, '"007"': 7, "+7": 7, "-2147483648": -(2**31)}
    ids |= dict.fromkeys(["2147483648", "7.0", "7b", "", "\t7", "٧", "1e2"])
    lines = dataset(
        zone_csv_lines=zone_download(1, *[f"{text},North" for text in ids])
    ).zone_lines()
    assert [row.locationid for row in parse_zone_lines(lines).collect()] == list(
        ids.values()
    )


def test_zone_line_and_file_parsing_matches_csv_reader(spark, dataset, tmp_path):
    rng = random.Random(2)

    def generate_field():
        text = "".join(
            rng.choices(['"', ",", " ", "\\", "#", "é", "N/A", "'"], k=rng.randrange(4))
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",') or rng.random() < 0.5
            else text
        )

    lines = [
        ",".join([str(number), *[generate_field() for _ in range(rng.randrange(6))]])
        for number in range(3000)
    ]
    expected = [
        (int(r[0]), *[text or None for text in [*r, "", "", ""][1:4]])
        for r in csv.reader(lines)
    ]
    (tmp_path / "zones.csv").write_text(
        "\n".join([ZONE_HEADER, *lines]), encoding="utf-8"
    )
    from_file = read_zones(spark, str(tmp_path / "zones.csv"))
    from_lines = parse_zone_lines(
        dataset(zone_csv_lines=zone_download(1, *lines)).zone_lines()
    ).filter("well_quoted")
    assert [
        tuple(row) for row in from_lines.select(from_file.columns).collect()
    ] == expected
    assert [tuple(row) for row in from_file.collect()] == expected


def test_malformed_quoting_preserves_row_but_leaves_gap_in_history(dataset):
    valid_line = '1,"North","Old Town"'
    downloads = (
        zone_download(1, valid_line)
        + zone_download(2, '1,"North","Old Town')
        + zone_download(3, "1,South", valid_line)
    )
    lines = dataset(zone_csv_lines=downloads).zone_lines()
    assert parse_zone_lines(lines).count() == 4
    history = zone_history(lines).orderBy("version").collect()
    assert [(row.valid_from, row.valid_to, row.borough) for row in history] == [
        (date(2026, 1, 1), date(2026, 1, 2), "North"),
        (date(2026, 1, 3), None, "North"),
    ]
