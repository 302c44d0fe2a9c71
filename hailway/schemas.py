"""Input schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_COLUMNS = ["pulocationid", "dolocationid"]

# Trips have no primary key. This is the closest natural key, and a reversal shares it with its original charge.
TRIP_KEY_COLUMNS = ["vendorid", PICKUP, DROPOFF, *ROUTE_COLUMNS]

TRIP_SCHEMA = (
    StructType()
    .add("vendorid", LongType())
    .add(PICKUP, TimestampNTZType())
    .add(DROPOFF, TimestampNTZType())
    .add("passenger_count", LongType())
    .add("trip_distance", DoubleType())
    .add("ratecodeid", LongType())
    .add("store_and_fwd_flag", StringType())
    .add("pulocationid", LongType())
    .add("dolocationid", LongType())
    .add("payment_type", LongType())
    .add("fare_amount", DoubleType())
    .add("extra", DoubleType())
    .add("mta_tax", DoubleType())
    .add("tip_amount", DoubleType())
    .add("tolls_amount", DoubleType())
    .add("improvement_surcharge", DoubleType())
    .add("total_amount", DoubleType())
    .add("congestion_surcharge", DoubleType())
    .add("airport_fee", DoubleType())
    .add("file_month", DateType())
)

# Columns that should sum to total_amount.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]

# Columns required to build the fact table and marts. Other trip columns pass through unchanged.
REQUIRED_TRIP_COLUMNS = {
    PICKUP: TimestampNTZType,
    DROPOFF: TimestampNTZType,
    "passenger_count": NumericType,
    "trip_distance": NumericType,
    "pulocationid": IntegralType,
    "payment_type": NumericType,
    "fare_amount": NumericType,
    "tip_amount": NumericType,
    "total_amount": NumericType,
    "file_month": DateType,
}

ZONE_ATTRIBUTE_COLUMNS = ["borough", "zone_name", "service_zone"]
REQUIRED_ZONE_COLUMNS = {
    "locationid": IntegralType,
    **dict.fromkeys(ZONE_ATTRIBUTE_COLUMNS, StringType),
}

# Field names match the CSV header. The ID is read as a string so that a malformed ID doesn't affect other values.
ZONE_CSV_SCHEMA = "locationid STRING, borough STRING, zone STRING, service_zone STRING"

# The subset of fields read from a weather document.
WEATHER_DOCUMENT_SCHEMA = (
    StructType()
    .add("main", StructType().add("temp", DoubleType()).add("humidity", IntegerType()))
    .add("wind", StructType().add("speed", DoubleType()))
    .add(
        "weather",
        ArrayType(StructType().add("main", StringType()).add("id", IntegerType())),
    )
    .add("dt", IntegerType())
)

# One row per landed weather file; landed_at is in UTC.
WEATHER_FILE_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("place_id", LongType())
    .add("landed_at", TimestampNTZType())
    .add("body", StringType())
)

# One row per landed weather file, with its document already parsed.
PARSED_WEATHER_FILE_SCHEMA = StructType(
    [
        WEATHER_FILE_SCHEMA["file_name"],
        WEATHER_FILE_SCHEMA["landed_at"],
        *WEATHER_DOCUMENT_SCHEMA,
    ]
)

MEASURE_COLUMNS = ["temperature", "humidity", "wind_speed"]
READING_COLUMNS = [*MEASURE_COLUMNS, "condition"]


class SchemaError(ValueError):
    """Raised when a DataFrame doesn't match the schema that a job or table requires."""


def require_columns(
    df: DataFrame, required: Mapping[str, type[DataType]], dataset_name: str
) -> None:
    """Raise a SchemaError listing any missing or mistyped columns. Input column names are case-insensitive."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = [
        (
            f"{name} has the unusable type {actual_types[name].simpleString()}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in required.items()
        if not isinstance(actual_types.get(name), expected_type)
    ]
    if errors:
        raise SchemaError(f"cannot use the {dataset_name}: {'; '.join(errors)}")
