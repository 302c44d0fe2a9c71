"""Readers for the zone lookup table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailway.schemas import REQUIRED_ZONE_COLUMNS, ZONE_CSV_SCHEMA, require_columns

# Quotes inside quoted fields are doubled. Records that are malformed or have too few or too many fields are kept.
_CSV_DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed zone lookup from Parquet if ``path`` ends in .parquet, otherwise from CSV with a header."""
    if not path.rstrip("/").endswith(".parquet"):
        return _normalize_zone_columns(
            spark.read.schema(ZONE_CSV_SCHEMA)
            .options(header=True, **_CSV_DIALECT)
            .csv(path)
        )
    zones = spark.read.parquet(path)
    require_columns(zones, REQUIRED_ZONE_COLUMNS, f"zones at {path}")
    return zones


def read_zone_lines(spark: SparkSession, path: str, downloaded_on: date) -> DataFrame:
    """Read a downloaded CSV file as one row per line, in the schema that ``parse_zone_lines`` expects."""
    lines = F.posexplode(F.split("value", r"\r?\n")).alias("position", "line_text")
    line_no = F.col("position").cast("long") + 1
    lines_df = spark.read.text(path, wholetext=True).select(lines)
    return lines_df.select(
        F.lit(downloaded_on).alias("downloaded_on"),
        line_no.alias("line_no"),
        "line_text",
    )


def parse_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Parse raw CSV lines (downloaded_on, line_no, line_text) into zone records.

    Headers and blank lines are skipped. Every other line produces a row; ``well_quoted`` is false if the line's
    quoting is malformed, in which case its parsed fields are unreliable.
    """
    text = F.col("line_text")
    records = lines_df.filter((F.col("line_no") != 1) & (F.trim(text) != "")).select(
        "downloaded_on",
        "line_no",
        F.inline(F.array(F.from_csv(text, ZONE_CSV_SCHEMA, _CSV_DIALECT))),
        text.rlike(_CSV_RECORD_PATTERN).alias("well_quoted"),
    )
    return _normalize_zone_columns(records)


def _normalize_zone_columns(records: DataFrame) -> DataFrame:
    digits = F.regexp_extract("locationid", r"\A *([+-]?[0-9]+) *\z", 1)
    return records.withColumn("locationid", digits.try_cast("int")).withColumnRenamed(
        "zone", "zone_name"
    )
