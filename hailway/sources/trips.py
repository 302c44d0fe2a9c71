"""Readers for the monthly trip files."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from hailway.schemas import REQUIRED_TRIP_COLUMNS, TRIP_SCHEMA, require_columns
from hailway.sources.files import file_stream, parquet_layout

_MAX_CONCURRENT_FOOTER_READS = 32


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trip records from a Parquet file, directory or glob and validate the required columns.

    Files are accepted as published: column names are lowercased, and a column missing from some months is null for
    those months. Files without a ``file_month`` column must be named like ``trips_2026-01.parquet``. Falls back to
    ``read_mixed_trips`` if column types conflict across files.
    """
    try:
        trips = spark.read.parquet(path, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return read_mixed_trips(spark, path)
    trips = _lowercase_column_names(_with_file_month(trips))
    require_columns(trips, REQUIRED_TRIP_COLUMNS, f"trips at {path}")
    return trips


def read_mixed_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trip files with differing schemas and conform them to ``TRIP_SCHEMA``, keeping extra columns last.

    Columns are matched by name, ignoring case, and missing ones are filled with nulls. If a file lacks a required
    column or a value can't be cast losslessly, the read fails with an error naming the file and column.
    Only the footers are read up front; files with the same schema then share one scan.
    """
    files = sorted(
        map(unquote, spark.read.schema(TRIP_SCHEMA).parquet(path).inputFiles())
    )
    files_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        for file, schema in zip(files, pool.map(partial(parquet_layout, spark), files)):
            files_by_schema[schema].append(file)
    is_partitioned_by_month = any("/file_month=" in file for file in files)
    scans = [spark.createDataFrame([], TRIP_SCHEMA).limit(0)]
    for file_group in files_by_schema.values():
        trips = spark.read.options(
            **({"basePath": path} if is_partitioned_by_month else {})
        ).parquet(*file_group)
        trips = _with_file_month(trips)
        require_columns(
            trips,
            REQUIRED_TRIP_COLUMNS | {"pulocationid": NumericType},
            f"trips in {file_group[0]}",
        )
        scans.append(
            trips.select(
                [
                    _cast_to_declared_type(field.name, field.dataType)
                    for field in trips.schema
                ]
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), scans)


def stream_trips(spark: SparkSession, path: str) -> DataFrame:
    """Stream trip records from the Parquet files that land under ``path``, using ``TRIP_SCHEMA``."""
    return file_stream(spark).schema(TRIP_SCHEMA).parquet(path)


def _with_file_month(trips: DataFrame) -> DataFrame:
    if "file_month" in map(str.lower, trips.columns):
        return trips
    file_name = F.col("_metadata.file_name")
    month = F.regexp_extract(file_name, r"\d{4}-\d{2}", 0).try_cast("date")
    missing_month_error = F.raise_error(
        F.concat(F.lit("no month in the name of trip file "), file_name)
    )
    return trips.withColumn("file_month", F.coalesce(month, missing_month_error))


def _lowercase_column_names(trips: DataFrame) -> DataFrame:
    names = [name.lower() for name in trips.columns]
    return trips if names == trips.columns else trips.toDF(*names)


def _cast_to_declared_type(name: str, dtype: DataType) -> Column:
    value, name = F.col(f"`{name}`"), name.lower()
    if name not in TRIP_SCHEMA.names or TRIP_SCHEMA[name].dataType == dtype:
        return value.alias(name)
    converted = value.try_cast(TRIP_SCHEMA[name].dataType)
    message = F.format_string(
        f"%s has the value %s in {name}, which isn't exactly a {TRIP_SCHEMA[name].dataType.simpleString()}",
        "_metadata.file_path",
        value.cast("string"),
    )
    return (
        F.when(converted.try_cast(dtype).eqNullSafe(value), converted)
        .otherwise(F.raise_error(message))
        .alias(name)
    )
