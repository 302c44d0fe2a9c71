"""Strict schema-based parsing and field discovery for JSON string columns.

A path joins object keys with dots and marks the elements of an array with [], as in ``weather[].main``.
"""

import json
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# The key is random so that an input document can't close the envelope early and inject its own sentinel.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_objects(df: DataFrame, json_column: str, schema: StructType) -> DataFrame:
    """Add the fields of ``schema`` and ``well_formed``, true if ``json_column`` is exactly one valid JSON object.

    A type mismatch nulls only the affected value, except that a string field accepts any value as its JSON text.
    If the document is malformed, all fields are null.

    ``from_json`` alone is too permissive in two ways. It ignores content after the first value, so the document is
    wrapped in an array whose second element must parse as a sentinel. It also continues after an error inside a
    declared field, so the few documents with any error are revalidated against a sentinel-only schema.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_column, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    sentinel_schema = StructType().add(_SENTINEL, BooleanType())
    envelope_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(StructType([*schema, *sentinel_schema])))
        .add("flawed", StringType())
    )
    # The generator blocks predicate pushdown, so downstream filters don't cause a document to be parsed again.
    parsed = df.select(
        "*",
        F.inline_outer(
            F.array(F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS))
        ),
    )
    reparsed = F.from_json(
        wrapped_json,
        StructType().add(_SENTINEL, ArrayType(sentinel_schema)),
        _STRICT_JSON_OPTIONS,
    )
    sentinels = F.when(F.isnull("flawed"), F.col(_SENTINEL)[_SENTINEL]).otherwise(
        reparsed[_SENTINEL][_SENTINEL]
    )
    document = F.when(
        sentinels == F.lit([None, True]), F.get(_SENTINEL, 0).dropFields(_SENTINEL)
    )
    return parsed.withColumn("document", document).select(
        *df.columns, F.isnotnull("document").alias("well_formed"), "document.*"
    )


def declared_paths(data_type: DataType, path: str = "") -> list[str]:
    """Recursively list the paths declared by a Spark data type, excluding the root."""
    if isinstance(data_type, StructType):
        children = {
            f"{path}.{field.name}" if path else field.name: field.dataType
            for field in data_type
        }
    else:
        children = (
            {f"{path}[]": data_type.elementType}
            if isinstance(data_type, ArrayType)
            else {}
        )
    return [
        subpath
        for child, child_type in children.items()
        for subpath in [child, *declared_paths(child_type, child)]
    ]


def json_shape(json_column: str) -> Column:
    """Return a canonical string of a document's paths and types, or null if it isn't a valid JSON object.

    This uses a pandas UDF because no built-in function handles arbitrary nesting or distinguishes 5 from 5.0 at any
    magnitude. The UDF is a closure, which Spark serializes by value, so executors don't need this package installed.
    """
    json_type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
        float: "decimal",
        type(None): "null",
    }

    def reject_constant(constant: str):
        raise ValueError(f"{constant} isn't JSON")

    def build_cache_key(document: dict) -> tuple:
        """List keys, array lengths and types breadth-first. These determine the shape but are far cheaper to build."""
        parts, queue = [], [document]
        for value in queue:
            value_type = type(value)
            parts.append(
                tuple(value)
                if value_type is dict
                else len(value) if value_type is list else value_type
            )
            queue += (
                value.values()
                if value_type is dict
                else value if value_type is list else ()
            )
        return tuple(parts)

    def serialize_shape(document: dict) -> str:
        fields, stack = set(), list(document.items())
        while stack:
            path, value = stack.pop()
            fields.add((path, json_type_names[type(value)]))
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", child) for child in value]
        return json.dumps(
            [
                {"path": path, "json_type": json_type}
                for path, json_type in sorted(fields)
            ]
        )

    @F.pandas_udf("string")
    def infer_shapes(json_strings: pd.Series) -> pd.Series:
        # Only the type of a number matters, and Python raises an error when converting very long integers.
        decoder = json.JSONDecoder(parse_int=len, parse_constant=reject_constant)
        shape_cache = {}

        def infer_shape(json_string: str) -> str | None:
            try:
                document = decoder.decode(json_string)
            except (ValueError, RecursionError):
                return None
            if not isinstance(document, dict):
                return None
            key = build_cache_key(document)
            if key not in shape_cache:
                shape_cache[key] = serialize_shape(document)
            return shape_cache[key]

        return json_strings.map(infer_shape, na_action="ignore")

    return infer_shapes(json_column)


def shape_fields(shape_column: str) -> Column:
    """Parse a ``json_shape`` string into an array of (path, json_type) structs."""
    return F.from_json(shape_column, "array<struct<path: string, json_type: string>>")
