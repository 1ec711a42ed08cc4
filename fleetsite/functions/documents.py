"""Strict JSON parsing.

Spark's JSON parsers stop after the first value, so they accept ``{} junk`` and duplicated response
bodies. To detect trailing content, the text is wrapped in an array and followed by a sentinel derived
from its hash. The sentinel is parsed as the second element only if the text is exactly one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fleetsite.functions.numeric import as_column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON type by the value's first character. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def sentinel_value(text: Column | str) -> Column:
    """Hash the text to get a sentinel that it will not contain by accident."""
    return xxhash64(text)


def wrap_with_sentinel(text: Column | str) -> Column:
    """Build a JSON array string of ``text`` followed by an object with its sentinel in ``_seal``."""
    return concat(lit("["), text, lit(","), _sentinel_json(text), lit("]"))


def _sentinel_json(text: Column | str) -> Column:
    return concat(lit('{"_seal":'), sentinel_value(text).cast("string"), lit("}"))


def json_kind(text: Column | str) -> Column:
    """Return the JSON type: object, array, string, number, boolean or null.

    The result is SQL null unless the text is exactly one JSON value.
    """
    elements = from_json(wrap_with_sentinel(text), "ARRAY<STRING>", STRICT_JSON)
    first_char = substring(btrim(text, lit(" \t\r\n")), 1, 1)
    type_map = create_map(
        *[lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair]
    )
    json_type = coalesce(try_element_at(type_map, first_char), lit("number"))
    return when(get(elements, 1) == _sentinel_json(text), json_type)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make variant parsing keep the last value of a duplicate key, as Spark's other JSON parsers do.

    By default, variant parsing rejects duplicate keys even though they are valid JSON. There is no
    per-call option, and the session setting is read at execution time, so it must stay enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_variant(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``, null unless it is exactly one JSON value.

    For duplicate keys, the last value is kept.
    """
    allow_duplicate_json_keys(df.sparkSession)
    parsed_df = df.withColumn(output_col, try_parse_json(wrap_with_sentinel(input_col)))
    sentinel_matches = try_variant_get(
        output_col, "$[1]._seal", "BIGINT"
    ) == sentinel_value(input_col)
    return parsed_df.withColumn(
        output_col,
        when(sentinel_matches, try_variant_get(output_col, "$[0]", "VARIANT")),
    )


def extract_string(variant: Column | str, path: str) -> Column:
    """Extract the string at a variant's JSON path, or null if it is missing or of another type."""
    return _extract_typed(variant, path, "STRING")


def extract_integer(variant: Column | str, path: str) -> Column:
    """Extract the 64-bit integer at a variant's JSON path, or null if it is missing or of another type."""
    return _extract_typed(variant, path, "BIGINT")


def extract_array(variant: Column | str, path: str) -> Column:
    """Extract the array at a variant's JSON path, or null if it is missing or of another type."""
    return try_variant_get(as_column(variant), path, "ARRAY<VARIANT>")


def _extract_typed(variant: Column | str, path: str, sql_type: str) -> Column:
    value = try_variant_get(as_column(variant), path, "VARIANT")
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))
