"""Strict JSON parsing with Spark's variant type. Malformed input does not fail the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    ltrim,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

# Matches a JSON number, excluding the exponent.
_PLAIN_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return ltrim(text, lit(" \t\r\n")) == ""


def _starts_with_brace(text: Column) -> Column:
    # Fast path: nearly every input starts with a brace, which skips the regex.
    return text.startswith("{") | (
        (F.ascii(text) <= ord(" ")) & text.rlike(r"\A[ \t\r\n]*\{")
    )


def parse_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    ``try_parse_json`` ignores trailing content after the first value. To detect it, the text is parsed
    as ``[<text>,<hash of text>]``: the sentinel hash is the second element only if the text is a single value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        sentinel_matches = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(pair, "$[0]", "variant"))

    # A lambda variable is evaluated once; referencing `wrapped` twice would parse the text twice.
    return transform(array(wrapped), unwrap)[0]


def parse_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is a single well-formed JSON object."""
    return when(_starts_with_brace(text), parse_strict(text))


def is_well_formed(text: Column) -> Column:
    """Check whether the text is exactly one JSON value with no duplicate keys."""
    return parse_strict(text).isNotNull()


def is_object(text: Column) -> Column:
    """Check whether the text is a single well-formed JSON object."""
    return parse_object(text).isNotNull()


def object_entries(value: Column, path: str = "$") -> Column:
    """Extract the object at ``path`` in a variant as a key-to-variant map, or null if there is no object."""
    return try_variant_get(value, path, "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, null, object or array."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def has_safe_exponent(number: Column) -> Column:
    """Check whether a numeric string is safe to cast to decimal. The cast expands extreme exponents digit by digit."""
    return F.abs(number.try_cast("double")).between(1e-30, 1e30)


def parse_json_amount(text: Column, amount_type: DecimalType) -> Column:
    """Parse a JSON number as a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    zero_on_underflow = when(
        F.abs(text.try_cast("double")) < 1, lit(0).cast(amount_type)
    )
    scientific_amount = when(
        has_safe_exponent(text), text.try_cast(amount_type)
    ).otherwise(zero_on_underflow)
    return when(
        text.rlike(rf"\A{_PLAIN_NUMBER_PATTERN}\z"), text.try_cast(amount_type)
    ).when(
        text.rlike(rf"\A{_PLAIN_NUMBER_PATTERN}[eE][+-]?[0-9]+\z"), scientific_amount
    )
