"""Extract fields from raw JSON records. Each record is parsed once, into a variant.

Keys are case-sensitive. Text fields hold strings unchanged and other values as compact JSON. Missing, malformed
or unparseable values become null instead of failing the job; ``operators.raw_quality`` reports them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import DateType, DecimalType

from costloom.functions.dates import parse_billing_date
from costloom.functions.json_values import (
    has_safe_exponent,
    parse_json_amount,
    parse_object,
)
from costloom.schemas import AMOUNT_COLUMNS, LINE_ITEMS, TAG_COLUMNS


def with_field_texts(
    raw_df: DataFrame, *fields: str, whole_amounts: bool = False
) -> DataFrame:
    """Add ``is_object`` and the given fields as strings. The ``tags`` field holds the entire tags object as JSON."""
    exprs = {"is_object": col("_record").isNotNull()} | {
        name: _field_text(name, whole_amounts) for name in fields
    }
    return (
        raw_df.withColumn("_record", parse_object(col("raw_json"))).withColumns(exprs)
        # A generator blocks predicate pushdown, so filters on these fields do not re-parse the JSON.
        .select(*raw_df.columns, inline(array(struct(*exprs))))
    )


def _field_text(name: str, whole_amounts: bool) -> Column:
    path = f"$.tags.{name}" if name in TAG_COLUMNS else f"$.{name}"

    def extract_as(data_type: str) -> Column:
        return expr(f"try_variant_get(_record, '{path}', '{data_type}')")

    text = extract_as("string")
    if name in AMOUNT_COLUMNS:
        # A variant stores numbers with an exponent or more than 38 digits as doubles, which loses precision.
        is_rounded = (
            schema_of_variant(extract_as("variant")) == "DOUBLE"
        ) & has_safe_exponent(text)
        exact_amount = from_json(
            "raw_json", f"{name} {_amount_type(name, whole_amounts).simpleString()}"
        )[name]
        return coalesce(when(is_rounded, exact_amount.cast("string")), text)
    # A variant sorts object keys and renders 1.0 as 1, so read such values from the original JSON.
    original_text = expr(f"get_json_object(raw_json, '{path}')")
    if name == "tags":
        return when(extract_as("struct<>").isNotNull(), original_text)
    # Strings are the only JSON values that can be cast to binary.
    return coalesce(
        extract_as("binary").cast("string"), when(text.isNotNull(), original_text)
    )


def _amount_type(name: str, whole_amounts: bool) -> DecimalType:
    declared_type = LINE_ITEMS[name].dataType
    return (
        DecimalType(declared_type.precision - declared_type.scale, 0)
        if whole_amounts
        else declared_type
    )


def cast_field(name: str, whole_amounts: bool = False) -> Column:
    """Cast the named string column to its type in the line item schema. Unparseable values become null."""
    text = col(name)
    data_type = LINE_ITEMS[name].dataType
    if isinstance(data_type, DateType):
        return parse_billing_date(text)
    if isinstance(data_type, DecimalType):
        return parse_json_amount(text, _amount_type(name, whole_amounts)).cast(
            data_type
        )
    return text


def with_typed_fields(
    raw_df: DataFrame, *fields: str, whole_amounts: bool = False
) -> DataFrame:
    """Add the given line item fields to raw rows as typed columns."""
    typed_cols = {name: cast_field(name, whole_amounts) for name in fields}
    return (
        with_field_texts(raw_df, *fields, whole_amounts=whole_amounts)
        .withColumns(typed_cols)
        .drop("is_object")
    )
