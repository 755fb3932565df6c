"""Raw data quality checks for issues the typed fact table hides: invalid records, unknown keys and tags, wrong folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    from_json,
    lit,
    size,
    stack,
    when,
)

from costloom.functions.dates import folder_date
from costloom.functions.json_values import (
    object_entries,
    is_well_formed,
    json_type,
    parse_object,
)
from costloom.functions.money import exact_sum
from costloom.operators.record_fields import (
    cast_field,
    with_field_texts,
    with_typed_fields,
)
from costloom.schemas import RAW


def inspect_records(raw_df: DataFrame, *fields: str) -> DataFrame:
    """Return raw rows with ``well_formed`` and the given fields as strings. Malformed ``raw_json`` becomes null."""
    raw_json = col("raw_json")
    return (
        with_field_texts(raw_df, *fields)
        .withColumn(
            "well_formed",
            when(col("is_object"), True).otherwise(is_well_formed(raw_json)),
        )
        .select(
            "filename",
            "file_row",
            "well_formed",
            when(col("well_formed"), raw_json).alias("raw_json"),
            *fields
        )
    )


def with_validation_errors(raw_df: DataFrame, *fields: str) -> DataFrame:
    """Add typed columns for the date, amounts and given fields, plus a ``faults`` array of validation errors.

    'no_record' means the record is not a well-formed JSON object, and 'bad_date' means the date is missing or
    unparseable. 'bad_qty' and 'bad_cost' mean the amount is present but unparseable.
    """
    typed_cols = {
        name: cast_field(name)
        for name in ("usage_date", "usage_qty", "cost_usd", *fields)
    }
    presence_flags = {
        "_has_qty": col("usage_qty").isNotNull(),
        "_has_cost": col("cost_usd").isNotNull(),
    }
    errors = array(
        when(~col("is_object"), "no_record").when(
            col("usage_date").isNull(), "bad_date"
        ),
        when(col("_has_qty") & col("usage_qty").isNull(), "bad_qty"),
        when(col("_has_cost") & col("cost_usd").isNull(), "bad_cost"),
    )
    parsed_df = with_field_texts(raw_df, *typed_cols).withColumns(
        typed_cols | presence_flags
    )
    return parsed_df.withColumn("faults", array_compact(errors)).drop(
        "is_object", *presence_flags
    )


def filter_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw columns and ``faults`` of the rows flagged by ``with_validation_errors``."""
    return validated_df.filter(size("faults") > 0).select(*RAW.names, "faults")


def faulty_records(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with their errors in the ``faults`` array."""
    return filter_invalid_records(with_validation_errors(raw_df))


def schema_drift(raw_df: DataFrame) -> DataFrame:
    """Return every key and JSON type in records and their tags, with its count and first and last ingest times."""
    record = col("record")
    sections = stack(
        lit(2),
        lit("record"),
        object_entries(record),
        lit("tags"),
        object_entries(record, "$.tags"),
    )
    return (
        raw_df.select("ingest_ts", parse_object(col("raw_json")).alias("record"))
        .select("ingest_ts", sections.alias("section", "entries"))
        .select("ingest_ts", "section", explode("entries").alias("json_key", "value"))
        .groupBy("section", "json_key", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("record_count"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )


def raw_tag_spend(raw_df: DataFrame) -> DataFrame:
    """Return spend per tag key and value from the raw JSON. A record's full cost counts toward each of its tags.

    Records with the same tags are pre-aggregated, so each tag set is parsed and exploded only once.
    """
    tags = explode(from_json("tags", "map<string,string>")).alias(
        "tag_key", "tag_value"
    )
    return (
        with_field_texts(raw_df, "cost_usd", "tags")
        .groupBy("tags")
        .agg(
            count("*").alias("records"),
            exact_sum(cast_field("cost_usd")).alias("cost_usd"),
        )
        .select("records", "cost_usd", tags)
        .filter(col("tag_value").isNotNull())
        .groupBy("tag_key", "tag_value")
        .agg(F.sum("records").alias("record_count"), exact_sum().alias("total_cost"))
    )


def find_misplaced_records(raw_df: DataFrame) -> DataFrame:
    """Summarize dated records stored outside their usage date's folder, which a read pruned by folder would miss."""
    return (
        with_typed_fields(raw_df, "usage_date", "cost_usd")
        .withColumn("folder_date", folder_date())
        .filter(
            col("usage_date").isNotNull()
            & ~col("folder_date").eqNullSafe(col("usage_date"))
        )
        .groupBy("folder_date", "usage_date")
        .agg(
            count("*").alias("record_count"),
            count_distinct("filename").alias("file_count"),
            exact_sum().alias("total_cost"),
        )
    )
