"""Format a spike's line items and top contributors as evidence text, and summarize evidence of any size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    desc_nulls_last,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from costloom.functions.money import exact_sum, rounded_sum, round_to_cents
from costloom.operators.relational import top_n_per_group

# Columns that precede the cost in an evidence line, in output order, and their abbreviations.
LINE_FIELDS = (
    "usage_date",
    "cloud_vendor",
    "account_id",
    "service",
    "region",
    "usage_type",
    "team",
    "env",
    "app",
)
CONTRIBUTOR_FIELDS = ("service", "team", "env", "app")
SHORT_NAMES = {"usage_date": "date", "cloud_vendor": "vendor", "account_id": "acct"}
MISSING_TAG_PLACEHOLDER = "(none)"


def with_evidence(
    df: DataFrame, fields: Sequence[str] = CONTRIBUTOR_FIELDS
) -> DataFrame:
    """Add ``evidence``: the fields and the cost as ``name=value`` pairs; null if any of them is null."""
    parts: list[Column] = []
    for field in fields:
        parts += [
            lit(f"{SHORT_NAMES.get(field, field)}="),
            col(field).cast("string"),
            lit(" "),
        ]
    cost = F.round("cost_usd", 2).cast("string")
    # An explicit null check lets Spark count and filter evidence without building the string.
    is_complete = reduce(
        and_, (col(name).isNotNull() for name in (*fields, "cost_usd"))
    )
    return df.withColumn(
        "evidence", when(is_complete, concat_ws("", *parts, lit("cost_usd="), cost))
    )


def filter_lines_by_day(line_items: DataFrame, date_df: DataFrame) -> DataFrame:
    """Filter line items to the ``usage_date`` in ``date_df`` (at most one row). Only that day's files are read."""
    return line_items.filter(col("usage_date") == date_df.select("usage_date").scalar())


def line_evidence(line_items: DataFrame, date_df: DataFrame) -> DataFrame:
    """Format each line item on the given date as one line of evidence."""
    return with_evidence(filter_lines_by_day(line_items, date_df), LINE_FIELDS).select(
        "usage_date", "cost_usd", "evidence"
    )


def top_contributors(
    line_items: DataFrame,
    date_df: DataFrame,
    count: int = 25,
    fields: Sequence[str] = CONTRIBUTOR_FIELDS,
) -> DataFrame:
    """Return the day's top ``count`` groups of ``fields`` by cost rounded to cents, breaking ties by field values."""
    totals = (
        filter_lines_by_day(line_items, date_df)
        .groupBy("usage_date", *fields)
        .agg(rounded_sum().alias("cost_usd"))
    )
    sort_order = [desc_nulls_last("cost_usd"), *map(asc_nulls_last, fields)]
    return top_n_per_group(totals, count, sort_order, rank="cost_rank")


def contributor_evidence(
    contributors: DataFrame, fields: Sequence[str] = CONTRIBUTOR_FIELDS
) -> DataFrame:
    """Add ``evidence`` to contributors. Null tags get a placeholder, since untagged spend can also cause a spike."""
    return with_evidence(
        contributors.fillna(MISSING_TAG_PLACEHOLDER, list(fields)), fields
    )


def quote_all(evidence: DataFrame) -> DataFrame:
    """Concatenate all evidence into one ``summary`` row by descending cost. For small inputs such as contributors."""
    sorted_lines = sort_array(collect_list(struct(-col("cost_usd"), "evidence")))[
        "evidence"
    ]
    summary = concat(
        F.count("*").cast("string"), lit(" lines: "), array_join(sorted_lines, "; ")
    )
    return evidence.dropna(subset="evidence").agg(
        when(F.count("*") > 0, summary).alias("summary")
    )


def spend_summary(evidence: DataFrame) -> DataFrame:
    """Return one row with ``evidence_lines`` and a plain-English ``summary`` of total and per-service cost."""
    by_service = evidence.dropna(subset="evidence").groupBy("service")
    service_totals = by_service.agg(
        F.count("*").alias("lines"), exact_sum().alias("cost")
    )
    service_text = format_string(
        "%s %s USD", "service", round_to_cents("cost").cast("string")
    )
    parts = sort_array(collect_list(struct(-col("cost"), service_text.alias("text"))))[
        "text"
    ]
    template = "%d lines cost %s USD in all. By service, the costliest first: %s."
    summary = format_string(
        template,
        F.sum("lines"),
        rounded_sum("cost").cast("string"),
        array_join(parts, ", "),
    )
    line_count = coalesce(F.sum("lines"), lit(0))
    return service_totals.agg(
        line_count.alias("evidence_lines"),
        when(line_count > 0, summary).alias("summary"),
    )


def digest(
    evidence: DataFrame, group_cols: Sequence[str] = (), count: int = 5
) -> DataFrame:
    """Aggregate each group's evidence into ``evidence_lines`` and a ``summary`` of its top ``count`` lines by cost.

    The summary has the format 'N lines; top: ...' and is null for groups without evidence. Only the top
    lines are collected, so groups can be arbitrarily large.
    """
    line_counts = evidence.groupBy(*group_cols).agg(
        count_if(col("evidence").isNotNull()).alias("evidence_lines")
    )
    non_null_evidence = evidence.filter(col("evidence").isNotNull()).select(
        *group_cols, "cost_usd", "evidence"
    )
    top_lines = top_n_per_group(
        non_null_evidence, count, [desc("cost_usd"), asc("evidence")], group_cols
    )

    line_count = F.max("evidence_lines")
    ranked_lines = collect_list(
        when(col("rank").isNotNull(), struct("rank", "evidence"))
    )
    top_lines_text = array_join(sort_array(ranked_lines)["evidence"], "; ")
    summary = when(
        line_count > 0,
        concat(line_count.cast("string"), lit(" lines; top: "), top_lines_text),
    )
    return (
        line_counts.unionByName(top_lines, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(line_count.alias("evidence_lines"), summary.alias("summary"))
    )
