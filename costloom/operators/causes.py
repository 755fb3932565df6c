"""Spike cause labels and rule-based classification by cost or keyword matches."""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    element_at,
    lit,
    nullif,
    regexp_extract_all,
    struct,
    translate,
    trim,
    when,
)

from costloom.functions.lookup import lookup

UNKNOWN = "unknown"

# All valid cause labels, in tie-breaking priority order.
CAUSES = (
    "new_deployment_or_scale_up",
    "logging_or_observability_spike",
    "data_egress_or_network_spike",
    "storage_growth",
    "misconfiguration",
    "seasonal_or_expected_increase",
    "unknown",
)

# Services and usage types associated with each cause.
CAUSE_SERVICES = {
    "new_deployment_or_scale_up": ("ec2", "eks", "lambda"),
    "logging_or_observability_spike": ("cloudwatch",),
    "storage_growth": ("s3", "rds"),
}
CAUSE_USAGE_TYPES = {
    "new_deployment_or_scale_up": ("compute_hours", "requests"),
    "logging_or_observability_spike": ("log_ingest_gb",),
    "data_egress_or_network_spike": ("data_transfer_gb",),
    "storage_growth": ("storage_gb_month", "iops"),
}
CAUSE_KEYWORDS = {
    cause: CAUSE_SERVICES.get(cause, ()) + types
    for cause, types in CAUSE_USAGE_TYPES.items()
}


def cause_of_usage_type(usage_type: Column) -> Column:
    """Map a usage type to its cause, defaulting to 'unknown'."""
    usage_type_to_cause = {
        name: cause for cause, names in CAUSE_USAGE_TYPES.items() for name in names
    }
    return lookup(usage_type, usage_type_to_cause, UNKNOWN)


def costliest_cause(contributors: DataFrame) -> DataFrame:
    """Return one row with the ``likely_cause`` that has the highest total ``cost_usd`` across contributors.

    Contributors are mapped to causes by usage type, falling back to service. The result is 'unknown' if a single
    unmapped service costs more than any cause, and null if there are no contributors.
    """
    service_to_cause = {
        name: cause for cause, names in CAUSE_SERVICES.items() for name in names
    }
    cause = lookup(
        translate(trim("service"), ascii_uppercase, ascii_lowercase),
        service_to_cause,
        UNKNOWN,
    )
    if "usage_type" in contributors.columns:
        cause = coalesce(
            nullif(cause_of_usage_type(col("usage_type")), lit(UNKNOWN)), cause
        )
    grouped = contributors.groupBy(
        cause.alias("cause"), when(cause == UNKNOWN, col("service"))
    )
    sort_key = struct("cost", -array_position(lit(list(CAUSES)), col("cause")), "cause")
    top_cause = when(F.max("cost") > 0, F.max(sort_key)["cause"]).when(
        count("*") > 0, UNKNOWN
    )
    return grouped.agg(F.sum("cost_usd").alias("cost")).agg(
        top_cause.alias("likely_cause")
    )


def _keyword_pattern(keywords: Iterable[str]) -> str:
    return rf"(?i)(?<!\w)(?:{'|'.join(map(re.escape, keywords))})(?!\w)"


def classify_by_keywords(
    df: DataFrame, text_col: str, keywords: Mapping[str, Sequence[str]] = CAUSE_KEYWORDS
) -> DataFrame:
    """Add ``likely_cause``, the label with the most keyword matches in ``text_col``, and its ``keyword_hits``.

    Matching is whole-word and ASCII case-insensitive. Text with no matches is 'unknown'; null text yields nulls.
    """
    # Extract all keywords in a single scan of the text, then count per label within the short list of matches.
    matches = regexp_extract_all(
        text_col, lit(_keyword_pattern(chain(*keywords.values()))), 0
    )

    def count_hits(label: str) -> Column:
        return array_size(
            F.filter(
                "_found", lambda word: word.rlike(_keyword_pattern(keywords[label]))
            )
        )

    max_hits = array_max("_hits")
    top_label = element_at(
        lit(list(keywords)), array_position("_hits", max_hits).cast("int")
    )
    label = when(max_hits > 0, top_label).when(max_hits == 0, UNKNOWN)
    return (
        df.withColumn("_found", matches)
        .withColumn("_hits", array(*map(count_hits, keywords)))
        .withColumns({"keyword_hits": max_hits, "likely_cause": label})
        .drop("_found", "_hits")
    )
