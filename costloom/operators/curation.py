"""Build the typed fact table, dimension tables and daily rollup from raw JSON records."""

from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, grouping, lit, when

from costloom.functions.money import exact_sum
from costloom.operators.record_fields import with_typed_fields
from costloom.schemas import FACT, TAG_COLUMNS, TOTAL_COST, TOTAL_QUANTITY

FACT_FIELDS = tuple(name for name in FACT.names if name != "filename")
DIMENSIONS = {
    "account": ("account_id", "cloud_vendor"),
    "service": ("service",),
    "tags": TAG_COLUMNS,
}
ROLLUP_KEYS = (
    "usage_date",
    "account_id",
    "cloud_vendor",
    "service",
    "region",
    "usage_type",
    "unit",
    *TAG_COLUMNS,
)


def build_fact(raw_records: DataFrame, whole_amounts: bool = False) -> DataFrame:
    """Parse each raw record into a typed fact row, retaining malformed and duplicate records.

    ``whole_amounts`` parses quantity and cost as whole numbers, to reconcile with warehouses that cast
    them to a numeric type with zero scale.
    """
    return with_typed_fields(
        raw_records, *FACT_FIELDS, whole_amounts=whole_amounts
    ).select(*FACT.names)


def dimension(line_items: DataFrame, name: str) -> DataFrame:
    """Return the distinct members of the account, service or tags dimension, including nulls."""
    return line_items.select(*DIMENSIONS[name]).distinct()


def fact_profile(fact: DataFrame) -> DataFrame:
    """Return one row of validation metrics for the fact table: row counts, date range and totals."""
    return fact.agg(*_profile_aggregates())


def summarize_model(
    fact: DataFrame, expected_date_range: tuple[date, date] = (date.min, date.max)
) -> DataFrame:
    """Compute all dimension members and profile metrics in one scan. Use ``ModelSummary`` to read the result."""
    min_date, max_date = (
        lit(day.isoformat()).cast("date") for day in expected_date_range
    )
    out_of_range_count = count_if(~col("usage_date").between(min_date, max_date)).alias(
        "unexpected_rows"
    )
    dimension_name = coalesce(
        *(when(grouping(columns[0]) == 0, name) for name, columns in DIMENSIONS.items())
    )
    grouped = fact.groupingSets(list(DIMENSIONS.values()), *chain(*DIMENSIONS.values()))
    return grouped.agg(
        dimension_name.alias("dimension"), *_profile_aggregates(), out_of_range_count
    )


class ModelSummary:
    """Accessor for the dimensions and profile in the materialized output of ``summarize_model``."""

    def __init__(self, summary: DataFrame):
        self._summary = summary

    def dimension(self, name: str) -> DataFrame:
        """Return the members of the account, service or tags dimension."""
        return self._summary.filter(col("dimension") == name).select(*DIMENSIONS[name])

    def profile(self) -> DataFrame:
        """Return one row with the ``fact_profile`` metrics, dimension row counts and ``unexpected_rows``."""

        def sum_metric(name: str) -> Column:
            return F.sum(when(col("dimension") == "service", col(name)))

        def sum_row_counts(name: str) -> Column:
            return coalesce(sum_metric(name), lit(0)).alias(name)

        count_columns = {
            "account_rows": "account",
            "service_rows": "service",
            "tag_rows": "tags",
        }
        return self._summary.agg(
            sum_row_counts("fact_rows"),
            sum_row_counts("undated_rows"),
            F.min("min_dt").alias("min_dt"),
            F.max("max_dt").alias("max_dt"),
            sum_metric("total_qty").cast(TOTAL_QUANTITY).alias("total_qty"),
            sum_metric("total_cost").cast(TOTAL_COST).alias("total_cost"),
            *(
                count_if(col("dimension") == name).alias(column)
                for column, name in count_columns.items()
            ),
            sum_row_counts("unexpected_rows"),
        )


def _profile_aggregates() -> list[Column]:
    return [
        count("*").alias("fact_rows"),
        count_if(col("usage_date").isNull()).alias("undated_rows"),
        F.min("usage_date").alias("min_dt"),
        F.max("usage_date").alias("max_dt"),
        F.sum("usage_qty").cast(TOTAL_QUANTITY).alias("total_qty"),
        exact_sum().alias("total_cost"),
    ]


def daily_rollup(line_items: DataFrame) -> DataFrame:
    """Aggregate line item count, quantity and cost by day and attribute combination."""
    return line_items.groupBy(*ROLLUP_KEYS).agg(
        count("*").alias("line_count"),
        F.sum("usage_qty").cast(TOTAL_QUANTITY).alias("total_qty"),
        exact_sum().alias("total_cost"),
    )


def whole_dollar_drift(line_items: DataFrame) -> DataFrame:
    """Compute the error per day and service from rounding each line item to whole dollars before summing."""
    rounded_cost = F.round("cost_usd", 0)
    return line_items.groupBy("usage_date", "service").agg(
        exact_sum().alias("exact_cost"),
        exact_sum(rounded_cost).alias("whole_cost"),
        (exact_sum(rounded_cost) - exact_sum()).cast(TOTAL_COST).alias("drift"),
        count_if((col("cost_usd") != 0) & (rounded_cost == 0)).alias("zeroed_lines"),
    )
