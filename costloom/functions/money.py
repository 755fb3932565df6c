"""Exact monetary arithmetic. Amounts stay decimal unless a function explicitly returns a double."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_mod
from pyspark.sql.types import DecimalType

from costloom.schemas import REPORTED_COST, TOTAL_COST

MICROS_PER_DOLLAR = 1_000_000


def exact_sum(cost: Column | str = "cost_usd") -> Column:
    """Return the exact sum of the non-null values, or null if there are none."""
    return F.sum(cost).cast(TOTAL_COST)


def sum_or_zero(cost: Column | str = "cost_usd") -> Column:
    """Return the exact sum, treating nulls as zero."""
    return coalesce_zero(F.sum(cost))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with zero and cast the amount to ``TOTAL_COST``."""
    return coalesce(amount, lit(0)).cast(TOTAL_COST)


def round_to_cents(amount: Column | str) -> Column:
    """Round the amount half away from zero to two decimal places for reporting."""
    return F.round(amount, 2).cast(REPORTED_COST)


def rounded_sum(cost: Column | str = "cost_usd") -> Column:
    """Compute the exact sum, then round it to cents."""
    return round_to_cents(F.sum(cost))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two amounts as a double, or null if the denominator is zero.

    Both operands are first scaled to whole micro-dollars. A double represents those exactly, so equal
    ratios of different amounts compare equal and rankings fall through to their tie-breaker.
    """
    return try_divide(
        (numerator * MICROS_PER_DOLLAR).cast("double"),
        (denominator * MICROS_PER_DOLLAR).cast("double"),
    )


def rounded_quotient(
    numerator: Column, denominator: Column, result_type: DecimalType = REPORTED_COST
) -> Column:
    """Divide and round once, half away from zero, to ``result_type``. Return null if the denominator is zero.

    High-precision decimal division keeps only six places, so 1.7049999 would round to 1.705000 and then 1.71.
    Truncating to one place beyond the target scale is exact and avoids this double rounding.
    """
    scale = result_type.scale + 1
    scaled_numerator = numerator * 10**scale
    truncated = try_divide(
        scaled_numerator - try_mod(scaled_numerator, denominator), denominator
    )
    quotient = truncated.cast(DecimalType(36 - scale, 0)) * lit(
        Decimal(1).scaleb(-scale)
    )
    return F.round(quotient, result_type.scale).cast(result_type)
