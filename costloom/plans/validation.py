"""Reconciliation checks that fail a job when row counts or costs differ between steps."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from costloom.errors import ValidationError
from costloom.functions.money import exact_sum


class ControlTotals(NamedTuple):
    """Line item count and total cost, which every step must preserve."""

    lines: int
    cost: Decimal | None


def control_totals(
    df: DataFrame, cost_column: str = "cost_usd", count_column: str | None = None
) -> ControlTotals:
    """Compute the line item count and total cost. For pre-aggregated rows, pass a ``count_column`` to sum."""
    line_count = (
        count("*") if count_column is None else coalesce(F.sum(count_column), lit(0))
    )
    return ControlTotals(*df.agg(line_count, exact_sum(cost_column)).first())


def require_equal(description: str, expected: object, actual: object) -> None:
    """Raise ``ValidationError`` if the two values differ."""
    if expected != actual:
        raise ValidationError(f"{description}: expected {expected}, found {actual}")
