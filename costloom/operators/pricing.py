"""Price metered usage and compare billed cost with list prices."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    floor,
    lead,
    lit,
    trunc,
    when,
)

from costloom.errors import ValidationError
from costloom.functions.hashing import deterministic_hash
from costloom.functions.lookup import lookup
from costloom.functions.money import exact_sum, safe_ratio, sum_or_zero
from costloom.schemas import (
    COST,
    LINE_ITEMS,
    QUANTITY,
    RATE,
    RATE_CARD,
    TOTAL_COST,
    TOTAL_QUANTITY,
)

# List prices in dollars per unit of each usage type, and the fallback rate for unlisted types.
LIST_RATES = {
    "compute_hours": Decimal("0.08"),
    "storage_gb_month": Decimal("0.02"),
    "requests": Decimal("0.000002"),
    "data_transfer_gb": Decimal("0.09"),
    "iops": Decimal("0.00001"),
    "log_ingest_gb": Decimal("0.15"),
}
DEFAULT_RATE = Decimal("0.05")


def _cost_at(rate: Column) -> Column:
    return F.round(col("usage_qty") * rate.cast(RATE), COST.scale)


def list_cost(
    rates: Mapping[str, Decimal] = LIST_RATES, default_rate: Decimal = DEFAULT_RATE
) -> Column:
    """Return the usage quantity multiplied by the rate for its usage type, rounded to micro-dollars."""
    return _cost_at(lookup(col("usage_type"), rates, default_rate))


def price_usage(
    usage_df: DataFrame,
    rates: Mapping[str, Decimal] = LIST_RATES,
    default_rate: Decimal = DEFAULT_RATE,
) -> DataFrame:
    """Convert usage rows to line items by adding ``cost_usd`` at list rates.

    Raises ``ValidationError`` with sample rows if any cost would overflow its column, regardless of session settings.
    """
    cost = list_cost(rates, default_rate)
    cost_limit = 10 ** (COST.precision - COST.scale)
    # Smaller quantities cannot overflow, so Parquet statistics let this check skip nearly every file.
    threshold = int(
        (cost_limit - 1) / max(*map(abs, rates.values()), abs(default_rate), Decimal(1))
    )
    quantity = col("usage_qty")
    may_overflow = (quantity >= lit(threshold).cast(QUANTITY)) | (
        quantity <= lit(-threshold).cast(QUANTITY)
    )
    overflow_df = usage_df.filter(may_overflow & (F.abs(cost) >= cost_limit))
    if count := overflow_df.count():
        examples = "; ".join(str(row.asDict()) for row in overflow_df.take(10))
        raise ValidationError(
            f"{count} usage lines cost {cost_limit:,} dollars or more, among them: {examples}"
        )
    return usage_df.withColumn("cost_usd", cost.cast(COST)).select(*LINE_ITEMS.names)


def rate_periods(rate_card_df: DataFrame) -> DataFrame:
    """Convert the rate card to non-overlapping validity periods, using the lowest rate for each start date."""
    product_keys = ["usage_type", "cloud_vendor"]
    period_starts_df = (
        rate_card_df.dropna(subset=RATE_CARD.names)
        .groupBy(*product_keys, "valid_from")
        .agg(F.min("rate_usd").alias("rate_usd"))
    )
    next_start = lead("valid_from").over(
        Window.partitionBy(*product_keys).orderBy("valid_from")
    )
    return period_starts_df.withColumn("valid_to", next_start)


def price_with_rate_card(
    usage_df: DataFrame, rate_card_df: DataFrame, default_rate: Decimal = DEFAULT_RATE
) -> DataFrame:
    """Add the effective ``rate_usd`` for each row's vendor, usage type and date, and the resulting ``cost_usd``.

    Each row matches at most one period, so the join does not fan out or need deduplication. Spark
    broadcasts the rate card if it is small enough.
    """
    periods_df = rate_periods(rate_card_df).withColumnsRenamed(
        {"usage_type": "rated_type", "cloud_vendor": "rated_vendor"}
    )
    join_conditions = [
        col("usage_type") == col("rated_type"),
        col("cloud_vendor") == col("rated_vendor"),
        col("usage_date") >= col("valid_from"),
        col("valid_to").isNull() | (col("usage_date") < col("valid_to")),
    ]
    rate = coalesce("rate_usd", lit(default_rate)).cast(RATE)
    return usage_df.join(periods_df, join_conditions, "left").select(
        *usage_df.columns,
        rate.alias("rate_usd"),
        _cost_at(rate).cast(TOTAL_COST).alias("cost_usd"),
    )


@dataclass(frozen=True)
class SurgeConfig:
    """Line item filters and multiplier range for simulating cost spikes to test alerts."""

    env: str = "prod"
    services: tuple[str, ...] = ("eks", "cloudwatch", "ec2")
    percent: int = 3
    min_multiplier: int = 3
    max_multiplier: int = 10


def adjust_cost(
    line_items_df: DataFrame, config: SurgeConfig = SurgeConfig()
) -> DataFrame:
    """Add ``multiplier`` and ``adjusted_cost``, inflating a sample of the matching line items.

    Sampling uses a hash of the resource and date, so every run selects the same line items.
    """
    sample_hash = deterministic_hash(col("resource_id"), col("usage_date"))
    is_sampled = (
        (col("env") == config.env)
        & col("service").isin(list(config.services))
        & col("resource_id").isNotNull()
        & col("usage_date").isNotNull()
        & (sample_hash % 100 < config.percent)
    )
    num_multipliers = config.max_multiplier - config.min_multiplier + 1
    multiplier = when(
        is_sampled, config.min_multiplier + floor(sample_hash / 100) % num_multipliers
    ).otherwise(1)
    return line_items_df.withColumn("multiplier", multiplier.cast("int")).withColumn(
        "adjusted_cost", (col("cost_usd") * col("multiplier")).cast(TOTAL_COST)
    )


def billed_vs_list(line_items_df: DataFrame, overpriced_factor: int = 3) -> DataFrame:
    """Compare billed cost with list cost per account and usage type, and count overpriced line items."""
    line_list_cost = col("line_list_cost")
    is_overpriced = (line_list_cost > 0) & (
        col("cost_usd") >= line_list_cost * overpriced_factor
    )
    return (
        line_items_df.filter(col("usage_qty").isNotNull() & col("cost_usd").isNotNull())
        .withColumn("line_list_cost", list_cost())
        .groupBy("account_id", "usage_type")
        .agg(
            exact_sum().alias("billed_cost"),
            exact_sum(line_list_cost).alias("list_cost"),
            safe_ratio(exact_sum(), exact_sum(line_list_cost)).alias("billed_ratio"),
            count_if(is_overpriced).alias("overpriced_lines"),
        )
    )


def price_volume_variance(line_items_df: DataFrame) -> DataFrame:
    """Split the month-over-month cost change per service and usage type into volume and price effects.

    ``volume_effect`` is the change in quantity at the previous month's mean price, and ``price_effect`` is the
    remainder. New and retired products have only a volume effect, so a month's rows sum to its total change.
    A month is included if both it and the previous calendar month have line items with a quantity and a cost.
    """
    product_keys = ["service", "usage_type"]
    month = col("usage_month")
    monthly_totals_df = (
        line_items_df.dropna(subset=["usage_date", "usage_qty", "cost_usd"])
        .groupBy(trunc("usage_date", "month").alias("usage_month"), *product_keys)
        .agg(F.sum("usage_qty").alias("quantity"), exact_sum().alias("cost"))
    )

    def sum_for_month(column: str, months_back: int) -> Column:
        return sum_or_zero(when(col("months_back") == months_back, col(column)))

    # Each total is used twice: for its own month and as the baseline for the next month.
    comparison_df = (
        monthly_totals_df.withColumn("months_back", explode(lit([0, 1])))
        .groupBy(add_months(month, "months_back").alias("usage_month"), *product_keys)
        .agg(
            sum_for_month("quantity", 0).cast(TOTAL_QUANTITY).alias("total_qty"),
            sum_for_month("cost", 0).alias("total_cost"),
            sum_for_month("quantity", 1).alias("previous_qty"),
            sum_for_month("cost", 1).alias("previous_cost"),
            (F.min("months_back") == 0).alias("is_billed"),
            (F.max("months_back") == 1).alias("was_billed"),
        )
    )
    window = Window.partitionBy(month)
    cost_change = (col("total_cost") - col("previous_cost")).cast(TOTAL_COST)
    quantity_growth = safe_ratio(
        col("total_qty") - col("previous_qty"), col("previous_qty")
    )
    change_at_previous_price = when(
        col("is_billed"), col("previous_cost").cast("double") * quantity_growth
    )
    volume_effect = coalesce(change_at_previous_price, cost_change.cast("double"))
    return (
        comparison_df.withColumn(
            "is_listed",
            F.max("is_billed").over(window) & F.max("was_billed").over(window),
        )
        .filter("is_listed")
        .select(
            month,
            *product_keys,
            "total_qty",
            "total_cost",
            cost_change.alias("cost_change"),
            volume_effect.alias("volume_effect"),
            (cost_change.cast("double") - volume_effect).alias("price_effect"),
        )
    )


def unit_mismatches(line_items_df: DataFrame) -> DataFrame:
    """Summarize usage not metered in its type's most common unit. Pricing ignores units, so its cost may be wrong."""
    frequency_window = Window.partitionBy("usage_type").orderBy(
        desc("line_count"), "unit"
    )
    return (
        line_items_df.dropna(subset=["usage_type", "unit"])
        .groupBy("usage_type", "unit")
        .agg(F.count("*").alias("line_count"), exact_sum().alias("total_cost"))
        .withColumn("usual_unit", first("unit").over(frequency_window))
        .filter(col("unit") != col("usual_unit"))
    )
