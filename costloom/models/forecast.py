"""Forecast next week's spend per service as a recent level multiplied by weekday seasonality.

Both are estimated with medians, so past spikes do not inflate the forecast as they would a trailing average.
Seasonality is fitted on the full history. Each service's series starts on its first usage date, so forecasts for
new services are not biased downward by leading zeros.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    date_sub,
    datediff,
    explode,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from costloom.functions.money import coalesce_zero
from costloom.operators.spikes import daily_totals
from costloom.sources.scratch import materialize

LEVEL_WEEKS = 3


def forecast_spend(
    line_items: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Compute ``forecast_cost`` for ``horizon_days`` days from ``start_date``, for each service with prior usage.

    Only line items before ``start_date`` are used for fitting. ``actual_cost`` is the day's billed cost so far.
    """
    daily_costs = materialize(
        _daily_service_costs(line_items, start_date, horizon_days), "forecast-days"
    )
    history = daily_costs.filter(col("age") > 0)
    global_history = history.groupBy("age", "weekday").agg(
        F.sum("actual_cost").alias("actual_cost")
    )

    # Seasonality is noisy for small services, so average it with the global weekday factors (7 rows).
    global_factor = coalesce("shared", lit(1.0))
    factors = (
        daily_costs.join(
            _weekday_seasonality(history, ["service"], "own"),
            ["service", "weekday"],
            "left",
        )
        .join(
            broadcast(_weekday_seasonality(global_history, [], "shared")),
            "weekday",
            "left",
        )
        .withColumn("factor", (coalesce("own", global_factor) + global_factor) / 2)
    )
    is_recent = col("age").between(1, 7 * LEVEL_WEEKS)
    level = median(
        when(is_recent, try_divide(col("actual_cost").cast("double"), "factor"))
    )
    forecast = coalesce(level.over(Window.partitionBy("service")), lit(0.0)) * col(
        "factor"
    )
    return (
        factors.withColumn("forecast_cost", forecast)
        .filter(col("age") <= 0)
        .select("service", "usage_date", "forecast_cost", "actual_cost")
    )


def _daily_service_costs(
    line_items: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Build zero-filled daily costs per service over the history and horizon; ``age`` is days before ``start_date``.

    Older empty weeks carry no weekday signal and are omitted, so an outlier date cannot add centuries of rows.
    """
    totals = daily_totals(line_items.filter(col("service").isNotNull()), ["service"])
    totals = totals.withColumn("age", datediff(lit(start_date), "usage_date")).drop(
        "usage_date"
    )
    totals = materialize(totals, "service-days")
    age, week = col("age"), col("week")
    required_weeks = sequence(lit(-(horizon_days // 7)), lit(LEVEL_WEEKS))
    weeks = array_union(collect_set(ceil(age / 7).cast("int")), required_weeks)
    return (
        totals.filter(age > 0)
        .groupBy("service")
        .agg(F.max(age).alias("first_age"), weeks.alias("weeks"))
        .withColumn("week", explode("weeks"))
        .withColumn("age", explode(sequence(7 * week - 6, 7 * week)))
        .filter(age.between(1 - horizon_days, col("first_age")))
        .join(totals, ["service", "age"], "left")
        .withColumn("usage_date", date_sub(lit(start_date), age))
        .select(
            "service",
            "usage_date",
            age,
            weekday("usage_date").alias("weekday"),
            coalesce_zero("total_cost").alias("actual_cost"),
        )
    )


def _weekday_seasonality(
    history: DataFrame, series_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the median ratio of daily cost to weekly median cost, per series and weekday."""
    week_window = Window.partitionBy(*series_keys, ceil(col("age") / 7))
    weekly_median = median("actual_cost").over(week_window)
    ratios = history.withColumn(
        output_col, when(weekly_median > 0, col("actual_cost") / weekly_median)
    )
    return ratios.groupBy(*series_keys, "weekday").agg(
        median(output_col).alias(output_col)
    )
