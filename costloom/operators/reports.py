"""Spend reports over line items. Money is summed exactly and rounded only for display."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    dayofmonth,
    desc_nulls_last,
    explode,
    grouping,
    lag,
    last_day,
    lit,
    map_from_entries,
    struct,
    trunc,
    try_element_at,
    when,
)

from costloom.functions.dates import trailing_dates
from costloom.functions.money import (
    exact_sum,
    coalesce_zero,
    safe_ratio,
    rounded_sum,
    rounded_quotient,
    sum_or_zero,
)
from costloom.schemas import TOTAL_COST

ENVIRONMENTS = ("prod", "staging", "dev")
CUBE_COLUMNS = ("cloud_vendor", "service", "region", "env")
CALENDAR_DAYS = 60


def _latest_usage_date(lines: DataFrame) -> Column:
    # As a scalar subquery the day becomes a partition filter, which a join to it would not.
    return lines.agg(F.max("usage_date")).scalar()


def spend_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Spend per combination of ``keys``, largest first."""
    spend = lines.groupBy(*keys).agg(rounded_sum().alias("cost_usd"))
    return spend.orderBy(desc_nulls_last("cost_usd"), *map(asc_nulls_last, keys))


def daily_spend(lines: DataFrame) -> DataFrame:
    """Spend per day, oldest first; undated lines form the last row."""
    spend = lines.groupBy("usage_date").agg(rounded_sum().alias("total_cost_usd"))
    return spend.orderBy(asc_nulls_last("usage_date"))


def spend_by_service(lines: DataFrame) -> DataFrame:
    """Spend per service, largest first."""
    return spend_by(lines, "service")


def spend_by_team(lines: DataFrame, env: str = "prod") -> DataFrame:
    """Spend per team in one environment, largest first."""
    return spend_by(lines.filter(col("env") == env), "team")


def latest_day_services(lines: DataFrame) -> DataFrame:
    """Spend per service on the newest usage day, largest first, with that ``usage_date``."""
    return spend_by(
        lines.filter(col("usage_date") == _latest_usage_date(lines)),
        "usage_date",
        "service",
    )


def day_drilldown(lines: DataFrame, day: date) -> DataFrame:
    """One day's spend per service and team, largest first, with that ``usage_date``."""
    return spend_by(
        lines.filter(col("usage_date") == day), "usage_date", "service", "team"
    )


def date_spine(lines: DataFrame, days: int = CALENDAR_DAYS) -> DataFrame:
    """The last ``days`` calendar days up to the newest usage day, each with its line count, even if 0."""
    counts = lines.groupBy("usage_date").agg(count("*").alias("line_count"))
    last = counts.agg(F.max("usage_date").alias("last_day"))
    calendar = last.select(
        explode(trailing_dates(col("last_day"), days)).alias("usage_date")
    )
    return calendar.join(counts, "usage_date", "left").fillna({"line_count": 0})


def account_day_calendar(lines: DataFrame, days: int = CALENDAR_DAYS) -> DataFrame:
    """A gap-free spend series per account over the last ``days`` days, with zeros on idle days.

    Each account's few daily totals are packed into a map and unfolded along the calendar, so the
    output, which is the largest data here, is never joined or shuffled.
    """
    in_calendar = datediff("last_day", "usage_date") < days
    figures = struct("line_count", "total_cost")
    accounts = (
        lines.filter(col("account_id").isNotNull())
        .withColumn("last_day", _latest_usage_date(lines))
        .groupBy(
            "account_id", "last_day", when(in_calendar, col("usage_date")).alias("day")
        )
        .agg(count("*").alias("line_count"), exact_sum().alias("total_cost"))
        .groupBy("account_id", "last_day")
        .agg(
            collect_list(when(col("day").isNotNull(), struct("day", figures))).alias(
                "active"
            )
        )
        .withColumn("active", map_from_entries("active"))
    )
    found = try_element_at("active", col("usage_date"))
    return accounts.withColumn(
        "usage_date", explode(trailing_dates(col("last_day"), days))
    ).select(
        "account_id",
        "usage_date",
        coalesce(found["line_count"], lit(0)).alias("line_count"),
        coalesce_zero(found["total_cost"]).alias("total_cost"),
    )


def month_to_date_spend(lines: DataFrame) -> DataFrame:
    """Each account's running spend within the month, projected to month end at the same pace."""
    month_so_far = Window.partitionBy(
        "account_id", trunc("usage_date", "month")
    ).orderBy("usage_date")
    days_in_month = dayofmonth(last_day("usage_date"))
    projected = rounded_quotient(
        col("mtd_cost") * days_in_month, dayofmonth("usage_date")
    )
    return (
        lines.filter(col("usage_date").isNotNull())
        .groupBy("account_id", "usage_date")
        .agg(sum_or_zero().alias("day_cost"))
        .withColumn("mtd_cost", F.sum("day_cost").over(month_so_far).cast(TOTAL_COST))
        .withColumn("projected_cost", projected)
    )


def monthly_showback(lines: DataFrame) -> DataFrame:
    """A statement per month and team: spend by environment, share of the month and monthly change."""
    env = col("env")
    cost = col("cost_usd")
    total = col("total_cost")
    statements = (
        lines.filter(col("usage_date").isNotNull())
        .groupBy(trunc("usage_date", "month").alias("usage_month"), "team", "env")
        .agg(exact_sum().alias("cost_usd"))
        .groupBy("usage_month", "team")
        .agg(
            sum_or_zero().alias("total_cost"),
            *(
                sum_or_zero(when(env == name, cost)).alias(f"{name}_cost")
                for name in ENVIRONMENTS
            ),
            sum_or_zero(when(env.isNull() | ~env.isin(*ENVIRONMENTS), cost)).alias(
                "other_cost"
            ),
        )
    )
    team_months = Window.partitionBy("team").orderBy("usage_month")
    follows_directly = lag("usage_month").over(team_months) == add_months(
        "usage_month", -1
    )
    return statements.select(
        "*",
        safe_ratio(total, F.sum(total).over(Window.partitionBy("usage_month"))).alias(
            "month_share"
        ),
        when(follows_directly, total - lag(total).over(team_months))
        .cast(TOTAL_COST)
        .alias("cost_change"),
    )


def spend_cube(lines: DataFrame, columns: tuple[str, ...] = CUBE_COLUMNS) -> DataFrame:
    """Subtotals for every subset of ``columns``; ``grouped_by`` names the subset, or is 'total'.

    The cube multiplies its input by the number of subsets, so it runs on the finest totals.
    """
    finest = lines.groupBy(*columns).agg(
        count("*").alias("line_count"), exact_sum().alias("cost_usd")
    )
    subset = concat_ws(",", *(when(grouping(name) == 0, name) for name in columns))
    subtotals = finest.cube(*columns).agg(
        when(subset == "", "total").otherwise(subset).alias("grouped_by"),
        F.sum("line_count").alias("line_count"),
        rounded_sum().alias("cost_usd"),
    )
    return subtotals.select("grouped_by", *columns, "line_count", "cost_usd")
