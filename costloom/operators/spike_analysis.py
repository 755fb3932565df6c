"""Spike analysis: alternative baselines, spike episodes, and alert sensitivity to settings and late-arriving data."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    inline,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    weekday,
    when,
)

from costloom.functions.dates import to_epoch_day, load_day
from costloom.functions.money import exact_sum, coalesce_zero, safe_ratio
from costloom.operators.pricing import SurgeConfig, adjust_cost
from costloom.operators.relational import top_n_per_group
from costloom.operators.spikes import (
    DEFAULT_RULE,
    SpikeRule,
    daily_totals,
    score_days,
    with_scores,
)
from costloom.schemas import TOTAL_COST

ACCOUNT = ("account_id",)


def account_totals(lines: DataFrame) -> DataFrame:
    """Return daily totals per account, excluding line items with a null ``account_id``."""
    return daily_totals(lines.filter(col("account_id").isNotNull()), ACCOUNT)


def resource_calendar_spikes(
    lines: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Detect spikes per resource against a calendar-day baseline, counting days without usage as zero.

    A resource is scored only once it has a full lookback period of history, and only if its baseline is positive.
    """
    resource_window = Window.partitionBy("resource_id").orderBy("day")
    baseline_df = (
        daily_totals(lines.filter(col("resource_id").isNotNull()), ["resource_id"])
        .withColumn("day", to_epoch_day())
        .withColumns(
            {
                "age": col("day") - first("day").over(resource_window),
                "baseline_sum": F.sum("total_cost").over(
                    resource_window.rangeBetween(-rule.lookback, -1)
                ),
                "baseline_days": lit(rule.lookback),
            }
        )
        .filter((col("age") >= rule.lookback) & (col("baseline_sum") > 0))
    )
    spikes_df = with_scores(baseline_df, rule).filter("is_spike")
    return spikes_df.select(
        "resource_id", "usage_date", "total_cost", "trailing_avg_7d", "spike_ratio"
    )


def clean_baseline_spikes(
    lines: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Detect account spikes, excluding earlier spikes from the baseline so they cannot mask a sustained surge.

    Each day's result depends on the previous results, which a window frame cannot express. Instead, each
    account's daily totals (at most one per calendar day) are collected into an array and folded in date order.
    """
    cost_type = TOTAL_COST.simpleString()
    spike_type = f"struct<usage_date:date,total_cost:{cost_type},baseline_sum:{cost_type},baseline_days:int>"
    zero = lit(0).cast(TOTAL_COST)

    def build_state(recent: Column, recent_sum: Column, spikes: Column) -> Column:
        """Build the accumulator. ``recent`` holds the trailing totals, oldest first, with spikes set to null."""
        return struct(
            recent.alias("recent"),
            recent_sum.alias("recent_sum"),
            spikes.alias("spikes"),
        )

    def score_day(acc: Column, day: Column) -> Column:
        recent = acc["recent"]
        recent_sum = acc["recent_sum"]
        spikes = acc["spikes"]
        baseline_days = size(array_compact(recent))
        is_spike = (recent_sum > 0) & rule.is_met(
            day["total_cost"], recent_sum, baseline_days
        )
        spike = struct(
            day["usage_date"], day["total_cost"], recent_sum, baseline_days
        ).cast(spike_type)

        def slide_window(total: Column, detected_spikes: Column) -> Column:
            next_sum = recent_sum - coalesce(recent[0], zero) + coalesce(total, zero)
            next_recent = array_append(F.slice(recent, 2, rule.lookback), total)
            return build_state(next_recent, next_sum.cast(TOTAL_COST), detected_spikes)

        null_cost = lit(None).cast(TOTAL_COST)
        return when(
            is_spike, slide_window(null_cost, array_append(spikes, spike))
        ).otherwise(slide_window(day["total_cost"], spikes))

    initial_state = build_state(
        array_repeat(lit(None).cast(TOTAL_COST), rule.lookback),
        zero,
        array().cast(f"array<{spike_type}>"),
    )
    spikes_df = (
        account_totals(lines.filter(col("cost_usd").isNotNull()))
        .groupBy("account_id")
        .agg(sort_array(collect_list(struct("usage_date", "total_cost"))).alias("days"))
        .select(
            "account_id", inline(aggregate("days", initial_state, score_day)["spikes"])
        )
    )
    return with_scores(spikes_df, rule).select(
        "account_id",
        "usage_date",
        "total_cost",
        col("trailing_avg_7d").alias("clean_avg_7d"),
        "spike_ratio",
    )


def seasonal_spike_check(
    lines: DataFrame,
    lookback_weeks: int = 4,
    min_weeks: int = 2,
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Return account spikes, flagged ``is_expected`` if they are normal for the same weekday in previous weeks."""
    weekday_window = (
        Window.partitionBy("account_id", weekday("usage_date"))
        .orderBy(to_epoch_day())
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    weeks_seen = col("weeks_seen")
    weekday_sum = col("weekday_sum")
    is_weekday_spike = rule.is_met(col("total_cost"), weekday_sum, weeks_seen)
    return (
        score_days(account_totals(lines), ACCOUNT, rule)
        .withColumns(
            {
                "weeks_seen": count("total_cost").over(weekday_window),
                "weekday_sum": F.sum("total_cost").over(weekday_window),
            }
        )
        .filter("is_spike")
        .select(
            "account_id",
            "usage_date",
            "total_cost",
            weeks_seen.cast("int").alias("weeks_seen"),
            safe_ratio(weekday_sum, weeks_seen).alias("weekday_avg"),
            (
                (weeks_seen >= min_weeks)
                & (coalesce_zero(weekday_sum) > 0)
                & ~is_weekday_spike
            ).alias("is_expected"),
        )
    )


def spike_episodes(lines: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Group each account's spikes on consecutive calendar days into episodes, one row per episode."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    episode_id = to_epoch_day() - row_number().over(
        Window.partitionBy("account_id").orderBy("usage_date")
    )
    return (
        score_days(account_totals(lines), ACCOUNT, rule)
        .filter("is_spike")
        .withColumn("run", episode_id)
        .groupBy("account_id", "run")
        .agg(
            F.min("usage_date").alias("start_date"),
            F.max("usage_date").alias("end_date"),
            count("*").cast("int").alias("spike_days"),
            exact_sum("total_cost").alias("total_cost"),
            F.max("spike_ratio").alias("peak_ratio"),
        )
        .drop("run")
    )


def day_over_day_movers(lines: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the ``top_n`` accounts per day by spend increase over the previous calendar day."""
    window = Window.partitionBy("account_id").orderBy("usage_date")
    has_previous_day = datediff("usage_date", lag("usage_date").over(window)) == 1
    increases_df = (
        account_totals(lines)
        .withColumn("total_cost", coalesce_zero("total_cost"))
        .withColumn(
            "previous_cost",
            coalesce_zero(when(has_previous_day, lag("total_cost").over(window))),
        )
        .withColumn(
            "cost_increase", (col("total_cost") - col("previous_cost")).cast(TOTAL_COST)
        )
        .filter(col("cost_increase") > 0)
    )
    order_by = [desc("cost_increase"), asc("account_id")]
    return top_n_per_group(
        increases_df, top_n, order_by, ["usage_date"], "mover_rank"
    ).select(
        "usage_date",
        "mover_rank",
        "account_id",
        "total_cost",
        "previous_cost",
        "cost_increase",
    )


def threshold_sweep(
    lines: DataFrame,
    lookbacks: Sequence[int] = (3, 7, 14, 28),
    threshold_percents: Sequence[int] = (130, 150, 170, 200, 300),
) -> DataFrame:
    """Count the account alerts that each combination of lookback and threshold would have raised.

    All combinations are computed as columns in a single pass, then expanded into rows after the final aggregation.
    """
    percents = sorted(threshold_percents)
    param_grid = list(product(lookbacks, percents))
    # Compute each baseline as the difference of two running totals, so runtime does not grow with the lookback.
    account_window = Window.partitionBy("account_id").orderBy("usage_date")
    preceding = account_window.rowsBetween(Window.unboundedPreceding, -1)
    running = {
        "sum": coalesce_zero(F.sum("total_cost").over(preceding)),
        "days": count("total_cost").over(preceding),
    }
    baseline_cols = {
        f"{name}_{lookback}": col(name) - lag(name, lookback, 0).over(account_window)
        for name, lookback in product(running, lookbacks)
    }

    def get_max_threshold_met(lookback: int) -> Column:
        """Return the highest threshold a day meets, 0 if it meets none, or null if it cannot be scored."""
        total, baseline_sum, baseline_days = map(
            col, ["total_cost", f"sum_{lookback}", f"days_{lookback}"]
        )
        max_threshold = when(total.isNull() | (baseline_sum == 0), None)
        for previous_percent, percent in pairwise([0, *percents]):
            rule = SpikeRule(lookback, Decimal(percent) / 100)
            max_threshold = max_threshold.when(
                ~rule.is_met(total, baseline_sum, baseline_days), previous_percent
            )
        return max_threshold.otherwise(percents[-1])

    def build_alert_metrics(lookback: int, percent: int) -> Column:
        spike_count = col(f"spikes_{lookback}_{percent}")
        return struct(
            lit(lookback).alias("lookback"),
            lit(percent).alias("threshold_pct"),
            coalesce(F.sum(f"scored_{lookback}"), lit(0)).alias("scored_days"),
            coalesce(F.sum(spike_count), lit(0)).alias("spike_days"),
            count_if(spike_count > 0).alias("spiking_accounts"),
        )

    return (
        account_totals(lines)
        .withColumns(running)
        .withColumns(baseline_cols)
        .withColumns(
            {
                f"reached_{lookback}": get_max_threshold_met(lookback)
                for lookback in lookbacks
            }
        )
        .groupBy("account_id")
        .agg(
            *(
                count(f"reached_{lookback}").alias(f"scored_{lookback}")
                for lookback in lookbacks
            ),
            *(
                count_if(col(f"reached_{lookback}") >= percent).alias(
                    f"spikes_{lookback}_{percent}"
                )
                for lookback, percent in param_grid
            ),
        )
        .agg(
            array(*(build_alert_metrics(*params) for params in param_grid)).alias(
                "outcomes"
            )
        )
        .select(inline("outcomes"))
    )


def restated_anomalies(
    lines: DataFrame, grace_days: int = 1, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Return the days that spike in the on-time data (loaded within ``grace_days``), the full data, or both."""
    is_on_time = datediff(load_day(), "usage_date") <= grace_days
    totals_df = daily_totals(lines.withColumn("on_time", is_on_time), ["on_time"])
    scenarios = when(col("on_time"), lit(["ontime", "final"])).otherwise(lit(["final"]))
    costs_df = totals_df.select(
        explode(scenarios).alias("view"),
        "usage_date",
        col("total_cost").alias("cost_usd"),
    )
    return _compare_spike_scenarios(costs_df, "ontime", "final", rule)


def alert_rehearsal(
    lines: DataFrame, surge: SurgeConfig = SurgeConfig(), rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Test the alert against a simulated surge, returning the days that spike as billed, with the surge, or both."""
    totals_df = (
        adjust_cost(lines, surge)
        .groupBy("usage_date")
        .agg(exact_sum().alias("billed"), exact_sum("adjusted_cost").alias("rehearsed"))
    )
    costs_df = totals_df.unpivot(
        "usage_date", ["billed", "rehearsed"], "view", "cost_usd"
    )
    return _compare_spike_scenarios(costs_df, "billed", "rehearsed", rule)


def _compare_spike_scenarios(
    costs_df: DataFrame, before: str, after: str, rule: SpikeRule
) -> DataFrame:
    """Score two scenarios over the same days and label each spike as confirmed, appeared or vanished."""

    def get_scenario_value(scenario: str, column: str) -> Column:
        return F.max(when(col("view") == scenario, col(column)))

    was_spike = get_scenario_value(before, "is_spike")
    is_spike = get_scenario_value(after, "is_spike")
    status = (
        when(was_spike & is_spike, "confirmed")
        .when(is_spike, "appeared")
        .when(was_spike, "vanished")
    )
    return (
        score_days(daily_totals(costs_df, ["view"]), ["view"], rule)
        .groupBy("usage_date")
        .agg(
            *(
                get_scenario_value(scenario, "total_cost").alias(f"{scenario}_cost")
                for scenario in (before, after)
            ),
            *(
                get_scenario_value(scenario, "spike_ratio").alias(f"{scenario}_ratio")
                for scenario in (before, after)
            ),
            status.alias("verdict"),
        )
        .filter(col("verdict").isNotNull())
    )
