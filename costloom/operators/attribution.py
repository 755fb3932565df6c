"""Attribute cost spikes to the usage types, services and slices that grew relative to their baselines."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    when,
)

from costloom.functions.money import safe_ratio, rounded_quotient, sum_or_zero
from costloom.operators.causes import cause_of_usage_type
from costloom.operators.relational import top_n_per_group
from costloom.operators.spikes import (
    DEFAULT_RULE,
    SpikeRule,
    daily_totals,
    score_days,
    score_lines,
)
from costloom.schemas import TOTAL_COST
from costloom.sources.scratch import materialize

DRILL_COLUMNS = ("account_id", "app", "env", "region", "service", "team", "usage_type")


def explain_account_spikes(
    line_items: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Return each account's spikes, labelled by the highest-cost usage type on the spike date."""
    usage_type_totals = daily_totals(
        line_items.filter(col("account_id").isNotNull()), ["account_id", "usage_type"]
    )
    rank_window = Window.partitionBy("account_id", "usage_date").orderBy(
        desc_nulls_last("total_cost"), asc_nulls_last("usage_type")
    )
    day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    account_totals = (
        # Repartition by account so that ranking within a day and scoring across days share one shuffle.
        usage_type_totals.repartition("account_id")
        .select(
            "account_id",
            "usage_date",
            col("usage_type").alias("top_usage_type"),
            F.sum("total_cost").over(day_window).cast(TOTAL_COST).alias("total_cost"),
            row_number().over(rank_window).alias("rank"),
        )
        .filter(col("rank") == 1)
    )
    spikes = score_days(account_totals, ["account_id"], rule).filter("is_spike")
    return spikes.select(
        "account_id",
        "usage_date",
        "total_cost",
        "spike_ratio",
        "top_usage_type",
        cause_of_usage_type(col("top_usage_type")).alias("likely_cause"),
    )


def _spike_and_baseline_dates(line_items: DataFrame, rule: SpikeRule) -> DataFrame:
    """Map each overall ``spike_date`` to one ``usage_date`` row for itself and one per baseline date.

    There are at most ``lookback + 1`` rows per calendar day, so the result is safe to broadcast.
    """
    dates = array_append(
        collect_list("usage_date").over(rule.frame()), col("usage_date")
    )
    spikes = (
        score_lines(line_items, rule=rule).withColumn("dates", dates).filter("is_spike")
    )
    return spikes.withColumnRenamed("usage_date", "spike_date").select(
        "spike_date",
        "total_cost",
        "baseline_sum",
        "baseline_days",
        explode("dates").alias("usage_date"),
    )


def spike_attribution(
    line_items: DataFrame,
    group_cols: Sequence[str] = ("service", "usage_type"),
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Compare each group's cost with its baseline for every spike. Group excess costs sum to the spike's excess."""
    totals = daily_totals(line_items, group_cols).select(
        *group_cols, "usage_date", col("total_cost").alias("cost_usd")
    )
    is_spike_date = col("usage_date") == col("spike_date")
    cost = col("cost_usd")
    baseline = rounded_quotient(
        sum_or_zero(when(~is_spike_date, cost)), col("baseline_days"), TOTAL_COST
    )
    return (
        totals.join(broadcast(_spike_and_baseline_dates(totals, rule)), "usage_date")
        .groupBy("spike_date", "baseline_days", *group_cols)
        .agg(
            sum_or_zero(when(is_spike_date, cost)).alias("day_cost"),
            baseline.alias("baseline_cost"),
        )
        .select(
            col("spike_date").alias("usage_date"),
            *group_cols,
            "day_cost",
            "baseline_cost",
            (col("day_cost") - col("baseline_cost"))
            .cast(TOTAL_COST)
            .alias("excess_cost"),
        )
    )


def drill_down_root_cause(
    line_items: DataFrame,
    columns: Sequence[str] = DRILL_COLUMNS,
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Drill into each spike one attribute value at a time, while the slice explains at least half of its excess.

    All spikes are processed together in at most one pass per column, each over the previous step's output.
    Intermediate excess costs are scaled by the number of baseline days to avoid rounding.
    """
    cells = _excess_cells(line_items.filter(col("cost_usd").isNotNull()), columns, rule)
    steps = []
    for step_no in range(1, len(columns) + 1):
        cells = materialize(cells, "drill-cells")
        selected_slices = materialize(_best_slices(cells, columns), "drill-step")
        steps.append(selected_slices.withColumn("step_no", lit(step_no)))
        if selected_slices.isEmpty():
            break
        cells = _filter_to_slice(cells, selected_slices, columns)
    return reduce(DataFrame.unionByName, steps).select(
        col("spike_date").alias("usage_date"),
        "step_no",
        "slice_column",
        "slice_value",
        safe_ratio(col("excess"), col("baseline_days")).alias("excess_cost"),
    )


_SPIKE_COLUMNS = ("spike_date", "baseline_days", "day_excess")


def _excess_cells(
    line_items: DataFrame, columns: Sequence[str], rule: SpikeRule
) -> DataFrame:
    """Break down each spike's scaled excess cost by the distinct value combinations of ``columns``."""
    day_excess = col("total_cost") * col("baseline_days") - col("baseline_sum")
    dates = (
        _spike_and_baseline_dates(line_items, rule)
        .filter(col("baseline_sum") > 0)
        .withColumn("day_excess", day_excess)
    )
    weight = when(
        col("usage_date") == col("spike_date"), col("baseline_days")
    ).otherwise(-1)
    return (
        line_items.select("usage_date", "cost_usd", *columns)
        .join(broadcast(dates), "usage_date")
        .groupBy(*_SPIKE_COLUMNS, *columns)
        .agg(F.sum(col("cost_usd") * weight).alias("excess"))
    )


def _best_slices(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the slice with the largest excess per spike, provided it is at least half of the day's excess."""
    candidates = (
        cells.unpivot(
            [*_SPIKE_COLUMNS, "excess"], list(columns), "slice_column", "slice_value"
        )
        .filter(col("slice_value").isNotNull())
        .groupBy(*_SPIKE_COLUMNS, "slice_column", "slice_value")
        .agg(F.sum("excess").alias("excess"))
        .filter(col("excess") * 2 >= col("day_excess"))
    )
    sort_order = [desc("excess"), asc("slice_column"), asc("slice_value")]
    return top_n_per_group(candidates, 1, sort_order, ["spike_date"])


def _filter_to_slice(
    cells: DataFrame, selected_slices: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter cells to each spike's selected slice, and set the slice column to null so it is not selected again."""
    is_used = {name: col("slice_column") == name for name in columns}
    cell_value = coalesce(*(when(used, col(name)) for name, used in is_used.items()))
    # Safe to broadcast: there is at most one selected slice per calendar day.
    slices = broadcast(
        selected_slices.select("spike_date", "slice_column", "slice_value")
    )
    return (
        cells.join(slices, "spike_date")
        .filter(cell_value == col("slice_value"))
        .select(
            *_SPIKE_COLUMNS,
            "excess",
            *(when(~used, col(name)).alias(name) for name, used in is_used.items()),
        )
    )
