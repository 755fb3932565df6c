"""Spike detection: compare each day's total cost with its trailing average.

Line items are always aggregated by series and day first, so window functions process at most one
row per calendar day in each series, regardless of input volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from costloom.functions.money import (
    exact_sum,
    safe_ratio,
    rounded_quotient,
    round_to_cents,
)


@dataclass(frozen=True)
class SpikeRule:
    """Rule that flags a day costing at least ``threshold`` times the mean of the previous ``lookback`` days."""

    lookback: int = 7
    threshold: Decimal = Decimal("1.70")

    def __post_init__(self) -> None:
        if self.lookback < 1 or self.threshold <= 0:
            raise ValueError(f"lookback and threshold must be positive: {self}")

    def frame(self, group_cols: Sequence[str] = ()) -> WindowSpec:
        """Return the baseline window: the previous ``lookback`` dates present in each series."""
        return (
            Window.partitionBy(*group_cols)
            .orderBy("usage_date")
            .rowsBetween(-self.lookback, -1)
        )

    def is_met(
        self, total: Column, baseline_sum: Column, baseline_days: Column
    ) -> Column:
        """Return whether total / mean reaches the threshold, or false if the ratio is undefined.

        Cross-multiplies to avoid rounding errors: a rounded quotient would let 169.99996 / 100 pass as 1.70.
        """
        numerator, denominator = Decimal(str(self.threshold)).as_integer_ratio()
        actual = total * baseline_days * denominator
        limit = baseline_sum * numerator
        meets_threshold = when(baseline_sum > 0, actual >= limit).when(
            baseline_sum < 0, actual <= limit
        )
        return coalesce(meets_threshold, lit(False))


DEFAULT_RULE = SpikeRule()


def daily_totals(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``line_count`` and exact ``total_cost`` by ``group_cols`` and usage date, excluding null dates."""
    dated_df = lines.filter(col("usage_date").isNotNull())
    return dated_df.groupBy(*group_cols, "usage_date").agg(
        count("*").alias("line_count"), exact_sum().alias("total_cost")
    )


def with_scores(baseline_df: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Add ``trailing_avg_7d``, ``spike_ratio`` and ``is_spike`` to daily totals that already have baseline columns."""
    total = col("total_cost")
    baseline_sum = col("baseline_sum")
    baseline_days = col("baseline_days")
    return baseline_df.withColumns(
        {
            "trailing_avg_7d": safe_ratio(baseline_sum, baseline_days.cast("bigint")),
            "spike_ratio": safe_ratio(total * baseline_days, baseline_sum),
            "is_spike": rule.is_met(total, baseline_sum, baseline_days),
        }
    )


def score_days(
    totals_df: DataFrame, group_cols: Sequence[str] = (), rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Score daily totals against the previous dates present in their series.

    Missing dates are not filled, null totals are skipped and earlier spikes stay in the baseline.
    Also adds the exact ``baseline_sum`` and its day count, ``baseline_days``.
    """
    baseline_window = rule.frame(group_cols)
    baseline_cols = {
        "baseline_sum": F.sum("total_cost").over(baseline_window),
        "baseline_days": count("total_cost").over(baseline_window),
    }
    return with_scores(totals_df.withColumns(baseline_cols), rule)


def score_lines(
    lines: DataFrame, group_cols: Sequence[str] = (), rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate line items by ``group_cols`` and usage date, then score each day."""
    return score_days(daily_totals(lines, group_cols), group_cols, rule)


def anomaly_days(
    lines: DataFrame, group_cols: Sequence[str] = (), rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Return spike days with unrounded metrics, per series or for overall spend if ``group_cols`` is empty."""
    spikes_df = score_lines(lines, group_cols, rule).filter("is_spike")
    return spikes_df.select(
        *group_cols, "usage_date", "total_cost", "trailing_avg_7d", "spike_ratio"
    )


def top_anomaly(anomalies_df: DataFrame) -> DataFrame:
    """Return the anomaly with the highest spike ratio, if any, breaking ties by latest date."""
    return anomalies_df.orderBy(desc("spike_ratio"), desc("usage_date")).limit(1)


def spike_report(scored_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return spike days rounded for display, sorted by rounded ratio and then date, both descending."""
    baseline_sum = col("baseline_sum")
    baseline_days = col("baseline_days")
    report_df = scored_df.filter("is_spike").select(
        "usage_date",
        *extra_cols,
        round_to_cents("total_cost").alias("total_cost_usd"),
        rounded_quotient(baseline_sum, baseline_days).alias("trailing_avg_7d_usd"),
        rounded_quotient(col("total_cost") * baseline_days, baseline_sum).alias(
            "spike_ratio"
        ),
    )
    return report_df.orderBy(desc("spike_ratio"), desc("usage_date"))


def spend_anomalies(lines: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Build the spike report for overall daily spend."""
    return spike_report(score_lines(lines, rule=rule))
