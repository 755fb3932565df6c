"""Per-account anomaly scores based on spend level, weekday seasonality and service mix.

A fixed ratio threshold misses a 40% jump in a stable account, an unusually high Sunday, a drop, and a shift in
spend between services. It also alerts repeatedly on volatile accounts. This model instead scales each day's
residual by the account's typical deviation, using medians so that past anomalies do not skew the baseline. The
level uses a trailing window of observed dates, regardless of gaps; weekday factors and spreads are fitted on
the account's full history. Accounts with little history fall back to the spread pooled across all accounts.

After the initial aggregation, each step is a window partitioned by account, with at most one row per day and service.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    greatest,
    hypot,
    least,
    lit,
    median,
    percentile,
    try_divide,
    weekday,
    when,
)

from costloom.functions.dates import to_epoch_day
from costloom.functions.money import exact_sum, coalesce_zero
from costloom.operators.spikes import daily_totals, score_days
from costloom.sources.scratch import materialize

HISTORY_DAYS = 28
# With fewer days, a single anomaly would dominate the account's spread estimate.
MIN_ACCOUNT_SPREAD_DAYS = 21
SETTLING_DAYS = 3
ANOMALY_SCORE = 4.0

# Spread is estimated from the 90th percentile of absolute deviations, which is 1.645 standard deviations for a
# normal distribution. The median absolute deviation would miss recurring patterns such as a weekly job.
_DEVIATION_QUANTILE = 0.9
_DEVIATION_QUANTILE_Z_SCORE = 1.645
# Lower bounds on the spread, so a one-cent change in a flat bill is not flagged as an anomaly.
_MIN_LEVEL_SPREAD = 0.05
_MIN_MIX_SPREAD = 0.05


def score_account_days(
    line_items: DataFrame, threshold: float = ANOMALY_SCORE
) -> DataFrame:
    """Compute anomaly scores for each account and day.

    ``level_score`` is the signed deviation of the total from ``expected_cost``, and ``mix_score`` is the shift in
    service mix, both as robust z-scores. ``anomaly_score`` combines them, and ``history_days`` is the number of
    prior days in the baseline. An account's first day is compared with the following days; an account with only
    one day scores 0. ``is_ratio_spike`` is the result of the fixed-ratio rule.
    """
    service_totals = daily_totals(
        line_items.filter(col("account_id").isNotNull()), ["account_id", "service"]
    )
    days = score_days(_daily_totals_with_mix_shift(service_totals), ["account_id"])
    days = _with_expected_cost(
        days.withColumn("cost", coalesce_zero("total_cost").cast("double"))
    )

    # Normalize by the level so that deviations stay comparable as an account grows.
    scale = greatest(F.abs("level"), lit(0.01))
    deviations = {
        "level_score": (col("cost") - col("expected_cost")) / scale,
        "mix_score": col("mix_shift"),
    }
    days = materialize(days.withColumns(deviations), "account-days")
    days = _standardize(
        days, {"level_score": _MIN_LEVEL_SPREAD, "mix_score": _MIN_MIX_SPREAD}
    )
    days = days.withColumn("mix_score", greatest("mix_score", lit(0.0)))
    score = hypot("level_score", "mix_score")
    return days.select(
        "account_id",
        "usage_date",
        "total_cost",
        "expected_cost",
        "history_days",
        "level_score",
        "mix_score",
        score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomaly"),
        col("is_spike").alias("is_ratio_spike"),
    )


def compute_recall_by_kind(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the recall of the model and the fixed-ratio rule on scored days, per manually labelled ``kind``.

    Unlabelled days are grouped under 'unmarked', so that row holds the false positive rates.
    """
    kinds = labels.select(
        "account_id", "usage_date", coalesce("kind", lit("unspecified")).alias("kind")
    ).distinct()
    labelled_scores = scores.join(kinds, ["account_id", "usage_date"], "left").fillna(
        "unmarked", ["kind"]
    )
    return labelled_scores.groupBy("kind").agg(
        count("*").alias("account_days"),
        avg(col("is_anomaly").cast("int")).alias("model_share"),
        avg(col("is_ratio_spike").cast("int")).alias("ratio_share"),
    )


def _account_window(*extra_keys: Column | str) -> WindowSpec:
    return Window.partitionBy("account_id", *extra_keys)


def _history_window(*extra_keys: str, days: int = HISTORY_DAYS) -> WindowSpec:
    return _account_window(*extra_keys).orderBy("day_no").rangeBetween(-days, -1)


def _daily_totals_with_mix_shift(service_totals: DataFrame) -> DataFrame:
    """Compute daily totals and ``mix_shift``, the share of charges that moved away from the baseline service mix.

    A service's baseline share is the unweighted mean of its daily shares, so expensive days do not dominate.
    The larger of the long-term and short-term means is used, so a sustained change stops raising alerts.
    """

    def mean_share(days: int) -> Column:
        service_share_sum = coalesce(
            F.sum("share").over(_history_window("service", days=days)), lit(0.0)
        )
        return try_divide(
            service_share_sum, F.sum("share").over(_history_window(days=days))
        )

    charge = greatest(col("total_cost").cast("double"), lit(0.0))
    day_window = _account_window().orderBy("day_no").rangeBetween(0, 0)
    gain = col("gain")
    return (
        service_totals.withColumn("day", to_epoch_day())
        .withColumn("day_no", dense_rank().over(_account_window().orderBy("day")))
        .withColumn("share", try_divide(charge, F.sum(charge).over(day_window)))
        .withColumn(
            "gain",
            col("share")
            - greatest(mean_share(HISTORY_DAYS), mean_share(SETTLING_DAYS)),
        )
        .groupBy("account_id", "usage_date", "day", "day_no")
        .agg(
            exact_sum("total_cost").alias("total_cost"),
            F.sum((gain + F.abs(gain)) / 2).alias("mix_shift"),
        )
    )


def _with_expected_cost(days: DataFrame) -> DataFrame:
    """Add ``expected_cost``: the trailing median ``level`` multiplied by the weekday factor."""
    cost = col("cost")
    centred_window = _account_window().orderBy("day").rangeBetween(-3, 3)
    weekly_median = _moving_median(cost, centred_window)
    weekday_window = _account_window(weekday("usage_date"))
    num_obs = count("relative").over(weekday_window)
    # Require at least three observations to estimate a weekday factor.
    factor = when(
        num_obs >= 3, greatest(median("relative").over(weekday_window), lit(0.01))
    ).otherwise(1.0)
    adjusted = cost / col("factor")
    initial_window = _account_window().orderBy("day_no").rangeBetween(0, 6)
    return (
        days.withColumn("relative", when(weekly_median > 0, cost / weekly_median))
        .withColumn("factor", factor)
        .withColumns(
            {
                "level": coalesce(
                    _moving_median(adjusted, _history_window()),
                    _moving_median(adjusted, initial_window),
                ),
                "history_days": count("*").over(_history_window()),
            }
        )
        .withColumn("expected_cost", col("level") * col("factor"))
    )


def _moving_median(value: Column, window: WindowSpec) -> Column:
    # F.median does not support window frames.
    return percentile(value, 0.5).over(window)


def _standardize(days: DataFrame, min_spreads: dict[str, float]) -> DataFrame:
    """Convert columns to robust z-scores within each account. Null values score 0."""
    has_min_days = count("*").over(_account_window()) >= MIN_ACCOUNT_SPREAD_DAYS
    centres = {
        name: when(has_min_days, median(name).over(_account_window())).otherwise(0.0)
        for name in min_spreads
    }
    centred = days.withColumns(
        {name: col(name) - centre for name, centre in centres.items()}
    )
    scores = {}
    for name, min_spread in min_spreads.items():
        account_deviation = percentile(F.abs(name), _DEVIATION_QUANTILE).over(
            _account_window()
        )
        deviation = when(has_min_days, account_deviation).otherwise(
            _pooled_deviation(days, name)
        )
        spread = greatest(deviation / _DEVIATION_QUANTILE_Z_SCORE, lit(min_spread))
        scores[name] = coalesce(col(name) / spread, lit(0.0))
    return centred.withColumns(scores)


def _pooled_deviation(days: DataFrame, column: str) -> Column:
    """Estimate the absolute deviation quantile across all accounts, using bins of 0.001 capped at 100%."""
    bins = days.filter(col(column).isNotNull()).groupBy(
        F.round(least(F.abs(column), lit(1.0)), 3).alias("step")
    )
    return (
        bins.count().agg(percentile("step", _DEVIATION_QUANTILE, col("count"))).scalar()
    )
