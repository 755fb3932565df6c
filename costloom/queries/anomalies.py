"""Spike detection for total spend and for per-account, service, team and resource time series."""

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import spike_analysis, spikes
from costloom.sources.tables import read_table


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days costing at least 1.7x the trailing 7-day average, rounded and sorted by descending spike ratio."""
    return spikes.spend_anomalies(read_table(spark, data_dir, "cost_lines"))


def anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when total spend spiked, with unrounded metrics for further analysis."""
    return spikes.anomaly_days(read_table(spark, data_dir, "cost_lines"))


def top_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most severe spike in total spend, or an empty DataFrame if there is none."""
    return spikes.top_anomaly(anomaly_days(spark, data_dir))


def service_team_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes per service and team, which total spend can mask."""
    return spikes.anomaly_days(
        read_table(spark, data_dir, "cost_lines"), ["service", "team"]
    )


def resource_calendar_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes per resource against the previous seven calendar days, treating days without usage as zero."""
    return spike_analysis.resource_calendar_spikes(
        read_table(spark, data_dir, "cost_lines")
    )


def clean_baseline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account spikes against a baseline that excludes previous spikes."""
    return spike_analysis.clean_baseline_spikes(
        read_table(spark, data_dir, "cost_lines")
    )


def seasonal_spike_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare account spikes with the same weekday in previous weeks to identify weekly seasonality."""
    return spike_analysis.seasonal_spike_check(
        read_table(spark, data_dir, "cost_lines")
    )


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each account's consecutive spike days into incidents to avoid duplicate alerts."""
    return spike_analysis.spike_episodes(read_table(spark, data_dir, "cost_lines"))


def day_over_day_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 accounts per day by day-over-day spend increase."""
    return spike_analysis.day_over_day_movers(read_table(spark, data_dir, "cost_lines"))


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account alerts that each combination of four lookback windows and five thresholds would raise."""
    return spike_analysis.threshold_sweep(read_table(spark, data_dir, "cost_lines"))


def restated_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify spikes as confirmed, appeared or vanished after including late-arriving line items."""
    return spike_analysis.restated_anomalies(read_table(spark, data_dir, "cost_lines"))


def alert_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify spikes as confirmed, appeared or vanished after injecting a simulated cost surge."""
    return spike_analysis.alert_rehearsal(read_table(spark, data_dir, "cost_lines"))
