"""Streaming reports that are updated incrementally from line items and raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hour,
    lit,
    octet_length,
    timestamp_add,
)

from costloom.functions.dates import load_day
from costloom.functions.json_values import is_object
from costloom.functions.money import round_to_cents
from costloom.operators.spikes import DEFAULT_RULE, SpikeRule, score_days
from costloom.schemas import TAG_COLUMNS
from costloom.sources.warehouse import Warehouse
from costloom.streaming.live_table import LiveTable


class DailySpend(LiveTable):
    """Spend per day and account. Late-arriving line items update their day's total; rounding happens on read."""

    name = "live/daily_spend"
    columns = "usage_date date, account_id string, line_count bigint, total_cost decimal(28,6)"
    measures = {"line_count": F.sum, "total_cost": F.sum}
    day_column = "usage_date"

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            "usage_date",
            "account_id",
            lit(1).alias("line_count"),
            col("cost_usd").alias("total_cost"),
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("total_cost_usd", round_to_cents("total_cost"))
            .drop("total_cost")
        )


class TagDimension(LiveTable):
    """Distinct tag combinations with their first and last usage dates."""

    name = "live/dim_tags"
    columns = "team string, env string, app string, first_usage_date date, last_usage_date date"
    measures = {"first_usage_date": F.min, "last_usage_date": F.max}

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            *TAG_COLUMNS, *(col("usage_date").alias(name) for name in self.measures)
        )


class SpikeAlerts(LiveTable):
    """Cost spike alerts per service. Late data can trigger an alert, or retract one by raising the baseline.

    The totals have only one row per service and day, so alerts are fully recomputed after each batch.
    """

    name = "live/service_totals"
    columns = "service string, usage_date date, total_cost decimal(28,6)"
    measures = {"total_cost": F.sum}

    def __init__(self, warehouse: Warehouse, rule: SpikeRule = DEFAULT_RULE):
        super().__init__(warehouse)
        self.rule = rule
        self.alerts = warehouse.table(
            "live/spike_alerts", self._spikes(self.table.read()).schema
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        valid_df = batch_df.filter(
            col("service").isNotNull() & col("usage_date").isNotNull()
        )
        return valid_df.select(
            "service", "usage_date", col("cost_usd").alias("total_cost")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply_batch(batch_df, batch_id)
        self.alerts.follow(self.table, self._spikes)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _spikes(self, totals_df: DataFrame) -> DataFrame:
        spikes_df = score_days(totals_df, ["service"], self.rule).filter("is_spike")
        return spikes_df.select(
            "service", "usage_date", "total_cost", "trailing_avg_7d", "spike_ratio"
        )


class LoadMonitor(LiveTable):
    """Hourly ingestion metrics: row, file, byte and malformed record counts.

    Metrics are stored per hour and file, so the file count is exact even when a file's rows span
    multiple batches. The hourly table is then refreshed for the batch's load days.
    """

    name = "live/load_by_file"
    columns = (
        "load_day date, hour_start timestamp_ntz, filename string, "
        "raw_rows bigint, json_bytes bigint, damaged_rows bigint"
    )
    measures = {"raw_rows": F.sum, "json_bytes": F.sum, "damaged_rows": F.sum}
    day_column = "load_day"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.hours = warehouse.table(
            "live/load_by_hour", self._per_hour(self.table.read()).schema
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        hour_start = timestamp_add(
            "HOUR", hour("ingest_ts"), load_day().cast("timestamp_ntz")
        )
        return batch_df.select(
            load_day().alias("load_day"),
            hour_start.alias("hour_start"),
            "filename",
            lit(1).alias("raw_rows"),
            coalesce(octet_length("raw_json"), lit(0)).alias("json_bytes"),
            (~is_object(col("raw_json"))).cast("int").alias("damaged_rows"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply_batch(batch_df, batch_id)
        updates_df = self._per_hour(self.table.read_last_write())
        self.hours.replace(
            self.hours.read()
            .join(updates_df, "hour_start", "anti")
            .unionByName(updates_df)
        )

    def read(self) -> DataFrame:
        return self.hours.read()

    @staticmethod
    def _per_hour(file_metrics_df: DataFrame) -> DataFrame:
        return file_metrics_df.groupBy("hour_start").agg(
            F.sum("raw_rows").alias("raw_rows"),
            count("*").alias("file_count"),
            F.sum("json_bytes").alias("json_bytes"),
            F.sum("damaged_rows").alias("damaged_rows"),
        )
