"""Queries that run the streaming jobs by replaying historical data from the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from costloom.functions.money import exact_sum
from costloom.schemas import TAG_COLUMNS
from costloom.sources.stage import Stage
from costloom.sources.tables import read_repartitioned_table
from costloom.sources.warehouse import Warehouse
from costloom.streaming.file_load import loading_continuously
from costloom.streaming.live_reports import (
    DailySpend,
    LoadMonitor,
    SpikeAlerts,
    TagDimension,
)
from costloom.streaming.replay import replay_table

STREAM_START_DAY = date(2026, 2, 13)


def stream_exports_to_fact(
    spark: SparkSession, data_dir: str, start_day: date = STREAM_START_DAY
) -> DataFrame:
    """Stream export files into the raw and fact tables, and return fact totals per day and service.

    Files modified before ``start_day`` form the initial backlog; the rest arrive while the stream is running.
    """
    files_df = read_repartitioned_table(spark, data_dir, "export_files")
    stage = Stage.in_scratch(spark)
    warehouse = Warehouse.in_scratch(spark)
    is_backlog = col("modified_ts").cast("date") < start_day
    stage.put(files_df.filter(is_backlog))
    with loading_continuously(
        stage, warehouse, curate=True, interval="250 milliseconds"
    ):
        stage.put(files_df.filter(~is_backlog))
    grouped_facts = warehouse.fact.read().groupBy("usage_date", "service")
    return grouped_facts.agg(
        count("*").alias("fact_rows"),
        count_distinct("filename").alias("file_count"),
        exact_sum().alias("total_cost"),
    )


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend per account, updated incrementally with each micro-batch of line items."""
    lines_stream = replay_table(
        spark, data_dir, "cost_lines", "usage_date", "account_id", "cost_usd"
    )
    return DailySpend(Warehouse.in_scratch(spark)).catch_up(lines_stream)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spike alerts per service that remain active after all line items are processed."""
    lines_stream = replay_table(
        spark, data_dir, "cost_lines", "usage_date", "service", "cost_usd"
    )
    return SpikeAlerts(Warehouse.in_scratch(spark)).catch_up(lines_stream)


def stream_dim_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tag dimension, with first and last usage dates, from a stream of line items."""
    lines_stream = replay_table(
        spark, data_dir, "cost_lines", "usage_date", *TAG_COLUMNS
    )
    return TagDimension(Warehouse.in_scratch(spark)).catch_up(lines_stream)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of rows, files, bytes and malformed records from a stream of raw rows."""
    raw_stream = replay_table(
        spark, data_dir, "cost_raw", "ingest_ts", "filename", "raw_json"
    )
    return LoadMonitor(Warehouse.in_scratch(spark)).catch_up(raw_stream)
