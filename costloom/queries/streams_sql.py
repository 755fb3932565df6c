"""DuckDB batch queries that reproduce the final results of ``queries.streams``."""

from costloom.queries.shared_sql import RAW_FIELDS, STAGED_FIELDS, scored_days

STREAM_EXPORTS_TO_FACT = f"""
SELECT usage_date, service, count(*) AS fact_rows, count(DISTINCT filename) AS file_count,
    sum(cost_usd) AS total_cost
FROM {STAGED_FIELDS} GROUP BY ALL
"""

STREAM_DAILY_SPEND = """
SELECT usage_date, account_id, count(*) AS line_count, round(sum(cost_usd), 2) AS total_cost_usd
FROM cost_lines GROUP BY ALL
"""

STREAM_SPIKE_ALERTS = f"""
SELECT service, usage_date, total_cost, trailing_avg_7d, spike_ratio
FROM {scored_days(series="service")} WHERE is_spike AND service IS NOT NULL
"""

STREAM_DIM_TAGS = """
SELECT team, env, app, min(usage_date) AS first_usage_date, max(usage_date) AS last_usage_date
FROM cost_lines GROUP BY ALL
"""

STREAM_LOAD_MONITOR = f"""
SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS raw_rows, count(DISTINCT filename) AS file_count,
    coalesce(sum(strlen(raw_json)), 0)::BIGINT AS json_bytes, count(*) FILTER (NOT is_object) AS damaged_rows
FROM {RAW_FIELDS} GROUP BY ALL
"""
