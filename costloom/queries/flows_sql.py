"""DuckDB SQL equivalents of the queries in ``queries.flows``."""

from costloom.queries.anomalies_sql import spike_report
from costloom.queries.shared_sql import PRICED_USAGE, STAGED_FIELDS, scored_days

END_TO_END_RUN = spike_report(PRICED_USAGE, "line_count,")

EXPORTS_TO_DAILY_SCORES = f"""
SELECT usage_date, line_count, total_cost, spike_ratio, is_spike FROM {scored_days(STAGED_FIELDS)}
"""

RESTATE_FROM_REEXPORT = """
SELECT usage_date, count(*) FILTER (early) AS rows_before, sum(cost_usd) FILTER (early) AS cost_before,
    count(*) AS rows_after, sum(cost_usd) AS cost_after
FROM (SELECT *, ingest_ts < TIMESTAMP '2026-02-13' AS early FROM cost_lines) GROUP BY usage_date
"""

SPEND_THROUGH_VIEWS = """
SELECT 'dt=' || usage_date AS dt_partition, env, count(*) AS record_count, count(team) AS team_records,
    sum(cost_usd) AS total_cost
FROM cost_lines GROUP BY ALL
"""
