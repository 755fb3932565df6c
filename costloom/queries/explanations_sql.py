"""DuckDB SQL equivalents of the queries in ``queries.explanations``."""

from costloom.queries.shared_sql import (
    ACCOUNT_DAYS,
    TOP_ANOMALY_DAY,
    rounded_quotient,
    scored_days,
)

_TOP_ANOMALY_DAY_LINES = (
    f"(FROM cost_lines WHERE usage_date = (SELECT usage_date FROM {TOP_ANOMALY_DAY}))"
)


def _evidence_expr(**columns: str) -> str:
    pairs = [f"'{label}=' || {column}" for label, column in columns.items()]
    return " || ' ' || ".join([*pairs, "'cost_usd=' || round(cost_usd, 2)"])


_SHORT_EVIDENCE = _evidence_expr(service="service", team="team", env="env", app="app")
_LONG_EVIDENCE = _evidence_expr(
    date="usage_date",
    vendor="cloud_vendor",
    acct="account_id",
    **{
        name: name for name in ("service", "region", "usage_type", "team", "env", "app")
    },
)

_DIGEST = """count(evidence) || ' lines; top: ' || array_to_string(
    (list(evidence ORDER BY cost_usd DESC, evidence) FILTER (evidence IS NOT NULL))[:5], '; ')"""


def _with_cause(relation: str, text_col: str) -> str:
    def hits_expr(keywords: str) -> str:
        tokens = f"regexp_extract_all({text_col}, '[A-Za-z0-9_]+')"
        return f"len([word FOR word IN {tokens} IF lower(word) IN {keywords.split()}])"

    return f"""(
        SELECT *, list_max(hits)::INT AS keyword_hits, if(keyword_hits = 0, 'unknown', [
            'new_deployment_or_scale_up', 'logging_or_observability_spike', 'data_egress_or_network_spike',
            'storage_growth'][if({text_col} IS NULL, NULL, list_position(hits, keyword_hits))]) AS likely_cause
        FROM (
            SELECT *, [{hits_expr("ec2 eks lambda compute_hours requests")}, {hits_expr("cloudwatch log_ingest_gb")},
                {hits_expr("data_transfer_gb")}, {hits_expr("s3 rds storage_gb_month iops")}] AS hits
            FROM {relation}
        )
    )"""


LINE_EVIDENCE = f"SELECT usage_date, cost_usd, {_LONG_EVIDENCE} AS evidence FROM {_TOP_ANOMALY_DAY_LINES}"

TOP_CONTRIBUTORS = f"""
SELECT *, row_number() OVER (ORDER BY cost_usd DESC NULLS LAST, service, team, env, app)::INT AS cost_rank
FROM (
    SELECT usage_date, service, team, env, app, round(sum(cost_usd), 2) AS cost_usd
    FROM {_TOP_ANOMALY_DAY_LINES} GROUP BY ALL
)
ORDER BY cost_rank LIMIT 25
"""

SUMMARIZE_ANOMALY = f"SELECT {_DIGEST} AS anomaly_day_summary FROM ({LINE_EVIDENCE})"

_SPEND_SUMMARY = f"""(
    SELECT sum(lines) || ' lines cost ' || round(sum(cost), 2) || ' USD in all. By service, the costliest first: '
        || string_agg(part, ', ' ORDER BY cost DESC, part) || '.'
    FROM (
        SELECT count(*) AS lines, sum(cost_usd) AS cost, service || ' ' || round(cost, 2) || ' USD' AS part
        FROM {_TOP_ANOMALY_DAY_LINES} WHERE ({_LONG_EVIDENCE}) IS NOT NULL GROUP BY service
    )
)"""

MODEL_ANOMALY_SUMMARY = f"""
SELECT usage_date, total_cost, spike_ratio, {_SPEND_SUMMARY} AS anomaly_day_summary FROM {TOP_ANOMALY_DAY}
"""

_CONTRIBUTOR_EVIDENCE = _evidence_expr(
    **{
        name: f"coalesce({name}, '(none)')"
        for name in ("service", "team", "env", "app")
    }
)

CLASSIFY_ANOMALY = f"""
WITH contributors AS MATERIALIZED (
    SELECT *, {_CONTRIBUTOR_EVIDENCE} AS evidence, lower(trim(service)) AS code,
        CASE WHEN code IN ('ec2', 'eks', 'lambda') THEN (1, 'new_deployment_or_scale_up')
            WHEN code = 'cloudwatch' THEN (2, 'logging_or_observability_spike')
            WHEN code IN ('s3', 'rds') THEN (3, 'storage_growth') ELSE (4, 'unknown') END AS cause
    FROM ({TOP_CONTRIBUTORS})
)
SELECT count(evidence) || ' lines: ' || string_agg(evidence, '; ' ORDER BY cost_usd DESC, evidence)
        AS contributor_summary,
    (
        SELECT if(sum(cost_usd) > 0, cause[2], 'unknown') FROM contributors
        GROUP BY cause, if(cause[1] = 4, service, '') ORDER BY sum(cost_usd) DESC NULLS LAST, cause LIMIT 1
    ) AS likely_cause
FROM contributors
"""

EXPLAIN_TOP_ANOMALY = f"""
SELECT usage_date, total_cost, spike_ratio,
    (SELECT count(evidence) FROM ({LINE_EVIDENCE})) AS evidence_lines,
    (SELECT sum(cost_usd) FROM ({TOP_CONTRIBUTORS})) AS contributor_cost,
    {_SPEND_SUMMARY} AS anomaly_day_summary,
    (SELECT coalesce(likely_cause, 'unknown') FROM ({CLASSIFY_ANOMALY})) AS likely_cause
FROM {TOP_ANOMALY_DAY}
"""

SUMMARIZE_TEAM_DAYS = f"""
SELECT usage_date, team, count(evidence) AS evidence_lines, {_DIGEST} AS digest
FROM (SELECT *, {_SHORT_EVIDENCE} AS evidence FROM cost_lines) GROUP BY usage_date, team
"""

CLASSIFY_NOTES = f"SELECT note_id, keyword_hits, likely_cause FROM {_with_cause('cause_notes', 'note_text')}"

EXPLAIN_ACCOUNT_SPIKES = f"""
WITH costliest AS (
    SELECT account_id, usage_date, usage_type AS top_usage_type
    FROM cost_lines GROUP BY account_id, usage_date, usage_type
    QUALIFY row_number() OVER (
        PARTITION BY account_id, usage_date ORDER BY sum(cost_usd) DESC NULLS LAST, usage_type NULLS LAST) = 1
)
SELECT account_id, usage_date, total_cost, spike_ratio, top_usage_type,
    CASE WHEN top_usage_type IN ('compute_hours', 'requests') THEN 'new_deployment_or_scale_up'
        WHEN top_usage_type = 'log_ingest_gb' THEN 'logging_or_observability_spike'
        WHEN top_usage_type = 'data_transfer_gb' THEN 'data_egress_or_network_spike'
        WHEN top_usage_type IN ('storage_gb_month', 'iops') THEN 'storage_growth'
        ELSE 'unknown' END AS likely_cause
FROM {ACCOUNT_DAYS} JOIN costliest USING (account_id, usage_date) WHERE is_spike
"""

SPIKE_ATTRIBUTION = f"""
SELECT usage_date, service, usage_type, day_cost, {rounded_quotient("earlier_cost", "baseline_days", 6)} AS baseline_cost,
    day_cost - baseline_cost AS excess_cost
FROM (
    SELECT spike.usage_date, baseline_days, service, usage_type,
        coalesce(sum(cost_usd) FILTER (line.usage_date = spike.usage_date), 0) AS day_cost,
        coalesce(sum(cost_usd) FILTER (line.usage_date < spike.usage_date), 0) AS earlier_cost
    FROM {scored_days()} spike JOIN cost_lines line ON line.usage_date BETWEEN baseline_start AND spike.usage_date
    WHERE is_spike GROUP BY ALL
)
"""
