"""DuckDB SQL equivalents of the queries in ``queries.curated``."""

from costloom.queries.shared_sql import RAW_FIELDS, iso_date

SEED_STATE = """
FROM job_state
UNION ALL
SELECT 'last_transform_dt', NULL WHERE NOT EXISTS (FROM job_state WHERE state_key = 'last_transform_dt')
"""

ADVANCE_STATE = f"""
WITH offers AS (
    SELECT 'last_transform_dt/' || account_id AS state_key, max(ingest_ts)::DATE AS offered
    FROM cost_lines WHERE account_id IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN held IS NULL THEN 'inserted'
        WHEN offered IS NULL OR {iso_date("state_value")} >= offered THEN 'kept' ELSE 'updated' END AS outcome
    FROM (SELECT *, true AS held FROM job_state) FULL JOIN offers USING (state_key)
)
SELECT state_key, if(outcome = 'kept', state_value, offered::VARCHAR) AS state_value, outcome FROM judged
"""

TRANSFORM_BACKLOG = f"""
SELECT account_id, mark_date, count(*) AS due_lines, sum(cost_usd) AS due_cost, min(usage_date) AS oldest_usage_date
FROM (
    SELECT *, (
        SELECT max({iso_date("state_value")}) FROM job_state WHERE state_key = 'last_transform_dt/' || account_id
    ) AS mark_date
    FROM cost_lines
)
WHERE mark_date IS NULL OR ingest_ts::DATE > mark_date GROUP BY ALL
"""

BUILD_FACT = f"""
SELECT usage_date, account_id, cloud_vendor, service, region, usage_type, usage_qty, unit, cost_usd, currency,
    team, env, app, filename
FROM {RAW_FIELDS}
"""

FACT_ROW_COUNT = "SELECT count(*) AS fact_rows FROM cost_lines"

FACT_DATE_RANGE = (
    "SELECT min(usage_date) AS min_dt, max(usage_date) AS max_dt FROM cost_lines"
)

CURATE_MODEL = f"""
SELECT count(*) AS fact_rows, count(*) - count(usage_date) AS undated_rows,
    min(usage_date) AS min_dt, max(usage_date) AS max_dt, sum(usage_qty) AS total_qty, sum(cost_usd) AS total_cost,
    count(DISTINCT (account_id, cloud_vendor)) AS account_rows, count(DISTINCT [service]) AS service_rows,
    count(DISTINCT (team, env, app)) AS tag_rows
FROM {RAW_FIELDS}
"""

INCREMENTAL_CURATE = f"""
SELECT usage_date, count(*) AS fact_rows, count(*) FILTER (is_added) AS added_rows,
    sum(cost_usd) FILTER (NOT is_added) AS cost_before, sum(cost_usd) AS cost_after
FROM (SELECT *, ingest_ts::DATE > DATE '2026-02-12' AS is_added FROM {RAW_FIELDS}) GROUP BY usage_date
"""

DIM_ACCOUNT = "SELECT DISTINCT account_id, cloud_vendor FROM cost_lines"

DIM_SERVICE = "SELECT DISTINCT service FROM cost_lines"

DIM_TAGS = "SELECT DISTINCT team, env, app FROM cost_lines"

BUILD_DIMENSIONS = f"""
SELECT 'account' AS dim_name, * FROM ({DIM_ACCOUNT})
UNION ALL BY NAME SELECT 'service' AS dim_name, * FROM ({DIM_SERVICE})
UNION ALL BY NAME SELECT 'tags' AS dim_name, * FROM ({DIM_TAGS})
"""

MERGE_ACCOUNT_DIM = f"""
SELECT *, false AS inserted FROM ({DIM_ACCOUNT})
UNION ALL
SELECT *, true FROM (SELECT account_id, cloud_vendor FROM {RAW_FIELDS} EXCEPT {DIM_ACCOUNT})
"""

DAILY_COST_ROLLUP = """
SELECT usage_date, account_id, cloud_vendor, service, region, usage_type, unit, team, env, app,
    count(*) AS line_count, sum(usage_qty) AS total_qty, sum(cost_usd) AS total_cost
FROM cost_lines GROUP BY ALL
"""

STAR_SCHEMA_SPEND = """
SELECT cloud_vendor, service, env, count(*) AS line_count, count(DISTINCT account_id) AS account_count,
    round(sum(cost_usd), 2) AS cost_usd
FROM cost_lines GROUP BY ALL
"""

WHOLE_DOLLAR_DRIFT = """
SELECT usage_date, service, sum(cost_usd) AS exact_cost, sum(round(cost_usd))::DECIMAL(28, 6) AS whole_cost,
    whole_cost - exact_cost AS drift, count(*) FILTER (cost_usd <> 0 AND abs(cost_usd) < 0.5) AS zeroed_lines
FROM cost_lines GROUP BY usage_date, service
"""

RETRACT_FILES = f"""
SELECT usage_date,
    count(*) FILTER (withdrawn) AS removed_rows, coalesce(sum(cost_usd) FILTER (withdrawn), 0) AS removed_cost,
    count(*) FILTER (NOT withdrawn) AS kept_rows, coalesce(sum(cost_usd) FILTER (NOT withdrawn), 0) AS kept_cost
FROM (
    SELECT *, bool_or(ingest_ts::DATE = DATE '2026-01-16') OVER (PARTITION BY filename) AS withdrawn FROM {RAW_FIELDS}
)
GROUP BY usage_date
"""
