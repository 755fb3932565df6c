"""DuckDB SQL equivalents of the queries in ``queries.pricing``."""

from costloom.queries.shared_sql import LIST_COST, PRICED_USAGE

PRICE_USAGE = f"""
SELECT usage_date, account_id, cloud_vendor, service, region, resource_id, usage_type, usage_qty, unit,
    cost_usd, currency, team, env, app
FROM {PRICED_USAGE}
"""

REPRICE_WITH_RATE_CARD = """
SELECT *, round(usage_qty::DECIMAL(24, 4) * rate_usd, 6) AS cost_usd
FROM (
    SELECT usage_date, account_id, cloud_vendor, resource_id, usage_type, usage_qty,
        coalesce((
            SELECT rate.rate_usd FROM usage_rates rate
            WHERE rate.usage_type = line.usage_type AND rate.cloud_vendor = line.cloud_vendor
                AND rate.valid_from <= line.usage_date AND rate.rate_usd IS NOT NULL
            ORDER BY rate.valid_from DESC, rate.rate_usd LIMIT 1
        ), 0.05) AS rate_usd
    FROM usage_lines line
)
"""

ADJUST_COST = """
SELECT usage_date, account_id, resource_id, service, env, cost_usd,
    if(env = 'prod' AND service IN ('eks', 'cloudwatch', 'ec2') AND draw % 100 < 3, 3 + draw // 100 % 8, 1)::INT
        AS multiplier,
    cost_usd::DECIMAL(28, 6) * multiplier AS adjusted_cost
FROM (SELECT *, ('0x' || md5(resource_id || '|' || usage_date)[:8])::BIGINT AS draw FROM cost_lines)
"""

BILLED_VS_LIST = f"""
SELECT account_id, usage_type, sum(cost_usd) AS billed_cost, sum(at_list) AS list_cost,
    billed_cost / nullif(list_cost, 0) AS billed_ratio,
    count(*) FILTER (at_list > 0 AND cost_usd >= 3 * at_list) AS overpriced_lines
FROM (SELECT *, {LIST_COST} AS at_list FROM cost_lines WHERE usage_qty IS NOT NULL AND cost_usd IS NOT NULL)
GROUP BY account_id, usage_type
"""

PRICE_VOLUME_VARIANCE = """
WITH months AS (
    SELECT date_trunc('month', usage_date)::DATE AS usage_month, service, usage_type,
        sum(usage_qty) AS total_qty, sum(cost_usd) AS total_cost
    FROM cost_lines WHERE usage_qty IS NOT NULL AND cost_usd IS NOT NULL GROUP BY ALL
), previous AS (
    SELECT * REPLACE ((usage_month + INTERVAL 1 MONTH)::DATE AS usage_month) FROM months
), paired AS (
    SELECT coalesce(this.usage_month, previous.usage_month) AS usage_month,
        coalesce(this.service, previous.service) AS service,
        coalesce(this.usage_type, previous.usage_type) AS usage_type,
        coalesce(this.total_qty, 0) AS total_qty, coalesce(this.total_cost, 0) AS total_cost,
        coalesce(this.total_cost, 0) - coalesce(previous.total_cost, 0) AS cost_change,
        coalesce(previous.total_cost / nullif(previous.total_qty, 0) * (this.total_qty - previous.total_qty),
            cost_change) AS volume_effect
    FROM months this FULL JOIN previous ON previous.usage_month = this.usage_month
        AND previous.service IS NOT DISTINCT FROM this.service
        AND previous.usage_type IS NOT DISTINCT FROM this.usage_type
)
SELECT *, cost_change - volume_effect AS price_effect FROM paired
WHERE usage_month IN (SELECT usage_month FROM months INTERSECT SELECT usage_month FROM previous)
"""

UNIT_MISMATCHES = f"""
WITH units AS (
    SELECT usage_type, unit, count(*) AS line_count, sum(cost_usd) AS total_cost
    FROM {PRICED_USAGE} WHERE unit IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT usage_type, first(unit ORDER BY line_count DESC, unit) AS usual_unit FROM units GROUP BY usage_type
)
FROM units JOIN usual USING (usage_type) WHERE unit <> usual_unit
"""


def _json_members(*columns: str) -> str:
    """Build JSON member expressions for ``concat_ws``, which skips nulls. Amounts keep their full decimal scale."""
    values = {
        name: name if name in ("usage_qty", "cost_usd") else f"to_json({name})"
        for name in columns
    }
    return ", ".join(
        f"""'"{name}":' || {value}::VARCHAR""" for name, value in values.items()
    )


TO_COST_RECORDS = f"""
SELECT usage_date, '{{' || concat_ws(',',
    {_json_members("usage_date", "account_id", "cloud_vendor", "service", "region", "resource_id")},
    {_json_members("usage_type", "usage_qty", "unit", "cost_usd", "currency")},
    '"tags":{{' || concat_ws(',', {_json_members("team", "env", "app")}) || '}}') || '}}' AS cost_record
FROM cost_lines
"""

PRICE_AND_EXPORT = f"""
SELECT usage_date, count(*) AS record_count, count(team) AS team_records, sum(cost_usd) AS total_cost
FROM {PRICED_USAGE} GROUP BY usage_date
"""

REEXPORT_CHANGED_DAYS = """
SELECT usage_date, count(*) AS record_count, sum(cost_usd) AS total_cost,
    bool_or(ingest_ts >= TIMESTAMP '2026-02-13') AS rewritten
FROM cost_lines GROUP BY usage_date
"""
