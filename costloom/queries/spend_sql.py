"""DuckDB SQL equivalents of the queries in ``queries.spend``."""

from costloom.queries.shared_sql import rounded_quotient, scored_days

_LATEST_USAGE_DATE = "(SELECT max(usage_date) FROM cost_lines)"


def _spend_by(group_keys: str, condition: str = "true") -> str:
    return f"""
    SELECT {group_keys}, round(sum(cost_usd), 2) AS cost_usd FROM cost_lines WHERE {condition}
    GROUP BY ALL ORDER BY cost_usd DESC NULLS LAST, {group_keys}
    """


DAILY_SPEND = f"SELECT usage_date, cost_usd AS total_cost_usd FROM ({_spend_by('usage_date')}) ORDER BY usage_date"

SPEND_BY_SERVICE = _spend_by("service")

SPEND_BY_TEAM = _spend_by("team", "env = 'prod'")

LATEST_DAY_SERVICES = _spend_by("service", f"usage_date = {_LATEST_USAGE_DATE}")

DAY_DRILLDOWN = _spend_by("service, team", "usage_date = DATE '2026-01-15'")

SPEND_REPORTS = f"""
SELECT report, usage_date, service, team, cost_usd FROM (
    SELECT 'daily' AS report, * FROM ({_spend_by("usage_date")})
    UNION ALL BY NAME SELECT 'service' AS report, * FROM ({SPEND_BY_SERVICE})
    UNION ALL BY NAME SELECT 'prod_team' AS report, * FROM ({SPEND_BY_TEAM})
    UNION ALL BY NAME SELECT 'latest_day' AS report, {_LATEST_USAGE_DATE} AS usage_date, * FROM ({LATEST_DAY_SERVICES})
    UNION ALL BY NAME SELECT 'drilldown' AS report, DATE '2026-01-15' AS usage_date, * FROM ({DAY_DRILLDOWN})
    UNION ALL BY NAME
    SELECT 'anomalies' AS report, usage_date, round(total_cost, 2) AS cost_usd FROM {scored_days()} WHERE is_spike
)
"""

_CALENDAR = f"(SELECT {_LATEST_USAGE_DATE} - age::INT AS usage_date FROM range(60) ages(age) WHERE usage_date IS NOT NULL)"

DATE_SPINE = f"""
SELECT usage_date, count(filename) AS line_count FROM {_CALENDAR} LEFT JOIN cost_lines USING (usage_date) GROUP BY ALL
"""

ACCOUNT_DAY_CALENDAR = f"""
SELECT account_id, usage_date, count(filename) AS line_count, coalesce(sum(cost_usd), 0) AS total_cost
FROM (
    SELECT account_id, unnest((SELECT list(usage_date) FROM {_CALENDAR})) AS usage_date
    FROM (SELECT DISTINCT account_id FROM cost_lines WHERE account_id IS NOT NULL)
) LEFT JOIN cost_lines USING (account_id, usage_date)
GROUP BY ALL
"""

MONTH_TO_DATE_SPEND = f"""
SELECT *, {rounded_quotient("mtd_cost * day(last_day(usage_date))", "day(usage_date)")} AS projected_cost
FROM (
    SELECT *, sum(day_cost) OVER (PARTITION BY account_id, last_day(usage_date) ORDER BY usage_date) AS mtd_cost
    FROM (
        SELECT account_id, usage_date, coalesce(sum(cost_usd), 0) AS day_cost
        FROM cost_lines WHERE usage_date IS NOT NULL GROUP BY ALL
    )
)
"""

MONTHLY_SHOWBACK = """
WITH statements AS (
    SELECT date_trunc('month', usage_date)::DATE AS usage_month, team,
        coalesce(sum(cost_usd), 0) AS total_cost,
        coalesce(sum(cost_usd) FILTER (env = 'prod'), 0) AS prod_cost,
        coalesce(sum(cost_usd) FILTER (env = 'staging'), 0) AS staging_cost,
        coalesce(sum(cost_usd) FILTER (env = 'dev'), 0) AS dev_cost
    FROM cost_lines WHERE usage_date IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.total_cost - this.prod_cost - this.staging_cost - this.dev_cost AS other_cost,
    this.total_cost / nullif(sum(this.total_cost) OVER (PARTITION BY this.usage_month), 0) AS month_share,
    this.total_cost - previous.total_cost AS cost_change
FROM statements this LEFT JOIN statements previous
    ON previous.team IS NOT DISTINCT FROM this.team AND previous.usage_month = this.usage_month - INTERVAL 1 MONTH
"""

SPEND_CUBE = """
SELECT coalesce(nullif(concat_ws(',',
        if(grouping(cloud_vendor) = 0, 'cloud_vendor', NULL), if(grouping(service) = 0, 'service', NULL),
        if(grouping(region) = 0, 'region', NULL), if(grouping(env) = 0, 'env', NULL)), ''), 'total') AS grouped_by,
    cloud_vendor, service, region, env, count(*) AS line_count, round(sum(cost_usd), 2) AS cost_usd
FROM cost_lines GROUP BY CUBE (cloud_vendor, service, region, env) HAVING count(*) > 0
"""


def _clean_tag(tag: str) -> str:
    return f"nullif(translate(trim({tag}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"


def _normalize_tag_code(tag: str) -> str:
    number = rf"ltrim(regexp_extract({_clean_tag(tag)}, '\d+'), '0')"
    return rf"""if(regexp_full_match({_clean_tag(tag)}, '{tag}[-_ ]?\d+'),
        '{tag}-' || repeat('0', 2 - length({number})) || {number}, {_clean_tag(tag)})"""


NORMALIZE_TAGS = f"""
SELECT clean_team AS team, clean_env AS env, clean_app AS app, count(DISTINCT spelling) AS spellings,
    count(*) AS line_count, sum(cost_usd) AS total_cost
FROM (
    SELECT {_normalize_tag_code("team")} AS clean_team, {_normalize_tag_code("app")} AS clean_app, [team, env, app] AS spelling, cost_usd,
        CASE {_clean_tag("env")} WHEN 'production' THEN 'prod' WHEN 'stage' THEN 'staging'
            WHEN 'development' THEN 'dev' ELSE {_clean_tag("env")} END AS clean_env
    FROM cost_lines
) GROUP BY ALL
"""

TAG_COVERAGE = """
SELECT account_id, cloud_vendor, count(*) AS line_count, count(*) FILTER (no_team) AS no_team_lines,
    count(*) FILTER (no_env) AS no_env_lines, count(*) FILTER (no_app) AS no_app_lines,
    coalesce(sum(cost_usd), 0) AS total_cost,
    coalesce(sum(cost_usd) FILTER (no_team OR no_env OR no_app), 0) AS untagged_cost
FROM (
    SELECT *, coalesce(trim(team, ' '), '') = '' AS no_team, coalesce(trim(env, ' '), '') = '' AS no_env,
        coalesce(trim(app, ' '), '') = '' AS no_app
    FROM cost_lines
) GROUP BY ALL
"""

ALLOCATE_UNTAGGED_COST = """
SELECT account_id, team, direct_cost,
    CASE WHEN team IS NOT NULL AND direct_cost > 0 THEN pool::DOUBLE * (direct_cost / receivers_cost)
        WHEN team IS NULL AND receivers_cost > 0 THEN (-pool)::DOUBLE ELSE 0 END AS allocated_cost
FROM (
    SELECT *, coalesce(sum(direct_cost) FILTER (team IS NULL) OVER account, 0) AS pool,
        sum(direct_cost) FILTER (team IS NOT NULL AND direct_cost > 0) OVER account AS receivers_cost
    FROM (SELECT account_id, team, coalesce(sum(cost_usd), 0) AS direct_cost FROM cost_lines GROUP BY ALL)
    WINDOW account AS (PARTITION BY account_id)
)
"""

RESOURCE_TAG_HISTORY = """
WITH owners AS (
    SELECT resource_id, usage_date, team FROM cost_lines
    WHERE resource_id IS NOT NULL AND usage_date IS NOT NULL AND team IS NOT NULL
    GROUP BY resource_id, usage_date, team
    QUALIFY row_number() OVER (PARTITION BY resource_id, usage_date ORDER BY count(*) DESC, team) = 1
), handovers AS (
    FROM owners QUALIFY team IS DISTINCT FROM lag(team) OVER (PARTITION BY resource_id ORDER BY usage_date)
)
SELECT resource_id, usage_date AS valid_from,
    lead(usage_date) OVER (PARTITION BY resource_id ORDER BY usage_date) AS valid_to, team
FROM handovers
"""

TOP_RESOURCES = """
SELECT team, row_number() OVER (PARTITION BY team ORDER BY total_cost DESC, resource_id)::INT AS cost_rank,
    resource_id, total_cost, total_cost / nullif(sum(total_cost) OVER (PARTITION BY team), 0) AS team_share
FROM (
    SELECT team, resource_id, sum(cost_usd) AS total_cost
    FROM cost_lines WHERE resource_id IS NOT NULL AND cost_usd IS NOT NULL GROUP BY ALL
)
QUALIFY cost_rank <= 25
"""

NEW_RESOURCE_SPEND = """
SELECT usage_date, service, count(DISTINCT resource_id) FILTER (is_new) AS new_resources,
    count(DISTINCT resource_id) FILTER (NOT is_new) AS known_resources,
    coalesce(sum(cost_usd) FILTER (is_new), 0) AS new_cost, coalesce(sum(cost_usd) FILTER (NOT is_new), 0) AS known_cost
FROM (
    SELECT *, usage_date = min(usage_date) OVER (PARTITION BY resource_id) AS is_new
    FROM cost_lines WHERE usage_date IS NOT NULL AND resource_id IS NOT NULL
) GROUP BY ALL
"""

APPROX_HEAVY_RESOURCES = """
SELECT resource_id, sum(cost_usd)::DOUBLE AS estimated_cost
FROM cost_lines WHERE resource_id IS NOT NULL AND cost_usd > 0 GROUP BY resource_id
QUALIFY sum(cost_usd) * 1000 >= sum(sum(cost_usd)) OVER ()
"""
