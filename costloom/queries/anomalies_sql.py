"""DuckDB SQL reference implementations of ``queries.anomalies``."""

from itertools import product

from costloom.queries.pricing_sql import ADJUST_COST
from costloom.queries.shared_sql import (
    ACCOUNT_DAYS,
    ACCOUNT_LINES,
    TOP_ANOMALY_DAY,
    rounded_quotient,
    scored_days,
)


def spike_report(source: str, extra_columns: str = "") -> str:
    """Build the SQL that reports spikes in the total spend of ``source``, with rounded metrics."""
    return f"""
    FROM (
        SELECT usage_date, {extra_columns} round(total_cost, 2) AS total_cost_usd,
            {rounded_quotient("baseline_sum", "baseline_days")} AS trailing_avg_7d_usd,
            {rounded_quotient("total_cost * baseline_days", "baseline_sum")} AS spike_ratio
        FROM {scored_days(source)} WHERE is_spike
    ) ORDER BY spike_ratio DESC, usage_date DESC
    """


SPEND_ANOMALIES = spike_report("cost_lines")

ANOMALY_DAYS = f"SELECT usage_date, total_cost, trailing_avg_7d, spike_ratio FROM {scored_days()} WHERE is_spike"

TOP_ANOMALY = f"SELECT usage_date, total_cost, trailing_avg_7d, spike_ratio FROM {TOP_ANOMALY_DAY}"

SERVICE_TEAM_SPIKES = f"""
SELECT service, team, usage_date, total_cost, trailing_avg_7d, spike_ratio
FROM {scored_days(series="service, team")} WHERE is_spike
"""

RESOURCE_CALENDAR_SPIKES = """
WITH days AS (
    SELECT resource_id, usage_date, coalesce(sum(cost_usd), 0) AS total_cost
    FROM cost_lines WHERE resource_id IS NOT NULL AND usage_date IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT day.*, min(earlier.usage_date) AS first_day,
        sum(earlier.total_cost) FILTER (earlier.usage_date >= day.usage_date - 7) AS week_cost
    FROM days day JOIN days earlier ON earlier.resource_id = day.resource_id AND earlier.usage_date < day.usage_date
    GROUP BY ALL
)
SELECT resource_id, usage_date, total_cost, week_cost / 7 AS trailing_avg_7d, total_cost * 7 / week_cost AS spike_ratio
FROM weeks WHERE usage_date >= first_day + 7 AND week_cost > 0 AND total_cost * 70 >= week_cost * 17
"""

CLEAN_BASELINE_SPIKES = """
WITH RECURSIVE days AS (
    SELECT account_id, usage_date, sum(cost_usd) AS total_cost,
        row_number() OVER (PARTITION BY account_id ORDER BY usage_date) AS day_no
    FROM cost_lines WHERE account_id IS NOT NULL AND usage_date IS NOT NULL AND cost_usd IS NOT NULL
    GROUP BY account_id, usage_date
), baselines(account_id, day_no, recent) AS (
    SELECT account_id, day_no, []::DECIMAL(38, 6)[] FROM days WHERE day_no = 1
    UNION ALL
    SELECT account_id, day_no + 1, list_prepend(
        if(list_sum(recent) > 0 AND total_cost * list_count(recent) * 10 >= list_sum(recent) * 17, NULL, total_cost),
        recent)[:7]
    FROM baselines JOIN days USING (account_id, day_no)
)
SELECT account_id, usage_date, total_cost, list_avg(recent) AS clean_avg_7d, total_cost / clean_avg_7d AS spike_ratio
FROM baselines JOIN days USING (account_id, day_no)
WHERE list_sum(recent) > 0 AND total_cost * list_count(recent) * 10 >= list_sum(recent) * 17
"""

SEASONAL_SPIKE_CHECK = f"""
WITH days AS {ACCOUNT_DAYS}
SELECT spike.account_id, spike.usage_date, spike.total_cost, count(earlier.total_cost)::INT AS weeks_seen,
    avg(earlier.total_cost) AS weekday_avg,
    weeks_seen >= 2 AND sum(earlier.total_cost) > 0
        AND spike.total_cost * weeks_seen * 10 < sum(earlier.total_cost) * 17 AS is_expected
FROM days spike LEFT JOIN days earlier
    ON earlier.account_id = spike.account_id AND spike.usage_date - earlier.usage_date IN (7, 14, 21, 28)
WHERE spike.is_spike GROUP BY spike.account_id, spike.usage_date, spike.total_cost
"""

SPIKE_EPISODES = f"""
WITH spikes AS (
    SELECT *, lag(usage_date) OVER account IS DISTINCT FROM usage_date - 1 AS opens
    FROM {ACCOUNT_DAYS} WHERE is_spike WINDOW account AS (PARTITION BY account_id ORDER BY usage_date)
)
SELECT account_id, start_date, max(usage_date) AS end_date, count(*)::INT AS spike_days,
    sum(total_cost) AS total_cost, max(spike_ratio) AS peak_ratio
FROM (
    SELECT *, max(usage_date) FILTER (opens) OVER (PARTITION BY account_id ORDER BY usage_date) AS start_date
    FROM spikes
) GROUP BY account_id, start_date
"""

DAY_OVER_DAY_MOVERS = f"""
WITH days AS (SELECT account_id, usage_date, coalesce(total_cost, 0) AS total_cost FROM {ACCOUNT_DAYS})
SELECT usage_date,
    row_number() OVER (PARTITION BY usage_date ORDER BY cost_increase DESC, account_id)::INT AS mover_rank,
    account_id, total_cost, previous_cost, cost_increase
FROM (
    SELECT day.*, coalesce(eve.total_cost, 0) AS previous_cost, day.total_cost - previous_cost AS cost_increase
    FROM days day LEFT JOIN days eve ON eve.account_id = day.account_id AND eve.usage_date = day.usage_date - 1
)
WHERE cost_increase > 0 QUALIFY mover_rank <= 25
"""

SPIKE_THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT {lookback} AS lookback, {percent} AS threshold_pct, count(spike_ratio) AS scored_days,
        count(*) FILTER (is_spike) AS spike_days, count(DISTINCT account_id) FILTER (is_spike) AS spiking_accounts
    FROM {scored_days(ACCOUNT_LINES, "account_id", lookback, percent)}
    """ for lookback, percent in product((3, 7, 14, 28), (130, 150, 170, 200, 300)))


def _compare_spike_scenarios(
    before_prefix: str, before_source: str, after_prefix: str, after_source: str
) -> str:
    return f"""
    SELECT usage_date, one.total_cost AS {before_prefix}_cost, two.total_cost AS {after_prefix}_cost,
        one.spike_ratio AS {before_prefix}_ratio, two.spike_ratio AS {after_prefix}_ratio,
        CASE WHEN NOT two.is_spike THEN 'vanished' WHEN one.is_spike THEN 'confirmed' ELSE 'appeared' END AS verdict
    FROM {scored_days(before_source)} one RIGHT JOIN {scored_days(after_source)} two USING (usage_date)
    WHERE one.is_spike OR two.is_spike
    """


RESTATED_ANOMALIES = _compare_spike_scenarios(
    "ontime",
    "(FROM cost_lines WHERE ingest_ts::DATE <= usage_date + 1)",
    "final",
    "cost_lines",
)

ALERT_REHEARSAL = _compare_spike_scenarios(
    "billed",
    "cost_lines",
    "rehearsed",
    f"(SELECT usage_date, adjusted_cost AS cost_usd FROM ({ADJUST_COST}))",
)
