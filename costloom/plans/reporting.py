"""Refresh the six standard spend reports with a single scan of the line items."""

from datetime import date

from pyspark.sql import DataFrame

from costloom.functions.money import exact_sum
from costloom.operators import reports
from costloom.operators.spikes import DEFAULT_RULE, SpikeRule, spend_anomalies
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse

REPORT_FOLDER = "reports"


def refresh_reports(
    line_items: DataFrame,
    warehouse: Warehouse,
    drilldown_day: date,
    rule: SpikeRule = DEFAULT_RULE,
) -> dict[str, DataFrame]:
    """Overwrite the report tables and return them by name.

    Line items are pre-aggregated once, without rounding, at the finest grain any report needs. This keeps
    the reports consistent with each other and takes one scan instead of seven.
    """
    aggregated = line_items.groupBy("usage_date", "service", "team", "env").agg(
        exact_sum().alias("cost_usd")
    )
    totals = materialize(aggregated, "report-totals")
    return warehouse.publish_all(
        REPORT_FOLDER,
        {
            "daily": reports.daily_spend(totals),
            "service": reports.spend_by_service(totals),
            "prod_team": reports.spend_by_team(totals),
            "latest_day": reports.latest_day_services(totals),
            "anomalies": spend_anomalies(totals, rule),
            "drilldown": reports.day_drilldown(totals, drilldown_day),
        },
    )
