"""Compare every query expressible in SQL against DuckDB on sample, edge-case and empty tables."""

import pytest

from costloom.queries import (
    anomalies,
    anomalies_sql,
    curated,
    curated_sql,
    explanations,
    explanations_sql,
    flows,
    flows_sql,
    loading,
    loading_sql,
    pricing,
    pricing_sql,
    spend,
    spend_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

SORTED_QUERIES = {
    "daily_spend",
    "day_drilldown",
    "end_to_end_run",
    "latest_day_services",
    "recent_raw",
    "spend_anomalies",
    "spend_by_service",
    "spend_by_team",
    "top_contributors",
}

QUERIES_WITH_SQL = {
    pricing.price_usage: pricing_sql.PRICE_USAGE,
    pricing.reprice_with_rate_card: pricing_sql.REPRICE_WITH_RATE_CARD,
    pricing.adjust_cost: pricing_sql.ADJUST_COST,
    pricing.billed_vs_list: pricing_sql.BILLED_VS_LIST,
    pricing.price_volume_variance: pricing_sql.PRICE_VOLUME_VARIANCE,
    pricing.unit_mismatches: pricing_sql.UNIT_MISMATCHES,
    pricing.to_cost_records: pricing_sql.TO_COST_RECORDS,
    pricing.price_and_export: pricing_sql.PRICE_AND_EXPORT,
    pricing.reexport_changed_days: pricing_sql.REEXPORT_CHANGED_DAYS,
    loading.ingest_new_files: loading_sql.INGEST_NEW_FILES,
    loading.ingest_whole_files: loading_sql.INGEST_WHOLE_FILES,
    loading.upsert_reloaded_records: loading_sql.UPSERT_RELOADED_RECORDS,
    loading.list_exports: loading_sql.LIST_EXPORTS,
    loading.duplicate_exports: loading_sql.DUPLICATE_EXPORTS,
    loading.doubled_raw_files: loading_sql.DOUBLED_RAW_FILES,
    loading.load_status: loading_sql.LOAD_STATUS,
    loading.load_reconciliation: loading_sql.LOAD_RECONCILIATION,
    loading.raw_row_count: loading_sql.RAW_ROW_COUNT,
    loading.recent_raw: loading_sql.RECENT_RAW,
    loading.late_arrival_profile: loading_sql.LATE_ARRIVAL_PROFILE,
    loading.raw_faults: loading_sql.RAW_FAULTS,
    loading.raw_schema_drift: loading_sql.RAW_SCHEMA_DRIFT,
    loading.raw_tag_spend: loading_sql.RAW_TAG_SPEND,
    loading.misfiled_records: loading_sql.MISFILED_RECORDS,
    curated.seed_state: curated_sql.SEED_STATE,
    curated.advance_state: curated_sql.ADVANCE_STATE,
    curated.transform_backlog: curated_sql.TRANSFORM_BACKLOG,
    curated.build_fact: curated_sql.BUILD_FACT,
    curated.fact_row_count: curated_sql.FACT_ROW_COUNT,
    curated.fact_date_range: curated_sql.FACT_DATE_RANGE,
    curated.curate_model: curated_sql.CURATE_MODEL,
    curated.incremental_curate: curated_sql.INCREMENTAL_CURATE,
    curated.retract_files: curated_sql.RETRACT_FILES,
    curated.dim_account: curated_sql.DIM_ACCOUNT,
    curated.dim_service: curated_sql.DIM_SERVICE,
    curated.dim_tags: curated_sql.DIM_TAGS,
    curated.build_dimensions: curated_sql.BUILD_DIMENSIONS,
    curated.merge_account_dim: curated_sql.MERGE_ACCOUNT_DIM,
    curated.daily_cost_rollup: curated_sql.DAILY_COST_ROLLUP,
    curated.star_schema_spend: curated_sql.STAR_SCHEMA_SPEND,
    curated.whole_dollar_drift: curated_sql.WHOLE_DOLLAR_DRIFT,
    spend.daily_spend: spend_sql.DAILY_SPEND,
    spend.spend_by_service: spend_sql.SPEND_BY_SERVICE,
    spend.spend_by_team: spend_sql.SPEND_BY_TEAM,
    spend.latest_day_services: spend_sql.LATEST_DAY_SERVICES,
    spend.day_drilldown: spend_sql.DAY_DRILLDOWN,
    spend.spend_reports: spend_sql.SPEND_REPORTS,
    spend.date_spine: spend_sql.DATE_SPINE,
    spend.account_day_calendar: spend_sql.ACCOUNT_DAY_CALENDAR,
    spend.month_to_date_spend: spend_sql.MONTH_TO_DATE_SPEND,
    spend.monthly_showback: spend_sql.MONTHLY_SHOWBACK,
    spend.spend_cube: spend_sql.SPEND_CUBE,
    spend.normalize_tags: spend_sql.NORMALIZE_TAGS,
    spend.tag_coverage: spend_sql.TAG_COVERAGE,
    spend.allocate_untagged_cost: spend_sql.ALLOCATE_UNTAGGED_COST,
    spend.resource_tag_history: spend_sql.RESOURCE_TAG_HISTORY,
    spend.top_resources: spend_sql.TOP_RESOURCES,
    spend.new_resource_spend: spend_sql.NEW_RESOURCE_SPEND,
    spend.approx_heavy_resources: spend_sql.APPROX_HEAVY_RESOURCES,
    anomalies.spend_anomalies: anomalies_sql.SPEND_ANOMALIES,
    anomalies.anomaly_days: anomalies_sql.ANOMALY_DAYS,
    anomalies.top_anomaly: anomalies_sql.TOP_ANOMALY,
    anomalies.service_team_spikes: anomalies_sql.SERVICE_TEAM_SPIKES,
    anomalies.resource_calendar_spikes: anomalies_sql.RESOURCE_CALENDAR_SPIKES,
    anomalies.clean_baseline_spikes: anomalies_sql.CLEAN_BASELINE_SPIKES,
    anomalies.seasonal_spike_check: anomalies_sql.SEASONAL_SPIKE_CHECK,
    anomalies.spike_episodes: anomalies_sql.SPIKE_EPISODES,
    anomalies.day_over_day_movers: anomalies_sql.DAY_OVER_DAY_MOVERS,
    anomalies.spike_threshold_sweep: anomalies_sql.SPIKE_THRESHOLD_SWEEP,
    anomalies.restated_anomalies: anomalies_sql.RESTATED_ANOMALIES,
    anomalies.alert_rehearsal: anomalies_sql.ALERT_REHEARSAL,
    explanations.line_evidence: explanations_sql.LINE_EVIDENCE,
    explanations.top_contributors: explanations_sql.TOP_CONTRIBUTORS,
    explanations.summarize_anomaly: explanations_sql.SUMMARIZE_ANOMALY,
    explanations.classify_anomaly: explanations_sql.CLASSIFY_ANOMALY,
    explanations.explain_top_anomaly: explanations_sql.EXPLAIN_TOP_ANOMALY,
    explanations.model_anomaly_summary: explanations_sql.MODEL_ANOMALY_SUMMARY,
    explanations.summarize_team_days: explanations_sql.SUMMARIZE_TEAM_DAYS,
    explanations.classify_notes: explanations_sql.CLASSIFY_NOTES,
    explanations.explain_account_spikes: explanations_sql.EXPLAIN_ACCOUNT_SPIKES,
    explanations.spike_attribution: explanations_sql.SPIKE_ATTRIBUTION,
    flows.end_to_end_run: flows_sql.END_TO_END_RUN,
    flows.exports_to_daily_scores: flows_sql.EXPORTS_TO_DAILY_SCORES,
    flows.restate_from_reexport: flows_sql.RESTATE_FROM_REEXPORT,
    flows.spend_through_views: flows_sql.SPEND_THROUGH_VIEWS,
    streams.stream_exports_to_fact: streams_sql.STREAM_EXPORTS_TO_FACT,
    streams.stream_daily_spend: streams_sql.STREAM_DAILY_SPEND,
    streams.stream_spike_alerts: streams_sql.STREAM_SPIKE_ALERTS,
    streams.stream_dim_tags: streams_sql.STREAM_DIM_TAGS,
    streams.stream_load_monitor: streams_sql.STREAM_LOAD_MONITOR,
}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    is_sorted = query.__name__ in SORTED_QUERIES
    rows_compared = assert_matches_sql(
        query(spark, data_dir), QUERIES_WITH_SQL[query], data_dir, ordered=is_sorted
    )
    assert (
        rows_compared or tables != "odd_dir"
    ), "the odd tables must give every query something to find"
