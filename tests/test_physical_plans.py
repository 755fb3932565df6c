"""Tests for physical plan properties that have no visible effect on small data but matter at scale."""

import re

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from costloom.operators import evidence, reports, spikes
from costloom.queries import anomalies, curated, explanations, loading, pricing, spend
from tests.rows import FIRST_DAY, day, frame, make_daily_series, setting


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        anomalies.spend_anomalies,
        anomalies.clean_baseline_spikes,
        anomalies.restated_anomalies,
        anomalies.seasonal_spike_check,
        anomalies.spike_threshold_sweep,
        explanations.explain_account_spikes,
        explanations.spike_attribution,
        spend.new_resource_spend,
        spend.spend_cube,
        spend.top_resources,
    ],
)
def test_lines_are_scanned_once_and_partially_aggregated_before_first_shuffle(
    spark, small_dir, query
):
    plan = get_executed_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "partial_sum" in plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        spend.top_resources,
        anomalies.day_over_day_movers,
        explanations.summarize_team_days,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query", [curated.build_fact, loading.misfiled_records, loading.raw_tag_spend]
)
def test_json_records_are_parsed_once(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert (plan.count("regexp_replace"), plan.count("parseJson")) == (0, 1)


@pytest.mark.parametrize(
    "query", [pricing.price_usage, pricing.adjust_cost, pricing.to_cost_records]
)
def test_row_level_transformations_do_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, small_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(spend.spend_by_team(spark, small_dir))
    assert "EqualTo(env,prod)" in plan
    assert "ReadSchema: struct<cost_usd:decimal(18,6),team:string,env:string>" in plan


def test_single_day_reports_use_partition_pruning(spark, warehouse):
    warehouse.fact.replace(frame(spark, make_daily_series(1, 5, 1)))
    fact = warehouse.fact.read()
    for report in (
        reports.day_drilldown(fact, day(1)),
        reports.latest_day_services(fact),
        evidence.line_evidence(fact, spikes.top_anomaly(spikes.anomaly_days(fact))),
    ):
        assert re.search(
            r"PartitionFilters: \[isnotnull\(usage_date#\d+\), \(usage_date#\d+ = ",
            get_executed_plan(report),
        )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, warehouse):
    offset = when(col("id") % 100 == 0, 1).otherwise(0)
    skewed_df = spark.range(100_000, numPartitions=8).withColumn(
        "usage_date", date_add(lit(FIRST_DAY), offset)
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"):
        published_df = warehouse.publish("skewed", skewed_df, day_column="usage_date")
    files = published_df.inputFiles()
    assert (
        sum(f"={day(0)}/" in path for path in files)
        > 1
        == sum(f"={day(1)}/" in path for path in files)
    )
    assert published_df.count() == 100_000
