from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, date_add, lit, xxhash64

from costloom.operators.resources import heavy_resources
from costloom.operators.sketches import QUANTILES, active_resources, cost_quantiles
from costloom.sources.tables import read_table
from tests.rows import FIRST_DAY, frame, make_line_item, values


@pytest.fixture(params=["odd", "large"])
def lines(request, spark, odd_dir):
    """Return edge-case line items, or synthetic groups large enough to force the sketches to approximate."""
    if request.param == "odd":
        return read_table(spark, odd_dir, "cost_lines")
    return spark.range(200_000, numPartitions=16).select(
        lit("ec2").alias("service"),
        lit("compute_hours").alias("usage_type"),
        date_add(lit(FIRST_DAY), (col("id") % 10).cast("int")).alias("usage_date"),
        (col("id") % 70_001).cast("string").alias("resource_id"),
        (xxhash64("id") % 10**9 / 1000).cast("decimal(18,6)").alias("cost_usd"),
    )


def test_approx_distinct_resource_counts_are_within_five_percent(lines):
    resources_by_service_day = defaultdict(set)
    for service, usage_date, resource in values(
        lines, "service", "usage_date", "resource_id"
    ):
        if usage_date is not None and resource is not None:
            resources_by_service_day[service, usage_date.toordinal()].add(resource)
    estimates = active_resources(lines).collect()
    assert len(estimates) == len(resources_by_service_day)
    for service, usage_date, day_estimate, week_estimate in estimates:
        week_resources = set().union(
            *(
                resources_by_service_day.get(
                    (service, usage_date.toordinal() - days_ago), ()
                )
                for days_ago in range(7)
            )
        )
        assert day_estimate == pytest.approx(
            len(resources_by_service_day[service, usage_date.toordinal()]), rel=0.05
        )
        assert week_estimate == pytest.approx(len(week_resources), rel=0.05)


def test_quantiles_are_observed_costs_within_rank_error_bound(lines):
    costs_by_group = defaultdict(list)
    for service, usage_type, cost in values(
        lines.filter("cost_usd IS NOT NULL"), "service", "usage_type", "cost_usd"
    ):
        costs_by_group[service, usage_type].append(cost)
    estimates = cost_quantiles(lines).collect()
    assert len(estimates) == len(costs_by_group)
    for row in estimates:
        costs = sorted(costs_by_group[row.service, row.usage_type])
        assert row.line_count == len(costs)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(costs, row[name]) + 1
            max_rank = bisect_right(costs, row[name])
            rank_tolerance = 0.001 * len(costs) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(costs)
                <= max_rank + rank_tolerance
            )


def test_quantile_preserves_full_decimal_precision(spark):
    max_cost = Decimal("999999999999.999999")
    assert values(
        cost_quantiles(frame(spark, [make_line_item(0, max_cost)])), "p50"
    ) == [max_cost]


def test_heavy_resources_handles_hash_bucket_collisions(spark):
    low_cost_lines = [make_line_item(0, 1, resource_id=f"res-{i}") for i in range(81)]
    candidate_lines = [
        make_line_item(0, 10, resource_id="heavy"),
        make_line_item(0, -10, resource_id="heavy"),
        make_line_item(0, 9, resource_id="almost"),
    ]
    assert values(
        heavy_resources(
            frame(spark, low_cost_lines + candidate_lines),
            Decimal("0.1"),
            bucket_bits=2,
        )
    ) == [("heavy", 10)]
