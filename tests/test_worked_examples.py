"""Tests against small, hand-calculated examples, plus invariants that hold across reports."""

from datetime import date
from decimal import Decimal

import pytest

from costloom.errors import ValidationError
from costloom.operators import load_audit, pricing, spike_analysis
from costloom.queries import anomalies, curated, explanations, flows, loading, spend
from costloom.schemas import USAGE_LINES
from tests.rows import (
    day,
    frame,
    make_line_item,
    make_raw_df,
    make_raw_row,
    make_daily_series,
    setting,
    values,
    write_tables,
)

TAGS = dict(
    account_id="a",
    cloud_vendor="v",
    region="r",
    usage_type="u",
    team="t",
    env="prod",
    app="p",
)


@pytest.fixture(scope="module")
def bills(tmp_path_factory):
    """Write four days of billing data ($10, $10, no rows, $30 + $0.006) and a $1 line item with no date or tags."""
    line_items = [
        *make_daily_series(10, 10, service="s3", **TAGS),
        make_line_item(3, 30, service="s3", **TAGS),
        make_line_item(None, 1),
    ]
    line_items += [make_line_item(3, "0.003", service="rds", **TAGS)] * 2
    return write_tables(
        tmp_path_factory.mktemp("bills"),
        cost_lines=line_items,
        cost_raw=[make_raw_row("{}")] * 2,
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (
            spend.daily_spend,
            [(day(0), 10), (day(1), 10), (day(3), Decimal("30.01")), (None, 1)],
        ),
        (spend.spend_by_service, [("s3", 50), (None, 1), ("rds", Decimal("0.01"))]),
        (spend.spend_by_team, [("t", Decimal("50.01"))]),
        (loading.raw_row_count, [2]),
        (curated.fact_row_count, [6]),
        (curated.fact_date_range, [(day(0), day(3))]),
        (curated.dim_account, [("a", "v"), (None, None)]),
        (curated.dim_service, ["s3", "rds", None]),
        (curated.dim_tags, [("t", "prod", "p"), (None, None, None)]),
        (anomalies.anomaly_days, [(day(3), Decimal("30.006"), 10, 3.0006)]),
    ],
)
def test_query_returns_expected_rows(spark, bills, query, expected):
    rows = values(query(spark, bills))
    assert len(rows) == len(expected) and set(rows) == set(expected)


def test_date_spine_includes_days_without_billing_data(spark, bills):
    spine_rows = sorted(values(spend.date_spine(spark, bills)))
    assert (len(spine_rows), [row[1] for row in spine_rows[-5:]]) == (
        60,
        [0, 1, 1, 0, 3],
    )


def test_summaries_describe_top_anomaly_day(spark, bills):
    (summary,) = values(explanations.summarize_anomaly(spark, bills))
    assert summary.startswith(
        "3 lines; top: date=2026-01-04 vendor=v acct=a service=s3 region=r"
    )
    assert values(
        explanations.model_anomaly_summary(spark, bills), "anomaly_day_summary"
    ) == [
        "3 lines cost 30.01 USD in all. By service, the costliest first: s3 30.00 USD, rds 0.01 USD."
    ]


def test_view_includes_rows_appended_after_publish(spark, bills):
    statement = "SELECT count(*), max(cost_record.usage_date) FROM cost_records WHERE cost_record.tags.env = 'prod'"
    assert values(
        flows.spend_through_views(spark, bills, statement, first_run=day(1))
    ) == [(5, "2026-01-04")]


def test_price_and_volume_effects_sum_to_monthly_cost_change(spark):
    def make_usage_item(day_offset, service, quantity, cost):
        return make_line_item(
            day_offset, cost, service=service, usage_qty=Decimal(quantity)
        )

    january_items = [
        make_usage_item(0, "kept", 10, 100),
        make_usage_item(0, "retired", 5, 150),
    ]
    february_items = [
        make_usage_item(31, "kept", 15, 180),
        make_usage_item(31, "new", 1, 1000),
    ]
    variance_df = pricing.price_volume_variance(
        frame(spark, january_items + february_items)
    )
    assert set(values(variance_df, "usage_month")) == {date(2026, 2, 1)}
    assert sorted(
        values(variance_df, "service", "cost_change", "volume_effect", "price_effect")
    ) == [
        ("kept", 80, 50, 30),
        ("new", 1000, 1000, 0),
        ("retired", -150, -150, 0),
    ]


def test_simulated_surge_triggers_one_alert_and_suppresses_the_next(spark):
    line_items_df = frame(
        spark,
        [
            make_line_item(0, 10),
            make_line_item(1, 10, service="ec2", env="prod", resource_id="r"),
            make_line_item(2, 20),
        ],
    )
    surge_config = pricing.SurgeConfig(percent=100, min_multiplier=3, max_multiplier=3)
    alerts_df = spike_analysis.alert_rehearsal(line_items_df, surge_config)
    assert sorted((row[0], row[-1]) for row in alerts_df.collect()) == [
        (day(1), "appeared"),
        (day(2), "vanished"),
    ]


def test_unit_mismatch_is_reported_with_cost(spark):
    line_items = make_daily_series(1, 2, usage_type="iops", unit="count") + [
        make_line_item(0, 7, usage_type="iops", unit="gb")
    ]
    assert values(pricing.unit_mismatches(frame(spark, line_items))) == [
        ("iops", "gb", 1, 7, "count")
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cost_overflow_error_identifies_line_item(spark, ansi):
    def compute_costs(quantity):
        usage_df = frame(
            spark,
            [
                make_line_item(
                    0, None, usage_qty=Decimal(quantity), resource_id="runaway"
                )
            ],
            USAGE_LINES,
        )
        return values(pricing.price_usage(usage_df), "cost_usd")

    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert compute_costs("19999999999999.9999") == [Decimal("999999999999.999995")]
        with pytest.raises(ValidationError, match="runaway"):
            compute_costs("-20000000000000")


def test_detects_duplicate_file_after_original_is_corrected(spark):
    loads = [("original", 5, 0), ("copy", 5, 1), ("original", 6, 2)]
    rows = [
        make_raw_row(f'{{"cost_usd":{cost}}}', file_name, loaded=load_offset)
        for file_name, cost, load_offset in loads
    ]
    raw_df = make_raw_df(
        spark, *rows, make_raw_row(None, "textless"), make_raw_row(None, "unrelated")
    )
    assert values(load_audit.find_duplicate_raw_files(raw_df)) == [
        ("copy", "original", 1, 5)
    ]
