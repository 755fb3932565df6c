from decimal import Decimal

import pytest

from costloom.operators import attribution, spike_analysis, spikes
from costloom.queries.explanations import root_cause_drill
from costloom.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import (
    day,
    frame,
    make_line_item,
    make_timestamp,
    make_daily_series,
    values,
)

BASELINE_WEEK = [100] * 7

LAST_DAY_CASES = {
    "threshold is inclusive": (make_daily_series(*BASELINE_WEEK, 170), "1.70"),
    "test comes before rounding": (
        make_daily_series(*BASELINE_WEEK, "169.99996"),
        None,
    ),
    "ratio is rounded once": (make_daily_series(*[10000] * 7, "17049.999999"), "1.70"),
    "no history": (make_daily_series(5), None),
    "short history": (make_daily_series(10, 20), "2.00"),
    "zero baseline": (make_daily_series(0, 0, 5), None),
    "frame is seven rows": (make_daily_series(1000, *BASELINE_WEEK, 170), "1.70"),
    "gaps are not filled": ([make_line_item(0, 100), make_line_item(19, 200)], "2.00"),
    "null totals are skipped": (make_daily_series(100, None, 200), "2.00"),
    "growing credits": (make_daily_series(-10, -20), "2.00"),
    "charge after credits": (make_daily_series(-10, 20), None),
    "undated lines do not count": (
        [make_line_item(None, 900), *make_daily_series(100, 200)],
        "2.00",
    ),
}


@pytest.mark.parametrize(
    ("lines", "ratio"), LAST_DAY_CASES.values(), ids=LAST_DAY_CASES
)
def test_spike_detection_on_last_day(spark, lines, ratio):
    ratios = dict(
        values(spikes.spend_anomalies(frame(spark, lines)), "usage_date", "spike_ratio")
    )
    assert ratios.get(lines[-1]["usage_date"]) == (ratio and Decimal(ratio))


def test_report_sorts_by_rounded_ratio_and_top_anomaly_uses_exact_ratio(spark):
    lines = frame(spark, make_daily_series(1000, 2004, 1000, 2001))
    rule = spikes.SpikeRule(lookback=1)
    assert values(spikes.spend_anomalies(lines, rule), "usage_date") == [day(3), day(1)]
    assert values(
        spikes.top_anomaly(spikes.anomaly_days(lines, rule=rule)), "usage_date"
    ) == [day(1)]


def test_top_anomaly_breaks_ties_by_latest_date(spark):
    spike_days = spikes.anomaly_days(
        frame(spark, make_daily_series(1, 3, "0.1", "0.3")),
        rule=spikes.SpikeRule(lookback=1),
    )
    assert values(spikes.top_anomaly(spike_days), "usage_date") == [day(3)]


def test_spike_rule_rejects_zero_lookback():
    with pytest.raises(ValueError):
        spikes.SpikeRule(lookback=0)


def test_sustained_surge_is_flagged_for_seven_days_against_clean_baseline(spark):
    lines = frame(spark, make_daily_series(*BASELINE_WEEK, *[300] * 10, account_id="a"))
    spike_days = spike_analysis.clean_baseline_spikes(lines)
    assert sorted(values(spike_days, "usage_date", "clean_avg_7d")) == [
        (day(n), 100.0) for n in range(7, 14)
    ]


def test_date_gap_ends_spike_episode(spark):
    lines = [
        make_line_item(offset, cost, account_id="a")
        for offset, cost in [(0, 1), (1, 10), (2, 100), (4, 1000)]
    ]
    episodes = spike_analysis.spike_episodes(frame(spark, lines))
    assert sorted(values(episodes, "start_date", "end_date")) == [
        (day(1), day(2)),
        (day(4), day(4)),
    ]


def test_late_lines_retract_and_introduce_spikes(spark):
    late_lines = [
        make_line_item(0, 100, ingest_ts=make_timestamp(9)),
        make_line_item(2, 900, ingest_ts=make_timestamp(9)),
    ]
    restated_df = spike_analysis.restated_anomalies(
        frame(spark, make_daily_series(100, 200) + late_lines)
    )
    assert sorted(values(restated_df, "usage_date", "ontime_cost", "verdict")) == [
        (day(1), 200, "vanished"),
        (day(2), None, "appeared"),
    ]


def test_attributed_excess_costs_sum_to_total_spike_excess(spark, odd_dir):
    lines = read_table(spark, odd_dir, "cost_lines")
    excess_by_date = dict(
        values(
            attribution.spike_attribution(lines)
            .groupBy("usage_date")
            .sum("excess_cost")
        )
    )
    spike_days = spikes.anomaly_days(lines).collect()
    assert len(spike_days) == len(excess_by_date) > 0
    for spike in spike_days:
        expected = float(spike.total_cost) - spike.trailing_avg_7d
        assert float(excess_by_date[spike.usage_date]) == pytest.approx(
            expected, abs=1e-4
        )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_drill_down_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = [
        row.asDict() for row in read_table(spark, data_dir, "cost_lines").collect()
    ]
    assert_same_rows(
        root_cause_drill(spark, data_dir).collect(),
        brute_force.drill_down_spikes(lines),
    )


def test_drill_down_accepts_slice_with_exactly_half_of_excess_and_breaks_ties_by_name(
    spark,
):
    lines = [
        make_line_item(0, 10),
        make_line_item(1, 10),
        make_line_item(1, 20, team="b", app="y"),
        make_line_item(1, 20, team="a", app="z"),
    ]
    assert sorted(values(attribution.drill_down_root_cause(frame(spark, lines)))) == [
        (day(1), 1, "app", "y", 20.0),
        (day(1), 2, "team", "b", 20.0),
    ]
