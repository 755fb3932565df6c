"""Tests for the learned models, evaluated on held-out data. The inline notes are synthetic test data."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from costloom.models import cause_classifier
from costloom.models.anomaly_scores import score_account_days
from costloom.models.forecast import forecast_spend
from costloom.models.peer_groups import USAGE_CATEGORIES, peer_groups
from costloom.models.team_inference import FEATURES, infer_teams
from costloom.queries import learned
from costloom.schemas import CAUSE_NOTES
from costloom.sources.tables import read_table
from tests.rows import day, frame, make_line_item, make_daily_series, values


def make_note(note_id, text, cause=None, day_offset=None):
    usage_date = None if day_offset is None else day(day_offset)
    return {
        "note_id": note_id,
        "note_text": text,
        "cause": cause,
        "usage_date": usage_date,
    }


def test_classifier_meets_and_reports_held_out_accuracy(spark, medium_dir, warehouse):
    notes = read_table(spark, medium_dir, "cause_notes")
    labels = cause_classifier.train_and_label(notes, warehouse, learned.TRAINING_CUTOFF)
    is_correct = [
        row.cause == row.likely_cause
        for row in labels.collect()
        if row.cause in cause_classifier.CAUSES
    ]
    report = warehouse.table(cause_classifier.ACCURACY_TABLE).read().first()
    assert (report.held_out_notes, report.accuracy) == (
        len(is_correct),
        pytest.approx(np.mean(is_correct)),
    )
    assert report.accuracy >= 0.85


def test_classifier_ignores_case_and_labels_after_cutoff(spark, warehouse):
    training_notes = [
        make_note(1, "disks fill up", "storage_growth", 0),
        make_note(2, "wrong flag", "misconfiguration", 0),
    ]
    inference_notes = [
        make_note(3, "DISKS", "misconfiguration", 9),
        make_note(4, "disks", "typo", 0),
        make_note(5, "Flag"),
        make_note(6, None),
    ]
    notes = frame(spark, training_notes + inference_notes, CAUSE_NOTES)
    labels = dict(
        values(
            cause_classifier.train_and_label(notes, warehouse, day(5)),
            "note_id",
            "likely_cause",
        )
    )
    assert labels.pop(6) in cause_classifier.CAUSES
    assert labels == {3: "storage_growth", 4: "storage_growth", 5: "misconfiguration"}


def test_classifier_trains_on_single_note_with_null_text(spark):
    model = cause_classifier.train(
        frame(spark, [make_note(1, None, "storage_growth")], CAUSE_NOTES)
    )
    predictions = cause_classifier.predict_causes(
        frame(spark, [make_note(2, "anything")], CAUSE_NOTES), model
    )
    assert values(predictions, "likely_cause") == ["storage_growth"]


def test_classifier_predicts_unknown_without_training_notes(spark, odd_dir):
    labels = values(learned.learned_cause_classifier(spark, odd_dir), "likely_cause")
    assert labels == ["unknown"] * read_table(spark, odd_dir, "cause_notes").count()


def test_forecast_outperforms_previous_week_mean(spark, medium_dir):
    first_day = learned.FIRST_FORECAST_DAY
    in_previous_week = col("usage_date").between(
        first_day - timedelta(7), first_day - timedelta(1)
    )
    lines = read_table(spark, medium_dir, "cost_lines")
    spend_by_service = dict(
        values(lines.filter(in_previous_week).groupBy("service").sum("cost_usd"))
    )
    rows = learned.spend_forecast(spark, medium_dir).collect()
    forecast_error = sum(
        abs(row.forecast_cost - float(row.actual_cost)) for row in rows
    )
    naive_error = sum(
        abs(float(spend_by_service.get(row.service) or 0) / 7 - float(row.actual_cost))
        for row in rows
    )
    assert forecast_error <= 0.6 * naive_error


def test_forecast_learns_weekly_seasonality_and_ignores_spikes_and_future_data(spark):
    weekly_pattern = [100, 100, 50, 50, 100, 100, 100]
    history = make_daily_series(*weekly_pattern * 8, service="s3") + [
        make_line_item(54, 5000, service="s3"),
        make_line_item(-300, None, service="idle"),
    ]
    future_lines = [
        make_line_item(56, 7, service="s3"),
        make_line_item(57, 1, service="new"),
    ]
    rows = (
        forecast_spend(frame(spark, history + future_lines), day(56))
        .orderBy("service", "usage_date")
        .collect()
    )
    assert [row.service for row in rows] == ["idle"] * 7 + ["s3"] * 7
    assert [row.forecast_cost for row in rows] == pytest.approx(
        [0] * 7 + weekly_pattern
    )
    assert [row.actual_cost for row in rows] == [0] * 7 + [7] + [0] * 6


def test_forecast_matches_new_service_level_and_learns_seasonality_from_older_weeks(
    spark,
):
    new_service_lines = [
        make_line_item(offset, 1050, service="new") for offset in range(130, 140)
    ]
    assert values(
        forecast_spend(frame(spark, new_service_lines), day(140)), "forecast_cost"
    ) == pytest.approx([1050] * 7)

    seasonal_history = make_daily_series(
        *[100, 100, 50, 50, 100, 100, 100] * 12, *[100] * 56, service="s3"
    )
    forecast = forecast_spend(frame(spark, seasonal_history), day(140)).orderBy(
        "usage_date"
    )
    assert values(forecast, "forecast_cost") == pytest.approx(
        [100, 100, 50, 50, 100, 100, 100]
    )


def test_team_inference_is_accurate_on_held_out_lines(spark, medium_dir):
    predictions = {
        row[:5]: row for row in learned.infer_missing_team(spark, medium_dir).collect()
    }
    held_out_df = read_table(spark, medium_dir, "cost_lines").filter(
        col("usage_date") >= learned.TRAINING_CUTOFF
    )
    lines = values(held_out_df, *FEATURES, "team")
    assert sum(row.line_count for row in predictions.values()) == len(lines)
    assert sum(row.untagged_lines for row in predictions.values()) == sum(
        row[5] is None for row in lines
    )
    assert (
        np.mean(
            [
                predictions[row[:5]].predicted_team == row[5]
                for row in lines
                if row[5] is not None
            ]
        )
        >= 0.9
    )


def test_team_inference_prefers_recent_lines_and_more_specific_rules(spark):
    training_lines = [make_line_item(0, 1, account_id="a", app="x", team="old")] * 3 + [
        make_line_item(59, 1, account_id="a", app="x", team="new")
    ]
    training_lines += [make_line_item(59, 1, account_id="b", app="y", team="big")] * 5
    held_out_lines = [
        make_line_item(60, 1, account_id=account, app=app, team="leak")
        for account, app in ["ay", "cx", "dz"]
    ]
    predictions = infer_teams(frame(spark, training_lines + held_out_lines), day(60))
    assert dict(values(predictions, "account_id", "predicted_team")) == {
        "a": "new",
        "c": "new",
        "d": "big",
    }
    assert (
        values(infer_teams(frame(spark, held_out_lines), day(60)), "predicted_team")
        == [None] * 3
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_peer_groups_are_compact_deterministic_and_report_centroid_distance(
    spark, request, tables
):
    lines = read_table(spark, request.getfixturevalue(tables), "cost_lines")
    costs = defaultdict(lambda: np.zeros(len(USAGE_CATEGORIES)))
    for account, usage_type, cost in values(
        lines, "account_id", "usage_type", "cost_usd"
    ):
        if account is not None and cost is not None and cost > 0:
            costs[account][
                (
                    USAGE_CATEGORIES.index(usage_type)
                    if usage_type in USAGE_CATEGORIES
                    else -1
                )
            ] += float(cost)
    rows = peer_groups(lines).collect()
    assert sorted(row.account_id for row in rows) == sorted(costs)

    profiles = np.array([costs[row.account_id] / float(row.total_cost) for row in rows])
    clusters = np.array([row.cluster_no for row in rows])
    distances = [
        np.linalg.norm(profile - profiles[clusters == cluster_no].mean(axis=0))
        for profile, cluster_no in zip(profiles, clusters)
    ]
    assert set(clusters) <= set(range(5))
    assert [row.centre_distance for row in rows] == pytest.approx(distances, abs=1e-9)
    assert (
        np.square(distances).sum()
        <= 0.3 * np.square(profiles - profiles.mean(axis=0)).sum()
    )
    repartitioned_clusters = values(
        peer_groups(lines.repartition(5)), "account_id", "cluster_no"
    )
    assert dict(repartitioned_clusters) == {
        row.account_id: row.cluster_no for row in rows
    }


def test_accounts_with_identical_profiles_form_one_cluster(spark):
    lines = frame(
        spark,
        [make_line_item(0, cost, account_id=f"acct-{cost}") for cost in (1, 2, 3)],
    )
    assert values(peer_groups(lines), "cluster_no", "centre_distance") == [(0, 0.0)] * 3


def test_anomaly_scores_flag_days_missed_by_fixed_ratio(spark):
    rng, lines = Random(5), []
    busy_weekend_day = 30
    increase_day = 40
    service_shift_day = 50
    drop_day = 60
    for offset in range(70):
        cost = rng.uniform(97, 103) * (
            0.5 if day(offset).weekday() >= 5 and offset != busy_weekend_day else 1
        )
        cost *= {increase_day: 1.35, drop_day: 0.4}.get(offset, 1)
        lines.append(
            make_line_item(
                offset,
                round(cost, 2),
                account_id="steady",
                service="gpu" if offset == service_shift_day else "s3",
            )
        )
        lines.append(
            make_line_item(
                offset,
                300 if day(offset).weekday() == 0 else 100,
                account_id="weekly",
                service="s3",
            )
        )
    scores = score_account_days(frame(spark, lines))
    flagged = values(scores.filter("is_anomaly"), "account_id", "usage_date")
    assert sorted(flagged) == [
        ("steady", day(offset))
        for offset in (busy_weekend_day, increase_day, service_shift_day, drop_day)
    ]
    assert set(values(scores.filter("is_ratio_spike"), "account_id")) == {"weekly"}


def test_accounts_with_sparse_or_short_history_are_scored(spark):
    lines = [
        make_line_item(offset, 100_000 if offset == 60 else 10, account_id="sparse")
        for offset in range(0, 61, 5)
    ]
    lines += [
        make_line_item(0, 10, account_id="young"),
        make_line_item(1, 11, account_id="young"),
        make_line_item(90, 5000, account_id="young"),
    ]
    flagged = score_account_days(frame(spark, lines)).filter("is_anomaly")
    assert sorted(values(flagged, "account_id", "usage_date")) == [
        ("sparse", day(60)),
        ("young", day(90)),
    ]


def test_anomaly_scores_have_higher_recall_and_fewer_false_positives_than_fixed_ratio(
    spark, medium_dir
):
    rates_by_kind = {
        row.kind: row
        for row in learned.anomaly_score_recall(spark, medium_dir).collect()
    }
    assert rates_by_kind["unmarked"].model_share < rates_by_kind["unmarked"].ratio_share
    assert all(
        rates_by_kind[kind].model_share > rates_by_kind[kind].ratio_share
        for kind in ("level", "weekday", "service_mix")
    )


def test_every_account_day_gets_a_finite_score(spark, odd_dir):
    account_days = (
        read_table(spark, odd_dir, "cost_lines")
        .select("account_id", "usage_date")
        .dropna()
        .distinct()
    )
    scores = values(
        learned.learned_anomaly_scores(spark, odd_dir),
        "account_id",
        "usage_date",
        "anomaly_score",
    )
    assert sorted(score[:2] for score in scores) == sorted(values(account_days))
    assert all(math.isfinite(score[2]) for score in scores)


@pytest.mark.parametrize(
    "query",
    [
        learned.spend_forecast,
        learned.infer_missing_team,
        learned.account_spend_clusters,
        learned.learned_anomaly_scores,
        learned.anomaly_score_recall,
    ],
)
def test_models_accept_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
