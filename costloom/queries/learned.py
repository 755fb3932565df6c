"""Queries that train and apply machine learning models on the billing tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.models.anomaly_scores import compute_recall_by_kind, score_account_days
from costloom.models.cause_classifier import train_and_label
from costloom.models.forecast import forecast_spend
from costloom.models.peer_groups import peer_groups
from costloom.models.team_inference import infer_teams
from costloom.sources.tables import read_repartitioned_table, read_table
from costloom.sources.warehouse import Warehouse

TRAINING_CUTOFF = date(2026, 2, 1)
FIRST_FORECAST_DAY = date(2026, 2, 13)


def learned_cause_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the hand-labelled notes before ``cutoff``, and label all other notes with the saved model."""
    notes = read_repartitioned_table(spark, data_dir, "cause_notes")
    return train_and_label(notes, Warehouse.in_scratch(spark), cutoff).select(
        "note_id", "likely_cause"
    )


def spend_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual daily spend per service for the week starting on ``start_date``."""
    return forecast_spend(read_table(spark, data_dir, "cost_lines"), start_date)


def infer_missing_team(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the tagged lines before ``cutoff``, and predict the team for spend on or after that date."""
    return infer_teams(read_table(spark, data_dir, "cost_lines"), cutoff)


def account_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five peer groups by their mix of usage types."""
    return peer_groups(read_table(spark, data_dir, "cost_lines"))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account-day against the account's baseline spend, weekly seasonality and service mix."""
    return score_account_days(read_table(spark, data_dir, "cost_lines"))


def anomaly_score_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recall of the learned scores and the fixed ratio threshold on hand-labelled anomaly days."""
    scores = score_account_days(read_table(spark, data_dir, "watched_spend"))
    return compute_recall_by_kind(scores, read_table(spark, data_dir, "anomaly_marks"))
