"""Queries that explain cost spikes: evidence, contributors, summaries and likely causes."""

from pyspark.sql import DataFrame, SparkSession

from costloom.models.language_model import LanguageModel
from costloom.operators import attribution, evidence
from costloom.operators.causes import classify_by_keywords
from costloom.plans import explain
from costloom.queries.anomalies import top_anomaly
from costloom.sources.scratch import materialize
from costloom.sources.tables import read_repartitioned_table, read_table
from costloom.sources.warehouse import Warehouse


def line_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line item on the top anomaly day as one line of evidence text."""
    return evidence.line_evidence(
        read_table(spark, data_dir, "cost_lines"), top_anomaly(spark, data_dir)
    )


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 (service, team, env, app) groups by cost on the top anomaly day."""
    return evidence.top_contributors(
        read_table(spark, data_dir, "cost_lines"), top_anomaly(spark, data_dir)
    )


def summarize_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deterministic summary of all evidence lines for the top anomaly day."""
    return explain.summarize_anomaly(
        read_table(spark, data_dir, "cost_lines"), top_anomaly(spark, data_dir)
    )


def classify_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the top anomaly day's 25 largest contributors and identify the dominant cause by cost."""
    return explain.classify_anomaly(
        materialize(top_contributors(spark, data_dir), "contributors")
    )


def explain_top_anomaly(
    spark: SparkSession,
    data_dir: str,
    summarizer: explain.Summarizer | None = None,
    classifier: explain.Classifier | None = None,
) -> DataFrame:
    """Return one row with the top anomaly's magnitude, evidence, summary and likely cause."""
    lines = read_table(spark, data_dir, "cost_lines")
    explanation = explain.explain_top_anomaly(
        lines, Warehouse.in_scratch(spark), summarizer, classifier
    )
    return explanation.drop("contributor_summary")


def model_anomaly_summary(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Return the top anomaly day with a language model summary of all its evidence lines, with no row limit.

    Without a model, the summary reports their exact cost, in total and per service.
    """
    summarizer = model.summarize if model else evidence.spend_summary
    anomaly = materialize(top_anomaly(spark, data_dir), "worst-day")
    summary = explain.summarize_anomaly(
        read_table(spark, data_dir, "cost_lines"), anomaly, summarizer
    )
    return anomaly.select(
        "usage_date",
        "total_cost",
        "spike_ratio",
        summary.scalar().alias("anomaly_day_summary"),
    )


def model_cause_label(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Use a language model to summarize the top anomaly day's largest contributors and classify that summary.

    Without a model, the summary reports their exact cost per service and the label is the dominant cause by cost.
    """
    callbacks = (
        (model.summarize, model.classify) if model else (evidence.spend_summary, None)
    )
    anomaly = materialize(top_anomaly(spark, data_dir), "worst-day")
    contributors = evidence.top_contributors(
        read_table(spark, data_dir, "cost_lines"), anomaly
    )
    classified = explain.classify_anomaly(
        materialize(contributors, "contributors"), *callbacks
    )
    return anomaly.select(
        "usage_date",
        *(classified.select(name).scalar().alias(name) for name in classified.columns)
    )


def summarize_team_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short, deterministic summary of the evidence lines per team and day."""
    lines = evidence.with_evidence(read_table(spark, data_dir, "cost_lines"))
    return evidence.digest(lines, ["usage_date", "team"]).withColumnRenamed(
        "summary", "digest"
    )


def classify_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each note with a likely cause by keyword matching, without a model."""
    labelled = classify_by_keywords(
        read_repartitioned_table(spark, data_dir, "cause_notes"), "note_text"
    )
    return labelled.select("note_id", "keyword_hits", "likely_cause")


def explain_account_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account's spike days with a likely cause based on the highest-cost usage type."""
    return attribution.explain_account_spikes(read_table(spark, data_dir, "cost_lines"))


def spike_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of each service and usage type with its share of the baseline on each spike day."""
    return attribution.spike_attribution(read_table(spark, data_dir, "cost_lines"))


def root_cause_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spike day's drill-down path to a narrow slice that still explains half of the excess cost."""
    return attribution.drill_down_root_cause(read_table(spark, data_dir, "cost_lines"))
