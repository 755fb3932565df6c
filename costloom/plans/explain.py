"""Explain the top anomaly: collect and summarize its evidence, then classify its likely cause."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from costloom.operators import evidence
from costloom.operators.causes import UNKNOWN, costliest_cause
from costloom.operators.spikes import DEFAULT_RULE, SpikeRule, anomaly_days, top_anomaly
from costloom.schemas import REPORTED_COST
from costloom.sources.warehouse import Warehouse

# Takes a DataFrame with `evidence`, `service` and `cost_usd` columns and returns a single row with a `summary`.
# If the result also includes an `evidence_lines` count, a second scan of the day's data is avoided.
Summarizer = Callable[[DataFrame], DataFrame]
# Takes a DataFrame and the name of its text column, and adds a `likely_cause` column.
Classifier = Callable[[DataFrame, str], DataFrame]

ANOMALY_DAYS = "insights/anomaly_days"
TOP_ANOMALY = "insights/top_anomaly"
CONTRIBUTORS = "insights/top_contributors"
EXPLANATION = "insights/explanation"


def summarize_anomaly(
    lines: DataFrame, anomaly_df: DataFrame, summarizer: Summarizer = evidence.digest
) -> DataFrame:
    """Summarize all of the day's evidence lines in one row. ``anomaly_day_summary`` is null if there are none."""
    return summarizer(_build_day_evidence(lines, anomaly_df)).select(
        col("summary").alias("anomaly_day_summary")
    )


def classify_anomaly(
    contributors_df: DataFrame,
    summarizer: Summarizer | None = None,
    classifier: Classifier | None = None,
    fields: Sequence[str] = evidence.CONTRIBUTOR_FIELDS,
) -> DataFrame:
    """Return one row with ``contributor_summary`` and ``likely_cause`` for all contributors, including untagged ones.

    If provided, ``classifier`` labels the summary. Otherwise, the contributors' causes are weighted by cost.
    """
    summary_df = (summarizer or evidence.quote_all)(
        evidence.contributor_evidence(contributors_df, fields)
    )
    summary_df = summary_df.select(col("summary").alias("contributor_summary"))
    if classifier is None:
        return summary_df.withColumn(
            "likely_cause", costliest_cause(contributors_df).scalar()
        )
    return classifier(summary_df, "contributor_summary").select(
        "contributor_summary", "likely_cause"
    )


def explain_top_anomaly(
    lines: DataFrame,
    warehouse: Warehouse,
    summarizer: Summarizer | None = None,
    classifier: Classifier | None = None,
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Publish all anomaly days, the top anomaly, its contributors and its explanation, and return the explanation.

    The defaults do not require a model. To use a language model, pass the methods of a ``LanguageModel``.
    """
    anomalies_df = warehouse.publish(ANOMALY_DAYS, anomaly_days(lines, rule=rule))
    top_anomaly_df = warehouse.publish(TOP_ANOMALY, top_anomaly(anomalies_df))
    contributors_df = warehouse.publish(
        CONTRIBUTORS, evidence.top_contributors(lines, top_anomaly_df)
    )
    classification = (
        classify_anomaly(contributors_df, summarizer, classifier)
        .select(struct("*"))
        .scalar()
    )
    summary_df = _summarize_with_count(
        _build_day_evidence(lines, top_anomaly_df), summarizer or evidence.spend_summary
    )
    explanation_df = top_anomaly_df.withColumns(
        {"verdict": classification, "day": summary_df.select(struct("*")).scalar()}
    ).select(
        "usage_date",
        "total_cost",
        "spike_ratio",
        "day.evidence_lines",
        contributors_df.agg(F.sum("cost_usd").cast(REPORTED_COST))
        .scalar()
        .alias("contributor_cost"),
        col("day.summary").alias("anomaly_day_summary"),
        coalesce("verdict.likely_cause", lit(UNKNOWN)).alias("likely_cause"),
        "verdict.contributor_summary",
    )
    return warehouse.publish(EXPLANATION, explanation_df)


def _summarize_with_count(evidence_df: DataFrame, summarizer: Summarizer) -> DataFrame:
    summary_df = summarizer(evidence_df)
    if "evidence_lines" in summary_df.columns:
        return summary_df
    count_df = evidence_df.agg(count("evidence").alias("evidence_lines"))
    return count_df.withColumn("summary", summary_df.select("summary").scalar())


def _build_day_evidence(lines: DataFrame, anomaly_df: DataFrame) -> DataFrame:
    return evidence.with_evidence(
        evidence.filter_lines_by_day(lines, anomaly_df), evidence.LINE_FIELDS
    )
