"""Tests for integrating a caller-supplied language model. The models and their responses are test stubs."""

import re

import pytest
from pyspark.sql.functions import col, concat, lit

from costloom.models import prompts
from costloom.models.language_model import LanguageModel
from costloom.operators.causes import classify_by_keywords
from costloom.operators.evidence import top_contributors
from costloom.plans import explain
from costloom.queries import explanations
from tests.rows import day, frame, make_line_item, make_daily_series, values

PROMPT_CHARS = 1600


def make_evidence_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "number int, evidence string")


def test_pack_texts_preserves_content_and_respects_size_limit():
    lines = ["a" * length for length in (1, 9, 10, 11, 35, 4, 5)]
    blocks = list(prompts.pack_texts(lines, 10))
    assert max(map(len, blocks)) == 10
    assert "".join(blocks).replace("\n", "") == "".join(lines)


def test_summarize_sends_each_line_once_and_respects_prompt_limit(spark):
    def sum_prompt_values(prompt):
        if len(prompt) > PROMPT_CHARS:
            raise ValueError("prompt too long")
        return f"sum={sum(map(int, re.findall('sum=([0-9]+)', prompt)))} " + "." * 200

    evidence_df = spark.range(20_000).select(
        concat(lit("sum="), col("id").cast("string")).alias("evidence")
    )
    (summary,) = values(
        LanguageModel(sum_prompt_values, PROMPT_CHARS).summarize(evidence_df)
    )
    assert summary.startswith(f"sum={sum(range(20_000))} ")


def test_summarize_handles_single_line_and_returns_null_without_evidence(spark):
    model = LanguageModel(lambda prompt: "A summary.")
    assert values(model.summarize(make_evidence_df(spark, "line", None))) == [
        "A summary."
    ]
    assert values(model.summarize(make_evidence_df(spark, None))) == [None]


def test_summarize_block_raises_if_model_does_not_shorten_input():
    with pytest.raises(ValueError, match="characters"):
        prompts.summarize_block(
            lambda prompt: prompt, prompts.SUMMARIZE_INSTRUCTION, 100, "text"
        )


def test_classify_restricts_responses_to_allowed_labels(spark):
    echo_model = LanguageModel(
        lambda prompt: prompt.partition("\n\n")[2][-30:], PROMPT_CHARS
    )
    evidence_df = make_evidence_df(
        spark,
        "It is Storage_Growth.",
        "sunspots",
        None,
        "filler " * 990 + "misconfiguration",
    )
    labels = values(
        echo_model.classify(evidence_df, "evidence").orderBy("number"), "likely_cause"
    )
    assert labels == ["storage_growth", "unknown", None, "misconfiguration"]


def test_keyword_classifier_accepts_custom_keywords(spark):
    labelled_df = classify_by_keywords(
        make_evidence_df(spark, "NAT nat, c++", "natural"),
        "evidence",
        {"x": ["c++"], "y": ["Nat"]},
    )
    assert values(labelled_df, "keyword_hits", "likely_cause") == [
        (2, "y"),
        (0, "unknown"),
    ]


def test_explanation_uses_custom_summarizer_and_classifier(spark, warehouse):
    dimension_cols = (
        "account_id",
        "cloud_vendor",
        "service",
        "region",
        "usage_type",
        "team",
        "env",
        "app",
    )
    line_items_df = frame(
        spark, make_daily_series(1, 2, 9, **dict.fromkeys(dimension_cols, "x"))
    )
    model = LanguageModel(lambda prompt: "A misconfiguration.")
    result_df = explain.explain_top_anomaly(
        line_items_df, warehouse, model.summarize, model.classify
    )
    assert values(result_df, "anomaly_day_summary", "likely_cause") == [
        ("A misconfiguration.", "misconfiguration")
    ]
    assert warehouse.table(explain.ANOMALY_DAYS).read().count() == 2
    assert values(warehouse.table(explain.TOP_ANOMALY).read(), "total_cost") == [9]


@pytest.mark.parametrize(
    "costs, cause",
    [
        ({"cloudwatch": [10_000], "ec2": [1, 1]}, "logging_or_observability_spike"),
        ({"ec2": [10] * 5, "S3": [3] * 20}, "storage_growth"),
        ({"quantum": [10_000], "ec2": [1]}, "unknown"),
        ({"s3": [-5]}, "unknown"),
    ],
)
def test_cause_is_weighted_by_cost_of_all_contributors_including_untagged(
    spark, costs, cause
):
    rows = [
        make_line_item(0, cost, service=service, app=str(i))
        for service, service_costs in costs.items()
        for i, cost in enumerate(service_costs)
    ]
    contributors_df = top_contributors(
        frame(spark, rows), spark.range(1).select(lit(day(0)).alias("usage_date"))
    )
    summary, label = explain.classify_anomaly(contributors_df).first()
    assert (summary.count("team=(none)"), label) == (len(rows), cause)


def test_label_falls_back_to_highest_cost_service_without_model(spark, medium_dir):
    (row,) = explanations.model_cause_label(spark, medium_dir).collect()
    assert re.match("25 lines cost .* first: cloudwatch", row.contributor_summary)
    assert row.likely_cause == "logging_or_observability_spike"


def test_model_is_not_called_without_spike(spark, empty_dir):
    failing_model = LanguageModel(lambda prompt: 1 / 0)
    assert (
        explanations.model_anomaly_summary(spark, empty_dir, failing_model).collect()
        == []
    )
    assert (
        explanations.model_cause_label(spark, empty_dir, failing_model).collect() == []
    )
