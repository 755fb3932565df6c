import numpy as np
import pytest

from costloom.llm import quality, quantile_sketch, queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    read_column_by_id,
    make_documents_df,
    generate_text,
    query_documents,
)
from tests.rows import values


@pytest.mark.parametrize("corpus", ["small_dir", "odd_corpus"])
def test_quality_metrics_match_reference_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    rows = queries.quality_rules(spark, data_dir).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        query_documents(queries_sql.QUALITY_MEASURES, data_dir),
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_quality_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d a b c\n \n \n#\U0001f680\n#\U0001f680",
        "w w w w",
        generate_text(1, 100_000) + " x y z" * 2,
    ]
    short, repetitive, long = values(
        quality.measure(make_documents_df(spark, texts)).drop(
            "key", "doc_id", "lang", "source"
        )
    )
    assert short[:6] == (9, 11, 2, 1, 6, 3)
    assert repetitive[4] == 4
    assert long[0] == 100_006 and long[4] >= 6


def test_rejects_low_quality_and_keeps_clean_documents(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "quality")
    rows = [
        row
        for row in queries.quality_rules(spark, medium_dir).collect()
        if row.doc_id in labels
    ]
    assert not any(row.kept for row in rows if labels[row.doc_id] == 0)
    assert (
        np.mean(
            [
                row.kept
                for row in rows
                if labels[row.doc_id] == 1 and not row.base_failed
            ]
        )
        >= 0.99
    )


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 80).replace(" ", "# ")

    groups = [("en", "web")] * 90 + [("en", "code")] * 10 + [(None, "code")] * 10
    texts = [generate_text(seed, 80) for seed in range(90)] + [
        generate_symbol_heavy_text(seed) for seed in range(20)
    ]
    expected_kept = {("en", "web"): False, ("en", "code"): True}
    expected_kept |= {("en", None): False, (None, "new"): True, ("xx", "code"): False}
    lang, source = zip(*groups, *expected_kept)
    docs = make_documents_df(
        spark,
        texts + [generate_symbol_heavy_text(0)] * len(expected_kept),
        lang=lang,
        source=source,
    )
    rows = quality.assess_quality(docs, min_group_size=10).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * len(texts) + list(
        expected_kept.values()
    )
    assert rows[-1].failed_signals == ["symbols"]


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    samples = np.random.default_rng(1).lognormal(0, 3, 3000)
    df = spark.createDataFrame(
        [(i % 7, float(x)) for i, x in enumerate(samples)], "part int, value double"
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["part"], "value"), []
    )
    assert sorted(values(merged_df)) == sorted(
        values(quantile_sketch.build_sketch(df, [], "value"))
    )
    weight, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], {"low": 0.25, "high": 0.99}
    ).first()
    exact = np.quantile(samples, [0.25, 0.99], method="inverted_cdf")
    assert (weight, estimates) == (
        3000,
        pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR),
    )
