"""Tests for the toxicity model, evaluated by held-out accuracy. The insults are made-up words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from costloom.llm import queries, toxicity
from costloom.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    document_frequencies,
    extract_features,
)
from costloom.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    generate_text,
)
from tests.rows import values

INSULTS = ["zorch", "wux", "quagh"]


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return sorted(queries.toxicity_scores(spark, medium_dir).collect())


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["zorch", "wux "]), np.array([0.9, 0.25]))
    texts = pa.array(["You big Z0RCHES!! wux", "wuxes", "you", "zorch", None])
    insult, longer_word, _, next_text, null_text = (
        dict(zip(FEATURES, row)) for row in extract_features(texts, lexicon)
    )
    assert insult == pytest.approx(
        {
            "strongest_term": 0.9,
            "strong_terms": 1,
            "strong_density": 1 / 4,
            "weak_density": 1 / 4,
            "weighted_density": (0.81 + 0.0625) / 4,
            "second_person_rate": 1 / 4,
            "second_person_proximity": 0.9 / 3,
            "capitals_rate": 7 / 18,
            "punctuation_rate": 2 / 18,
            "exclamation_rate": 2 / 4,
            "obfuscation_rate": 1 / 4,
            "log_words": np.log(5),
        }
    )
    assert longer_word["strongest_term"] == next_text["second_person_proximity"] == 0
    assert not any(null_text.values())


def test_document_frequencies_count_each_term_once_per_document():
    batches = document_frequencies(
        pa.array(["Wuxes wuxed wuxes", "wuxes"]), np.array([0, 1]), 2
    )
    counts = {
        term: list(row)
        for terms, rows in batches
        for term, row in zip(terms.to_pylist(), rows)
    }
    assert counts == {
        "wuxes ": [1, 1],
        "wuxed ": [1, 0],
        "wuxe": [1, 1],
        "wuxes": [1, 1],
        "wuxed": [1, 0],
    }


def test_held_out_toxic_documents_score_higher_than_clean_ones(scores, medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "toxic")
    clean_scores, toxic_scores = (
        [
            row.score
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert (
        np.mean(
            [
                (toxic > clean) + (toxic == clean) / 2
                for toxic in toxic_scores
                for clean in clean_scores
            ]
        )
        >= 0.8
    )
    assert np.mean(np.array(clean_scores) >= 0.5) <= 0.03
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, scores, medium_dir, tmp_path
):
    is_held_out = col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    tables = {
        "labels": queries.read_table(spark, medium_dir, "labels").withColumn(
            "toxic", flipped_label
        ),
        "documents": queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .repartition(3),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(tmp_path), name))
    rerun_scores = sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_scores] == pytest.approx(
        [row.score for row in scores]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 30 + n)} {INSULTS[n % 3] if n % 4 == 0 else ''}"
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows, (None, 1)], "doc_id long, toxic int"
    )
    return toxicity.train(
        make_documents_df(spark, texts), labels_df, max_examples=300, n_trees=5
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded_model = toxicity.ToxicityModel.load(spark, str(tmp_path))
    docs = make_documents_df(
        spark, [f"{generate_text(999, 90)} zorch", generate_text(999, 90), None]
    )
    before, after = (
        dict(values(m.score(docs), "doc_id", "score")) for m in (model, loaded_model)
    )
    assert after == before and after[0] > after[1]


def test_detects_learned_insults_when_obfuscated_or_at_end_of_long_text(spark, model):
    toxic_texts = [
        f"{generate_text(999, 90)} {word}"
        for word in ("Z0RCH!!", "q.u.a.g.h", "zorches")
    ] + [f"{generate_text(9, 50_000)} wux"]
    docs = make_documents_df(
        spark, [*toxic_texts, generate_text(999, 90), *EDGE_CASE_TEXTS]
    )
    conflicting_columns = dict.fromkeys(
        ["features", "prediction", "probability", "tree_score", "score", "label"],
        lit("mine"),
    )
    scored_df = model.score(docs.withColumns(conflicting_columns)).orderBy("doc_id")
    assert scored_df.columns == [*docs.columns, *conflicting_columns]
    assert [score >= 0.5 for score in values(scored_df, "score")] == [True] * 4 + [
        False
    ] * (1 + len(EDGE_CASE_TEXTS))
    assert set(values(scored_df, "features", "prediction")) == {("mine", "mine")}


def test_scores_default_to_one_half_without_training_examples(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = toxicity.train(
        docs, spark.createDataFrame([(0, None)], "doc_id long, toxic int"), n_trees=2
    )
    assert values(model.score(docs), "score") == pytest.approx(
        [0.5] * len(EDGE_CASE_TEXTS)
    )
