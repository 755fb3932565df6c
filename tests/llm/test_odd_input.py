"""Edge cases every operator must handle: null and duplicate ids, duplicate rows, column name conflicts, empty tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from costloom.llm import bpe, quality, queries
from costloom.llm.decontamination import drop_contaminated
from costloom.llm.licenses import scan_licenses
from costloom.llm.line_dedup import line_chunks, remove_repeated_chunks
from costloom.llm.near_dedup import near_duplicates
from costloom.llm.substring_dedup import remove_duplicate_substrings
from costloom.llm.token_counts import count_tokens
from tests.llm.corpus import make_documents_df, generate_text
from tests.rows import values

# A duplicate row, a different text with the same id, that text under a new id, a null id, and an all-null row.
IDS = [1, 1, 1, 2, None, None]
TEXTS = [
    generate_text(1, 80),
    generate_text(1, 80),
    generate_text(2, 80),
    generate_text(2, 80),
    generate_text(3, 80),
    None,
]
CONFLICTING_COLUMNS = "key finding data words lines chunk node root group limits matches of value first_line".split()


@pytest.fixture
def docs(spark):
    df = make_documents_df(
        spark,
        TEXTS,
        doc_id=IDS,
        lang=["en"] * 5 + [None],
        source=[None] * 6,
        n_chars=[*range(5), None],
    )
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "with.dot"], lit("mine"))
    )


def collect_in_input_order(df, column_expr):
    """Assert that passthrough columns are unchanged and return the values of ``column_expr`` in input order."""
    rows = df.select(
        *CONFLICTING_COLUMNS, "`with.dot`", "n_chars", expr(column_expr)
    ).collect()
    assert {row[:-2] for row in rows} == {("mine",) * (len(CONFLICTING_COLUMNS) + 1)}
    return [
        row[-1]
        for row in sorted(rows, key=lambda row: (row.n_chars is None, row.n_chars))
    ]


def test_substring_dedup_treats_duplicate_rows_as_separate_documents(docs):
    assert collect_in_input_order(
        remove_duplicate_substrings(docs), "length(kept_bytes)"
    ) == [0, 0, 0, 0, len(TEXTS[4]), 0]


def test_line_dedup_treats_duplicate_rows_as_one_document(docs):
    assert collect_in_input_order(remove_repeated_chunks(docs), "text") == [
        *TEXTS[:3],
        "",
        *TEXTS[4:],
    ]


def test_near_dedup_assigns_rows_with_same_id_to_one_component(docs):
    assignments = collect_in_input_order(
        near_duplicates(docs.withColumn("kept", lit("replaced"))),
        "(component_id, kept)",
    )
    assert list(map(tuple, assignments)) == [(1, True)] * 3 + [
        (1, False),
        (None, True),
        (None, True),
    ]


def test_filters_preserve_input_columns(spark, docs):
    filtered_df = quality.filter_by_quality(docs)
    assert (filtered_df.columns, collect_in_input_order(filtered_df, "text")) == (
        docs.columns,
        TEXTS[:5],
    )
    clean_df = drop_contaminated(
        docs,
        spark.createDataFrame([(0, generate_text(2, 20))], "item_id int, text string"),
    )
    assert (clean_df.columns, collect_in_input_order(clean_df, "text")) == (
        docs.columns,
        [*TEXTS[:2], *TEXTS[4:]],
    )


def test_row_wise_operators_preserve_all_rows(docs, vocabulary):
    counts_df = count_tokens(
        scan_licenses(docs), queries.tokenizer_path(queries.BYTE_TOKENIZER)
    )
    result_df = bpe.decode(bpe.encode(counts_df, vocabulary), vocabulary)
    is_consistent = "size(token_ids) = n_tokens AND decoded = coalesce(text, '') AND size(licenses) = 0"
    assert collect_in_input_order(result_df, is_consistent) == [True] * 6


@pytest.mark.parametrize("query", queries.QUERIES)
def test_empty_table_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.toxicity_scores, queries.decontamination]
)
def test_returns_one_row_per_edge_case_document(spark, odd_corpus, query):
    ids = values(queries.read_table(spark, odd_corpus, "documents"), "doc_id")
    assert sorted(row.doc_id for row in query(spark, odd_corpus).collect()) == ids


def count_plan_nodes(df) -> Counter:
    return Counter(
        re.findall(
            r"Exchange|\w+Python|MapIn\w+",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


def test_row_wise_queries_have_no_shuffle_and_one_python_eval(spark, small_dir):
    assert count_plan_nodes(queries.token_counts(spark, small_dir)) == {
        "ArrowEvalPython": 1
    }
    assert count_plan_nodes(queries.decontamination(spark, small_dir)) == {
        "ArrowEvalPython": 1
    }
    assert count_plan_nodes(queries.bpe_round_trip(spark, small_dir)) == {
        "ArrowEvalPython": 1
    }


@pytest.mark.parametrize("step", [scan_licenses, quality.measure, line_chunks])
def test_sql_only_steps_have_no_shuffle_or_python_eval(spark, small_dir, step):
    assert not count_plan_nodes(step(queries.read_table(spark, small_dir, "documents")))
