"""Tests for the corpus pipeline. The low-quality text and the benchmark item are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from costloom.llm import queries
from costloom.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.rows import values

ITEM = generate_text(100, 25)
FOOTER = generate_text(101, 300)
ONE_LINE = generate_text(102, 400, 400)
TEXTS = [
    *(generate_text(seed, 100) for seed in range(10)),
    f"{generate_text(10, 300)}\n{FOOTER}",
    f"{generate_text(11, 300)}\n{FOOTER}",
    ONE_LINE,
    replace_random_words(ONE_LINE, 1, 2),
    generate_text(0, 100),
    f"{generate_text(15, 100)} {ITEM}",
    generate_text(16, 100).replace(" ", "$$$ "),
    None,
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("pipeline"))
    pq.write_table(make_documents_table(TEXTS), table_path(input_dir, "documents"))
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), table_path(input_dir, "benchmark")
    )
    return input_dir


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents")
    removed_ids, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = set(values(docs, "doc_id")), spark.createDataFrame(
            stage(spark, docs, data_dir).toArrow()
        )
        removed_ids[name] = input_ids - set(values(docs, "doc_id"))
        assert docs.dtypes == input_dtypes
        assert all(
            len(text) == n_chars for text, n_chars in values(docs, "text", "n_chars")
        )
    assert removed_ids == {
        "quality_rules": {16, 17},
        "line_dedup": {14},
        "near_dedup": {13},
        "decontamination": {15},
    }


def test_pipeline_encodes_retained_documents(spark, data_dir):
    rows = sorted(corpus_pipeline.run(spark, data_dir).collect())
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    texts = [tokenizer.decode(row.token_ids) for row in rows]
    assert texts[:11] + texts[12:] == TEXTS[:11] + [ONE_LINE]
    assert (
        texts[11].startswith(generate_text(11, 300))
        and len(texts[11]) < len(TEXTS[11]) - len(FOOTER) / 2
    )
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, data_dir, name, stage
):
    conflicting_columns = dict.fromkeys(["kept", "key", "n_lines"], lit("mine"))
    docs = make_documents_df(spark, [TEXTS[0], *EDGE_CASE_TEXTS]).withColumns(
        conflicting_columns
    )
    result_df = stage(spark, docs.union(docs), data_dir)
    assert values(result_df, "doc_id").count(0) == 2
    assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
