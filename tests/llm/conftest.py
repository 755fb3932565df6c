import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costloom.llm import bpe, queries
from costloom.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    replace_random_words,
    generate_text,
)


def _write_corpus(folder, texts, labels, items) -> str:
    tables = {
        "documents": make_documents_table(texts),
        "labels": pa.table(
            {
                "doc_id": pa.array(range(len(labels)), pa.int64()),
                "toxic": pa.array(labels, pa.int64()),
            }
        ),
        "benchmark": pa.table(
            {
                "item_id": pa.array(range(len(items)), pa.int64()),
                "text": pa.array(items, pa.utf8()),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    repetitive_texts = [
        "a b c " * 40,
        "same line\n" * 30 + generate_text(3, 90),
        "x y z x y z x",
        "w w w w",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 200),
        generate_text(1, 200).upper(),
        replace_random_words(generate_text(1, 200), 2, 2),
        *repetitive_texts,
    ]
    return _write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        texts,
        [1, 0, None, 0, 1],
        [None, "", generate_text(1, 20)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [], [])


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary(queries.tokenizer_path(queries.BYTE_TOKENIZER))
