"""Helpers for building small test corpora. All texts, including the garbled ones, are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from costloom.sources.tables import table_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two WORDS",
    "two\x0b\x0cwords ",
    "It's   they'll  I'M  x's 'd\n\n y \n",
    "Ünï çödé ΣΊΣΥΦΟΣ İstanbul e\u0301 \u0301x 中文 字 \U0001f680\U0001f680 \u0558a \u088f1",
    "a\u00a0 b\u2003 c\u3000 d\x85 e\x1c f\u2028 g\x00 h\ufeff i",
    "x <|endoftext|>  <|endoftext|>y\u00a0 <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "12345 6.5e10 #$%&*|<> ### ###",
]


def generate_text(seed: int, num_words: int, words_per_line: int = 10) -> str:
    """Generate sentences from random syllables, one sentence per line."""
    rng = Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, num_words, words_per_line)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def make_documents_table(texts: Sequence[str | None], **columns: Iterable) -> pa.Table:
    """Build a documents table. ``columns`` overrides the defaults: IDs from 0 and a single language and source."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    defaults["n_chars"] = [None if text is None else len(text) for text in texts]
    return pa.table(
        {name: list(column) for name, column in (defaults | columns).items()}, SCHEMA
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Iterable
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, **columns))


def read_column_by_id(
    data_dir: str, table_name: str = "documents", column: str = "text"
) -> dict:
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def query_documents(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the documents table in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{table_path(data_dir, 'documents')}')"
        )
        return connection.execute(sql).fetchall()
