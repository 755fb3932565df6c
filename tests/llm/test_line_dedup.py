from itertools import pairwise
from unittest import mock

import pytest
import xxhash
from pyspark.sql.functions import lit

from costloom.llm import line_dedup, queries
from tests.llm.corpus import read_column_by_id, make_documents_df, generate_text
from tests.rows import values

SPARK_HASH_SEED = 42
WHITESPACE_CHARS = " \t\r\v\f"


def split_into_chunks(lines):
    hashes = [xxhash.xxh64_intdigest(line.encode(), SPARK_HASH_SEED) for line in lines]
    unsigned_hashes = [
        curr ^ (prev << 21 | prev >> 43) % 2**64
        for curr, prev in zip(hashes, [0, *hashes])
    ]
    rolling_hashes = [value - 2**64 * (value >> 63) for value in unsigned_hashes]
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling_hashes[i - 1] > rolling_hashes[i] <= rolling_hashes[i + 1]
    ]
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def brute_force_line_dedup(texts):
    seen_chunks, first_end_by_pair = set(), {}
    for doc_index, text in enumerate(texts):
        lines, removed_indices, offset = (text or "").split("\n"), set(), 0
        for chunk in split_into_chunks(lines):
            if (
                chunk in seen_chunks
                and sum(bool(line.strip(WHITESPACE_CHARS)) for line in chunk) > 1
            ):
                removed_indices.update(range(offset, offset + len(chunk)))
            seen_chunks.add(chunk)
            offset += len(chunk)
        for first, last in pairwise(
            offset for offset, line in enumerate(lines) if line.strip(WHITESPACE_CHARS)
        ):
            if first_end_by_pair.setdefault(
                tuple(lines[first : last + 1]), (doc_index, last)
            ) < (doc_index, first):
                removed_indices.update(range(first, last + 1))
        yield text and "\n".join(
            line for offset, line in enumerate(lines) if offset not in removed_indices
        )


def run_line_dedup(spark, texts):
    return values(
        line_dedup.remove_repeated_chunks(make_documents_df(spark, texts)).orderBy(
            "doc_id"
        ),
        "text",
    )


@pytest.mark.parametrize("corpus", ["medium_dir", "odd_corpus"])
def test_query_matches_brute_force(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    texts = list(read_column_by_id(data_dir).values())
    rows = sorted(queries.line_dedup(spark, data_dir).collect())
    assert [row.text for row in rows] == list(brute_force_line_dedup(texts)) != texts
    for row in rows:
        assert row.n_removed_lines >= 2 * row.n_removed_chunks
        assert (
            not row.text
            or row.text.count("\n") + 1 == row.n_lines - row.n_removed_lines
        )


def test_removes_shifted_duplicate_passages_and_keeps_single_lines(spark):
    passage = generate_text(1, 400)
    shifted_texts = [
        f"{generate_text(seed, 10 * seed)}\n{passage}\n{generate_text(100 + seed, 30)}"
        for seed in range(2, 8)
    ]
    original, duplicate, *shifted_results, line, duplicate_line = run_line_dedup(
        spark, [passage, passage, *shifted_texts, "a line\n\n", "a line\n\n"]
    )
    assert (original, duplicate, line, duplicate_line) == (
        passage,
        "",
        "a line\n\n",
        "a line\n\n",
    )
    for seed, text in enumerate(shifted_results, 2):
        assert text.startswith(generate_text(seed, 10 * seed)) and text.endswith(
            generate_text(100 + seed, 30)
        )
        assert not set(text.split("\n")) & set(passage.split("\n"))


@pytest.mark.parametrize("gap", ["\n", "\n \n"])
def test_removes_short_duplicate_passages_surrounded_by_unique_text(spark, gap):
    texts, expected = [], []
    for seed, num_lines in enumerate([2, 3, 4, 5, 6] * 10):
        passage = generate_text(seed, 10 * num_lines).replace("\n", gap)
        a, b, c, d = (
            generate_text(1000 * i + seed, 10 + 10 * ((seed + i) % 4))
            for i in range(1, 5)
        )
        texts += [f"{a}\n{passage}\n{b}", f"{c}\n{passage}\n{d}"]
        expected += [(texts[-2], 0, 0), (f"{c}\n{d}", passage.count("\n") + 1, 1)]
    result_df = line_dedup.remove_repeated_chunks(
        make_documents_df(spark, texts)
    ).orderBy("doc_id")
    assert values(result_df, "text", "n_removed_lines", "n_removed_chunks") == expected


def test_overlapping_line_pairs_are_not_duplicates(spark):
    assert run_line_dedup(spark, ["a\na\na", "b\nb\nb\nb\nb", "c\na\na\nd"]) == [
        "a\na\na",
        "b\nb",
        "c\nd",
    ]


def test_keeps_distinct_line_pairs_on_fingerprint_collision(spark):
    def make_colliding_pairs(docs_df, original_fn=line_dedup.line_pairs):
        return original_fn(docs_df).withColumn("fingerprint", lit(0))

    with mock.patch.object(line_dedup, "line_pairs", make_colliding_pairs):
        assert run_line_dedup(spark, ["a\nb\nc", "a\nB\nc", "d\na\nb"]) == [
            "a\nb\nc",
            "a\nB\nc",
            "d",
        ]


def test_keeps_distinct_chunks_on_fingerprint_collision(spark):
    def make_colliding_chunks(
        docs_df, window_lines, original_fn=line_dedup.line_chunks
    ):
        return original_fn(docs_df, window_lines).withColumn("fingerprint", lit(0))

    with mock.patch.object(line_dedup, "line_chunks", make_colliding_chunks):
        assert run_line_dedup(spark, ["a\nb", "a\nB", "a\nb"]) == ["a\nb", "a\nB", ""]


def test_removes_duplicates_within_long_document(spark):
    texts = [f"{generate_text(1, 100_000, 2)}\n{generate_text(1, 100_000, 2)}"]
    assert run_line_dedup(spark, texts) == list(brute_force_line_dedup(texts))
