"""Tests for benchmark decontamination. The benchmark items here are synthetic."""

import re
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm import decontamination, queries
from costloom.llm.decontamination import ItemIndex, find_benchmark_items
from costloom.llm.edit_distance import Patterns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    generate_text,
)
from tests.rows import values

PATTERN_AND_TEXT = st.tuples(
    st.text("abé", min_size=1, max_size=90), st.text("abcé", max_size=120)
)


def normalise_text(text):
    return re.sub(r"[\W_]+", " ", text.lower())


def substring_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring, using the full distance matrix."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def add_typos(text, rng, num_typos):
    for _ in range(num_typos):
        index = rng.randrange(len(text))
        text = text[:index] + rng.choice(["", "x", "xy"]) + text[index + 1 :]
    return text


def items(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


@settings(deadline=None)
@given(st.lists(PATTERN_AND_TEXT, min_size=1, max_size=4))
def test_bit_parallel_distance_matches_full_matrix(pairs):
    patterns, texts = zip(*pairs)
    offsets = np.cumsum([0, *map(len, texts)])
    code_points = np.array([*map(ord, "".join(texts))], np.uint32)
    distances, _ = Patterns(patterns).search(
        np.arange(len(pairs)), code_points, offsets[:-1], offsets[1:]
    )
    assert distances.tolist() == [substring_distance(*pair) for pair in pairs]


@pytest.mark.parametrize("percent", [0, 10, 25])
def test_finds_exactly_the_matches_within_max_edit_distance(percent):
    rng = Random(percent)
    item_texts = [
        generate_text(seed, num_words) for seed, num_words in enumerate([5, 11, 12, 30])
    ]
    texts = [
        generate_text(50 + n, n % 5)
        + add_typos(
            item_texts[n % 4], rng, n * len(item_texts[n % 4]) * percent // 8000
        )
        for n in range(100)
    ]
    expected = []
    for text in texts:
        patterns = (normalise_text(item).strip() for item in item_texts)
        scores = [
            (substring_distance(pattern, normalise_text(text)), len(pattern))
            for pattern in patterns
        ]
        expected.append(
            [
                (item, edits)
                for item, (edits, size) in enumerate(scores)
                if edits <= size * percent // 100
            ]
        )
    actual = (
        ItemIndex(list(enumerate(item_texts)), percent, 1)
        .matches(pa.array(texts))
        .to_pylist()
    )
    assert [
        [(match["item_id"], match["distance"]) for match in matches]
        for matches in actual
    ] == expected
    assert any(expected) and (not percent or not all(expected))


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_handles_case_punctuation_document_boundaries_and_edge_case_items(
    spark, block_chars
):
    first = generate_text(1, 20)
    second = generate_text(2, 20)
    noisy_text = "See: " + first.upper().replace(" ", "!!  ")
    texts = [
        noisy_text,
        first[:60],
        first[60:],
        f"{second} {generate_text(3, 50_000)} {first}",
        *EDGE_CASE_TEXTS,
    ]
    short_items = (3, None), (4, "one"), (5, "?" * 30)
    benchmark_df = items(
        spark, (7, first), (7, first), (7, first + "x"), (None, second), *short_items
    )
    result_df = find_benchmark_items(
        make_documents_df(spark, texts), benchmark_df, block_chars=block_chars
    ).orderBy("doc_id")
    assert [list(map(tuple, matches)) for matches in values(result_df, "matches")] == [
        [(7, 0, len(noisy_text) - 1)],
        [],
        [],
        [(None, 0, len(second) - 1), (7, 0, len(texts[3]) - 1)],
        *[[]] * len(EDGE_CASE_TEXTS),
    ]


def test_multi_block_search_preserves_duplicate_rows_without_materializing_text(spark):
    item_texts = [generate_text(seed, 20) for seed in range(6)]
    docs_df = make_documents_df(
        spark,
        [" ".join(item_texts), " ".join(item_texts), item_texts[4], None],
        doc_id=[1, 1, None, None],
    )
    with mock.patch.object(
        decontamination, "stored", wraps=decontamination.stored
    ) as stored_spy:
        result_df = find_benchmark_items(
            docs_df, items(spark, *enumerate(item_texts)), block_chars=300
        )
    assert sorted(values(result_df, "matches.item_id")) == [
        [],
        [*range(6)],
        [*range(6)],
        [4],
    ]
    assert stored_spy.called and not any(
        "text" in call.args[0].columns for call in stored_spy.call_args_list
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert values(
        find_benchmark_items(
            make_documents_df(spark, [generate_text(1, 9)]), items(spark)
        ),
        "matches",
    ) == [[]]


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    item_texts = {
        item_id: normalise_text(text).strip()
        for item_id, text in read_column_by_id(medium_dir, "benchmark").items()
    }
    texts = {
        doc_id: normalise_text(text)
        for doc_id, text in read_column_by_id(medium_dir).items()
    }
    rows = queries.decontamination(spark, medium_dir).collect()
    assert len(rows) == len(texts) > 10 * sum(row.contaminated for row in rows) > 0
    for row in rows:
        exact_match_ids = {
            item_id for item_id, item in item_texts.items() if item in texts[row.doc_id]
        }
        assert exact_match_ids <= set(row.item_ids) and row.contaminated == bool(
            row.item_ids
        )
        for item_id in set(row.item_ids) - exact_match_ids:
            assert (
                substring_distance(item_texts[item_id], texts[row.doc_id])
                <= len(item_texts[item_id]) // 10
            )
