import hashlib
import os
import re
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm import queries, substring_dedup
from costloom.llm.run_length_index import TERMINATOR, RunLengthIndex, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.rows import values


def brute_force_substring_dedup(texts, min_length):
    """Yield the removed spans and kept bytes for each text by counting every ``min_length``-byte window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + min_length]
        for data in encoded
        for pos in range(len(data) - min_length + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if counts[data[pos : pos + min_length]] > 1:
                mask[pos : pos + min_length] = b"x" * min_length
        yield [match.span() for match in re.finditer(b"x+", mask)], bytes(
            b for b, masked in zip(data, mask) if not masked
        )


def assert_matches_brute_force(spark, texts, min_length, **options):
    result_df = substring_dedup.remove_duplicate_substrings(
        make_documents_df(spark, texts), min_length, **options
    )
    rows = sorted(values(result_df, "doc_id", "removed_spans", "kept_bytes"))
    assert [
        (list(map(tuple, spans)), kept_bytes) for _, spans, kept_bytes in rows
    ] == list(brute_force_substring_dedup(texts, min_length))


def concat_text_bytes(texts) -> np.ndarray:
    return np.frombuffer(
        b"".join(text.encode() + bytes([TERMINATOR]) for text in texts), np.uint8
    )


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=40), min_size=1, max_size=5))
def test_index_finds_longest_repeat_at_each_position(texts):
    text = concat_text_bytes(texts)
    suffixes = [
        text[pos:].tobytes().partition(bytes([TERMINATOR]))[0]
        for pos in range(len(text))
    ]
    suffix_array = sorted(
        range(len(text)), key=lambda pos: (suffixes[pos] + bytes([TERMINATOR]), pos)
    )
    assert build_suffix_array(text).tolist() == suffix_array

    index = RunLengthIndex.build(text)
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        text[pos - 1] for pos in suffix_array
    ]
    assert np.concatenate(list(index.matching_statistics(text))).tolist() == [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes[:pos] + suffixes[pos + 1 :]
            ),
            default=0,
        )
        for pos, suffix in enumerate(suffixes)
    ]


def test_duplicate_texts_add_few_index_runs():
    single_index, repeated_index = (
        RunLengthIndex.build(concat_text_bytes([generate_text(1, 1000)] * copies))
        for copies in (1, 50)
    )
    assert len(repeated_index.symbols) < len(single_index.symbols) + 100
    text = concat_text_bytes([generate_text(1, 1000)] * 50)
    lengths = np.concatenate(list(repeated_index.matching_statistics(text)))
    assert lengths.tolist() == list(range(len(generate_text(1, 1000)), -1, -1)) * 50


def test_removes_duplicates_at_or_above_min_length(spark):
    shared = generate_text(1, 100)[:200]
    other = generate_text(2, 100)
    texts = [
        f"A{shared}B",
        f"C{shared}D",
        f"E{other[:199]}F",
        f"G{other[:199]}H",
        other[300:400],
        other[400:500],
    ]
    periodic = [
        "x" * 200,
        "y" * 201,
        "é" * 101,
        "ab" * 100 + "a",
        f"{generate_text(3, 60)}|{generate_text(3, 60)}",
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            other[300:500],
            *periodic,
            "ä" + shared[:199],
            "Ĥ" + shared[:199],
            *EDGE_CASE_TEXTS,
        ],
        200,
    )


@pytest.mark.parametrize("length, shard_bytes", [(1, 1 << 20), (12, 1 << 20), (13, 40)])
def test_random_binary_alphabet_texts_match_brute_force(spark, length, shard_bytes):
    rng = Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    assert_matches_brute_force(spark, [*texts, "c"], length, shard_bytes=shard_bytes)


def test_skewed_shard_is_split_without_losing_matches(spark):
    base = generate_text(1, 80)
    texts = (
        [base] * 20
        + [replace_random_words(base, seed, 1 + seed % 4) for seed in range(60)]
        + [replace_random_words(base, 99, 9)] * 2
    )
    with mock.patch.object(
        substring_dedup, "_routed_passages", wraps=substring_dedup._routed_passages
    ) as routing_spy:
        assert_matches_brute_force(spark, texts, 200, shard_bytes=2000)
    assert routing_spy.call_count == 2


def test_text_shared_by_near_duplicates_is_not_searched_per_document(spark):
    base = generate_text(1, 300)
    texts = [f"{i:03d}{base}{i:03d}" for i in range(100)]
    with mock.patch.object(
        substring_dedup, "_routed_passages", wraps=substring_dedup._routed_passages
    ) as routing_spy:
        assert_matches_brute_force(spark, texts, 200, shard_bytes=2000)
    assert routing_spy.call_count == 2
    n_windows = sum(
        len(data) - 199 for data in values(routing_spy.call_args.args[0], "data")
    )
    assert n_windows < sum(len(text) - 199 for text in texts) / 10


def test_long_texts_are_searched_without_truncation(spark):
    long_text = generate_text(1, 40_000)
    assert_matches_brute_force(
        spark,
        [long_text, long_text[32_700:32_950], long_text[-200:], "z" * 300_000],
        200,
    )


def test_query_matches_brute_force(spark, small_dir):
    texts = read_column_by_id(small_dir)
    assert sorted(values(queries.substring_dedup(spark, small_dir))) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_substring_dedup(texts.values(), 200)
        )
    ]
