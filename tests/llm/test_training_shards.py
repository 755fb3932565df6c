import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from costloom.llm import queries
from costloom.llm.feistel import FeistelPermutation
from costloom.llm.training_shards import read_sequences, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    generate_text,
)
from tests.rows import setting

END_ID = 50256
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 3000),
    *(generate_text(seed, seed) for seed in range(30)),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 16}


def reference_token_stream(texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    return [
        (token, doc_id)
        for doc_id, text in enumerate(texts)
        for token in [*tokenizer.encode(text or "").ids, END_ID]
    ]


def read_shard_bytes(folder):
    return [path.read_bytes() for path in sorted(folder.glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    permuted = permutation.forward(indices)
    assert sorted(permuted) == list(indices) == list(permutation.backward(permuted))


def test_permutation_shuffles_large_domain_by_key_and_checks_bounds():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(10**12, key).forward(indices) for key in ("a", "b")
    )
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, np.roll(permuted_a, 1), permuted_b])
            - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").forward(np.array([5]))


def test_shards_contain_full_token_stream_in_permuted_order(
    spark, vocabulary, tmp_path
):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        index = sorted(
            write_shards(
                make_documents_df(spark, TEXTS),
                vocabulary,
                str(tmp_path),
                "key",
                **SMALL_SHARD_OPTIONS,
            ).collect()
        )
    stream = reference_token_stream(TEXTS)
    sequences = list(read_sequences(str(tmp_path)))
    assert (
        [row.slot for row in index]
        == list(range(-(-len(stream) // 64)))
        == list(range(len(sequences)))
    )
    assert [row.sequence_no for row in index] == list(
        FeistelPermutation(len(index), "key").backward(range(len(index)))
    )
    for row, tokens in zip(index, sequences):
        expected, doc_ids = zip(*stream[64 * row.sequence_no :][:64])
        assert (tokens.tolist(), row.n_tokens) == (
            [*expected, *[END_ID] * (64 - len(expected))],
            len(expected),
        )
        assert row.doc_ids == sorted(set(doc_ids))
        assert (
            row.sha256
            == hashlib.sha256(
                read_shard_bytes(tmp_path)[row.shard][row.byte_offset :][:128]
            ).hexdigest()
        )
    for slot in (16, 37, len(index), 10**6):
        assert list(map(bytes, read_sequences(str(tmp_path), slot))) == list(
            map(bytes, sequences[slot:])
        )


def test_shard_bytes_are_independent_of_row_order_and_wave_count(
    spark, vocabulary, tmp_path
):
    ids = [None, None, *(i // 2 for i in range(2, len(TEXTS)))]
    write_shards(
        make_documents_df(spark, TEXTS, doc_id=ids),
        vocabulary,
        str(tmp_path / "a b"),
        "key",
        waves=1,
        **SMALL_SHARD_OPTIONS,
    )
    reversed_df = make_documents_df(spark, TEXTS[::-1], doc_id=ids[::-1]).repartition(3)
    write_shards(
        reversed_df,
        vocabulary,
        str(tmp_path / "c"),
        "key",
        waves=2,
        **SMALL_SHARD_OPTIONS,
    )
    assert read_shard_bytes(tmp_path / "a b") == read_shard_bytes(tmp_path / "c") != []


def test_rejects_non_empty_output_directory(spark, vocabulary, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_shards(make_documents_df(spark, ["a"]), vocabulary, str(tmp_path), "key")


def test_query_total_token_count_matches_reference(spark, small_dir):
    rows = queries.training_shards(spark, small_dir).collect()
    assert sum(row.n_tokens for row in rows) == len(
        reference_token_stream(read_column_by_id(small_dir).values())
    )
