"""Test BPE encoding and token counts against the reference tokenizer libraries."""

import hashlib
import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from costloom.llm import bpe, queries
from costloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from costloom.llm.safe_cuts import piece_batches
from costloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    generate_text,
)
from tests.rows import values

FRAGMENTS = [
    *"ab'sA1.  \n\n\t\r\u00a0\u2003\u0301é中;",
    "the",
    "'ll",
    "<|endoftext|>",
    "<s>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


def generate_fuzz_texts() -> list[str]:
    rng = Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)]


def reference_token_counts(path, texts):
    if path.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=path).encode(
                    [text or "" for text in texts]
                ),
            )
        )
    return list(
        map(
            len,
            Tokenizer.from_file(path).encode_batch(
                [text or "" for text in texts], False, False
            ),
        )
    )


@settings(deadline=None)
@given(st.lists(st.text(max_size=60), max_size=6))
def test_encode_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encode_handles_whitespace_special_tokens_and_merge_ties(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_BATCH_BYTES", 5000)
    runs = [
        pattern * repeats
        for pattern in ("a", "=", "ab", " ")
        for repeats in (*range(1, 20), 127, 128, 255, 256, 999)
    ]
    texts = [
        *generate_fuzz_texts(),
        *runs,
        generate_text(1, 8000).replace(" ", "").replace(".\n", ""),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in library.encode_batch(texts)
    ]


def test_decode_replaces_invalid_utf8_and_skips_unknown_ids(spark, vocabulary, library):
    truncated_emoji_ids = library.encode("\U0001f680").ids[:-1]
    df = spark.createDataFrame(
        [(truncated_emoji_ids,), ([64, 99999, -1, None, 65],), (None,)],
        "token_ids array<int>",
    )
    assert values(bpe.decode(df, vocabulary), "decoded") == [
        library.decode(truncated_emoji_ids),
        "ab",
        "",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("corpus", ["small_dir", "odd_corpus"])
def test_round_trip_query_matches_reference(spark, request, library, corpus):
    data_dir = request.getfixturevalue(corpus)
    expected = []
    for doc_id, text in read_column_by_id(data_dir).items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(values(queries.bpe_round_trip(spark, data_dir))) == expected


def test_long_text_is_split_into_evenly_sized_batches():
    texts = ["short", generate_text(1, 20_000), None, "end"]
    batches = piece_batches(pa.array(texts), 9000)
    batch_texts = [
        "".join(batch.distinct.take(batch.order).to_pylist()) for batch in batches
    ]
    assert "".join(batch_texts) == "".join(filter(None, texts))
    assert (
        len(batch_texts) > 10
        and max(map(len, batch_texts)) - min(map(len, batch_texts)) < 30
    )


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER, "piece_bpe_32k.model"]
)
def test_splitting_texts_preserves_token_counts(spark, name):
    path = tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(),
        generate_text(1, 20_000),
        "x" * 5000,
    ]
    assert TokenCounter(Path(path).suffix, Path(path).read_bytes()).cuts_are_safe
    counts_df = count_tokens(make_documents_df(spark, texts), path, batch_bytes=3000)
    assert values(counts_df.orderBy("doc_id"), "n_tokens") == reference_token_counts(
        path, texts
    )


def test_texts_are_not_split_when_tokenizer_merges_across_spaces(tmp_path):
    config = json.loads(
        Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": " "},
        "content": "",
    }
    path = tmp_path / "spaceless.json"
    path.write_text(json.dumps(config))
    counts = TokenCounter(".json", path.read_bytes()).count(
        pa.array([*EDGE_CASE_TEXTS, generate_text(1, 99)]), 100
    )
    assert counts.tolist() == reference_token_counts(
        str(path), [*EDGE_CASE_TEXTS, generate_text(1, 99)]
    )


@pytest.mark.parametrize("corpus", ["small_dir", "odd_corpus"])
def test_token_counts_query_matches_reference(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    texts = read_column_by_id(data_dir)
    assert sorted(values(queries.token_counts(spark, data_dir))) == [
        (doc_id, len((text or "").encode()), count, count > 2048)
        for (doc_id, text), count in zip(
            texts.items(),
            reference_token_counts(tokenizer_path(WORD_TOKENIZER), texts.values()),
        )
    ]


def test_pretokenization_matches_reference_for_code_points_below_u3100(
    vocabulary, library
):
    texts = [
        f"a{char}s 1{char}0 .{char}.  {char}\n\n{char}"
        for char in map(chr, range(0x3100))
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in library.encode_batch(texts)
    ]
