"""Token counting with each tokenizer's native library, in Arrow UDFs that return only the counts."""

import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from costloom.llm.arrays import text_batches
from costloom.llm.safe_cuts import piece_batches

# Input size limit per encode call, since the libraries use about 100 times their input size in memory.
_CALL_BYTES = 1 << 17
# Covers every kind of split-point context. If splitting changes its tokenization, texts are encoded unsplit.
_PROBE_TEXT = " It's one of the  2,048 words.\n\nNew York:\n\tcafé (naïve) 中文 \u0301x\u00a0 y;\r\n z "
_CROSSES_BOUNDARY_PATTERN = re.compile(r"[^\s▁][ \n▁]")


class TokenCounter:
    """Counts tokens with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file, given its suffix and content."""

    def __init__(self, suffix: str, content: bytes):
        if suffix == ".json":
            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = partial(
                tokenizer.encode_batch_fast, add_special_tokens=False
            )
            is_splittable = _is_split_safe(tokenizer)
        elif suffix == ".model":
            model = SentencePieceProcessor(model_proto=content)
            self._encode = partial(model.encode, num_threads=1)
            is_splittable = not any(
                map(
                    _CROSSES_BOUNDARY_PATTERN.search,
                    model.id_to_piece(list(range(len(model)))),
                )
            )
        else:
            raise ValueError(
                f"a tokenizer file ends with .json or .model, not {suffix!r}"
            )
        self._adds_space = suffix == ".model"
        probe = pa.array([_PROBE_TEXT])
        self.cuts_are_safe = (
            is_splittable
            and self._count_by_pieces(probe, _CALL_BYTES)[0] == self._lengths(probe)[0]
        )

    def count(self, texts: pa.Array, batch_bytes: int) -> np.ndarray:
        """Return the number of tokens in each text."""
        return (
            self._count_by_pieces(texts, batch_bytes)
            if self.cuts_are_safe
            else self._lengths(texts.fill_null(""))
        )

    def _count_by_pieces(self, texts: pa.Array, batch_bytes: int) -> np.ndarray:
        if self._adds_space:
            texts = pc.if_else(pc.equal(texts, ""), texts, _add_prefix(" ", texts))
        counts = np.zeros(len(texts), np.int64)
        for pieces in piece_batches(texts, batch_bytes):
            counts += pieces.sum_by_text(self._piece_lengths(pieces.distinct))
        return counts

    def _piece_lengths(self, pieces: pa.Array) -> np.ndarray:
        if not self._adds_space:
            return self._lengths(pieces)
        # SentencePiece prepends a space to its input. Add a dummy word to absorb it, then subtract that word's tokens.
        return self._lengths(_add_prefix("x", pieces)) - self._lengths(pa.array(["x"]))

    def _lengths(self, texts: pa.Array) -> np.ndarray:
        encoded_batches = (
            self._encode(batch.to_numpy(False).tolist())
            for batch in text_batches(texts, _CALL_BYTES)
        )
        return np.fromiter(
            map(len, chain.from_iterable(encoded_batches)), np.int64, len(texts)
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = 16 << 20
) -> DataFrame:
    """Set ``n_bytes`` and ``n_tokens`` for each full ``text``, without adding special tokens, truncating or padding.

    Each task splits its texts at safe boundaries into evenly sized batches of up to about ``batch_bytes``, regardless
    of text length, and encodes each distinct piece once per batch. Token ids stay in the task, and there is no shuffle.

    Null and empty texts have 0 tokens. Rows are independent, so duplicates are preserved. Other columns pass through.
    """
    path = Path(tokenizer_path)
    suffix = path.suffix
    broadcast_content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = TokenCounter(suffix, broadcast_content.value)
        for texts in batches:
            yield pa.array(counter.count(texts, batch_bytes))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": token_count("text")})


def _is_split_safe(tokenizer: Tokenizer) -> bool:
    """Return whether pre-tokenizing a text piece by piece gives the same result as pre-tokenizing it unsplit."""

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    (pieces,) = piece_batches(pa.array([_PROBE_TEXT]), _CALL_BYTES)
    return (
        tokenizer.pre_tokenizer is not None
        and not any(
            _CROSSES_BOUNDARY_PATTERN.search(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        and pre_tokenize(_PROBE_TEXT)
        == list(
            chain.from_iterable(
                map(pre_tokenize, pieces.distinct.take(pieces.order).to_pylist())
            )
        )
    )


def _add_prefix(prefix: str, texts: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(texts, 0, 0, prefix)
