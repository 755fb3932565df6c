"""Byte-level BPE encoding and decoding using a ``tokenizer.json`` file. Neither requires a shuffle."""

import json
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain, pairwise
from operator import call
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from costloom.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    bytes_to_arrow_array,
    text_batches,
)
from costloom.llm.frames import with_struct_fields
from costloom.llm.merge_tree import MergeRules
from costloom.llm.safe_cuts import piece_batches

# Covers Latin, Greek and Cyrillic. Unicode still adds letters above this, so those use the ByteLevel pre-tokenizer.
_STABLE_CODE_POINT_LIMIT = 0x530

_BATCH_BYTES = 10 << 20
_PIECE_BATCH_SIZE = 1 << 16


class Vocabulary:
    """A byte-level BPE vocabulary, loaded on the driver and serialized to tasks (about 2 MB)."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec, path)
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        id_to_bytes |= {
            ids[token]: bytes(map(char_to_byte.get, token))
            for token in ids.keys() - self.special_ids.keys()
        }
        self.size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array([ids[char] for char in alphabet], np.int32)
        self._rules = MergeRules(np.array(merges, np.int64).reshape(-1, 3))
        self._words = _word_pattern()
        self._own_splitter = ByteLevel(add_prefix_space=False)
        special_patterns = [
            re.escape(token)
            for token in sorted(self.special_ids, key=len, reverse=True)
        ]
        self._specials = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._unusual = "|".join(
            [rf"[^\x00-{chr(_STABLE_CODE_POINT_LIMIT - 1)}]", *special_patterns]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Null texts produce an empty list."""
        chunks = [pa.array([], pa.int32())]
        token_counts = np.zeros(len(texts), np.int64)
        for pieces in piece_batches(texts, _BATCH_BYTES):
            tokens = self._encode_pieces(pieces.distinct)
            for start in range(0, len(pieces.order), _PIECE_BATCH_SIZE):
                chunks.append(
                    tokens.take(
                        pieces.order[start : start + _PIECE_BATCH_SIZE]
                    ).flatten()
                )
            token_counts += pieces.sum_by_text(np.diff(tokens.offsets.to_numpy()))
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(token_counts), pa.int32()),
            pa.concat_arrays(chunks),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(self.size).to_numpy()
        texts = []
        for start, end in pairwise(
            lengths_to_offsets(
                pc.list_value_length(token_ids).fill_null(0).to_numpy()
            ).tolist()
        ):
            text_ids = ids[start:end]
            data, _ = flatten_to_bytes(
                self._spellings.take(
                    np.where(
                        (text_ids < 0) | (text_ids > self.size), self.size, text_ids
                    )
                )
            )
            texts.append(data.tobytes().decode(errors="replace"))
        return pa.array(texts, pa.string())

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        splitters = [self._words.findall] * len(pieces)
        for piece_idx in np.flatnonzero(
            pc.match_substring_regex(pieces, self._unusual).to_numpy(False)
        ):
            splitters[piece_idx] = self._split_unusual
        words = pa.array(
            list(chain.from_iterable(map(call, splitters, pieces.to_numpy(False)))),
            pa.large_string(),
        )
        dict_encoded = words.dictionary_encode()
        tokens = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        piece_word_offsets = np.searchsorted(
            flatten_to_bytes(words)[1], flatten_to_bytes(pieces)[1]
        )
        return pa.LargeListArray.from_arrays(
            tokens.offsets.take(piece_word_offsets), tokens.values
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        data, offsets = flatten_to_bytes(words)
        tokens = self._rules.apply(self._byte_ids[data], offsets)
        for token, token_id in self.special_ids.items():
            for word_idx in np.flatnonzero(pc.equal(words, token).to_numpy(False)):
                tokens[offsets[word_idx] : offsets[word_idx + 1]] = -1
                tokens[offsets[word_idx]] = token_id
        is_token = tokens >= 0
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets], tokens[is_token]
        )

    def _split_unusual(self, piece: str) -> Iterator[str]:
        for part in self._specials.split(piece):
            if part in self.special_ids:
                yield part
            else:
                yield from (
                    part[start:end]
                    for _, (start, end) in self._own_splitter.pre_tokenize_str(part)
                )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation.

    Null and empty texts produce no tokens. Special tokens in the text are recognized, but none are added.
    Rows are encoded independently, so duplicates are preserved. Other columns pass through.
    """

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.encode, _rebatch_texts(batches))

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return docs.withColumn("token_ids", bpe_encode.asNondeterministic()("text"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null list produces an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def bpe_decode(token_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(token_ids)

    return df.withColumn("decoded", bpe_decode("token_ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python process per task instead of two.

    With ``packed``, ``token_ids`` is a binary column of little-endian unsigned 32-bit integers.
    """

    @arrow_udf(f"token_ids {'binary' if packed else 'array<int>'}, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(vocabulary.encode, _rebatch_texts(batches)):
            fields = _pack_token_ids(ids) if packed else ids, vocabulary.decode(ids)
            yield pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    return with_struct_fields(docs, bpe_round_trip.asNondeterministic()("text"))


def _rebatch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return chain.from_iterable(text_batches(texts, _BATCH_BYTES) for texts in batches)


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = 4 * ids.offsets.to_numpy().astype(np.int64)
    return bytes_to_arrow_array(
        ids.values.to_numpy().astype("<i4", copy=False), offsets, pa.large_binary()
    ).cast(pa.binary())


def _word_pattern() -> re.Pattern:
    """Build the standard byte-level BPE pre-tokenization regex for stable code points. Merges never span words."""

    def chars_in_category(category: str) -> str:
        chars = map(chr, range(_STABLE_CODE_POINT_LIMIT))
        return "".join(
            char for char in chars if unicodedata.category(char)[0] == category
        )

    letter = chars_in_category("L")
    number = chars_in_category("N")
    space = chars_in_category("Z") + r"\t-\r\x85"
    return re.compile(
        rf" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 maps to itself, other bytes to U+0100 onward."""
    placeholders = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        )
        for byte in range(256)
    ]


def _validate_byte_level_spec(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(re.search(r"\S\s", token["content"]) for token in spec["added_tokens"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
