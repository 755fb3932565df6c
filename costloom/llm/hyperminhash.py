"""Word shingles and their HyperMinHash sketches (Yu and Weber 2020).

A sketch stores the minimum shingle hash of each of 256 buckets in a 16-bit register: 6 bits for the leading-zero
count and 10 for the bits after the leading one. A register value of 0 marks an empty bucket.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from costloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    expand_ranges,
    sorted_distinct,
    split_words,
)

NUM_BUCKETS = 256
MANTISSA_BITS = 10

_VALUE_BITS = 56
_BUCKET_STARTS = np.arange(NUM_BUCKETS, dtype=np.uint64) << _VALUE_BITS


def hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across tasks."""
    vocabulary, columns, offsets = _shingle_words(texts, shingle_size)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(False)
    word_hashes = np.array([*map(xxhash.xxh3_64_intdigest, word_bytes), 0], np.uint64)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = mix64(hashes + word_hashes[column])
    return [sorted_distinct(hashes[start:end]) for start, end in pairwise(offsets)]


def encode_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Encode each text's distinct shingles as collision-free integer ids, comparable only within this batch."""
    vocabulary, columns, offsets = _shingle_words(texts, shingle_size)
    shingle_ids = next(columns).astype(np.int64)
    for column in columns:
        shingle_ids, _ = pd.factorize(
            shingle_ids * (len(vocabulary) + 1) + column, size_hint=len(vocabulary)
        )
    return [
        sorted_distinct(shingle_ids[start:end].astype(np.int32))
        for start, end in pairwise(offsets)
    ]


def compute_registers(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of sketch registers for each set of sorted hashes."""
    minima = np.tile(~_BUCKET_STARTS, (len(shingle_sets), 1))
    for row, hashes in zip(minima, shingle_sets):
        if len(hashes):
            row[:] = hashes.take(np.searchsorted(hashes, _BUCKET_STARTS), mode="clip")
    values = minima ^ _BUCKET_STARTS
    fraction, exponent = np.frexp((values >> 3 | 1).astype(np.float64))
    leading_zeros = 53 - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return np.where(
        values >> _VALUE_BITS == 0, (leading_zeros + 1) << MANTISSA_BITS | mantissa, 0
    ).astype("<u2")


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    valid_widths = (
        width
        for width in range(1, 17)
        if (1 - similarity**width) ** (NUM_BUCKETS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one LSH key per band of ``width`` registers for each sketch. Sketches must be non-empty."""
    num_bands = NUM_BUCKETS // width
    bands = _densify(registers)[:, : num_bands * width].reshape(-1, num_bands, width)
    keys = np.arange(num_bands, dtype=np.uint64)
    for position in range(width):
        keys = mix64(keys) + bands[:, :, position]
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query sketch's estimated Jaccard similarity to each candidate and the buckets used per estimate.

    Different minima can round to the same register value, so the match count is corrected for the expected
    number of collisions between sets of these sizes.
    """
    num_matches = np.count_nonzero((candidates == query) & (query > 0), axis=1)
    num_occupied = np.count_nonzero(candidates | query, axis=1)
    collision_rate = expected_collisions(query_size, candidate_sizes) / num_occupied
    return (num_matches / num_occupied - collision_rate) / (
        1 - collision_rate
    ), num_occupied


def expected_collisions(query_size: int, candidate_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    Bucket minima are exponentially distributed, and the register of a minimum ``x`` spans about
    ``x / (2 ln 2 * 2 ** MANTISSA_BITS)``. The result is the integral of that span over both densities.
    """
    query_rate = query_size / NUM_BUCKETS
    candidate_rates = candidate_sizes / NUM_BUCKETS
    total_rates = query_rate + candidate_rates
    overlap = (
        query_rate
        * candidate_rates
        / total_rates**2
        * (1 - np.exp(-total_rates) * (1 + total_rates))
    )
    return NUM_BUCKETS * overlap / (2 * np.log(2) * 2**MANTISSA_BITS)


def _shingle_words(
    texts: pa.Array, shingle_size: int
) -> tuple[pa.Array, Iterator[np.ndarray], np.ndarray]:
    """Return the vocabulary, one array of word ids per position in a shingle, and the per-text shingle offsets."""
    vocabulary, word_ids, word_offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(word_offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    # Pad with an out-of-vocabulary id so that texts with too few words still form a shingle.
    padded = np.insert(
        word_ids, np.repeat(word_offsets[1:], shingle_size), len(vocabulary)
    )
    starts = expand_ranges(
        word_offsets[:-1] + shingle_size * np.arange(len(lengths)), counts
    )
    return (
        vocabulary,
        (padded[position:][starts] for position in range(shingle_size)),
        lengths_to_offsets(counts),
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed pseudorandom probe sequence."""
    probe_order = np.argsort(
        mix64(np.arange(NUM_BUCKETS * NUM_BUCKETS, dtype=np.uint64)).reshape(
            NUM_BUCKETS, NUM_BUCKETS
        ),
        axis=0,
    )
    densified, (rows, buckets) = registers.copy(), np.nonzero(registers == 0)
    for probes in probe_order:
        densified[rows, buckets] = fill_values = registers[rows, probes[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified
