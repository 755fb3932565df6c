"""Benchmark decontamination: detect benchmark items in training text with approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match exactly. A single
Aho-Corasick automaton finds all seeds, and Myers' edit distance verifies each hit. Most hits are false positives,
so verification has two stages (Navarro and Baeza-Yates 2001). Adjacent seeds are grouped into *sections* that fit
in a machine word, and by the same pigeonhole argument some section has fewer edits than seeds. A hit is verified
against the full item only if its section passes that check. No stage introduces false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from costloom.llm.arrays import (
    balanced_ranges,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    text_batches,
)
from costloom.llm.edit_distance import WORD_BITS, Patterns
from costloom.llm.frames import row_key, stored, temp_column_name, join_findings

_MATCH_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "distance": pa.int64(), "end": pa.int64()}
)
_MATCHES_SCHEMA = "array<struct<item_id: long, distance: long, end: long>>"
_BATCH_BYTES = 4 << 20
_HIT_BATCH_SIZE = 1 << 16


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 10,
    min_item_chars: int = 20,
    block_chars: int = 2_000_000,
    column: str = "matches",
) -> DataFrame:
    """Set ``column`` to the benchmark items (``item_id, text``) found in each document, sorted by ``item_id``.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. An item matches if
    its edit distance to some substring is at most ``edit_percent`` of its length, rounded down. Each match reports
    the minimum ``distance`` and the ``end`` character offset in the document of the first occurrence at that distance.

    Items are sent to the tasks in blocks of about ``block_chars`` characters, with one corpus scan per block.
    A single block needs no shuffle. Additional blocks materialise only their matches, which are joined back once.

    Null and empty texts have no matches, and long texts are never truncated. Items that are null or shorter than
    ``min_item_chars`` after normalisation are ignored, as they are not evidence of contamination. Items sharing an
    id count as one. Rows are processed independently, and other columns pass through. An empty benchmark matches
    nothing.
    """
    if not 0 <= edit_percent < 50 or min_item_chars < 1:
        raise ValueError(
            "edit_percent must be from 0 to 49, and min_item_chars at least 1"
        )
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .filter(F.length("text") >= min_item_chars)
        .distinct()
    )
    num_blocks = max(
        1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    )

    def search_block(block_id: int) -> Column:
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).collect()
        return _match_benchmark_items(ItemIndex(rows, edit_percent, min_item_chars))

    def materialise_matches(block_id: int) -> DataFrame:
        block_matches = docs.select(
            row_key().alias("key"), search_block(block_id).alias("matches")
        )
        return stored(
            block_matches.select("key", explode("matches").alias("match")),
            "item-matches",
        )

    def is_best_match(match: Column, index: Column) -> Column:
        return (index == 0) | ~match["item_id"].eqNullSafe(
            get(column, index - 1)["item_id"]
        )

    annotated_docs = docs
    all_matches = search_block(0)
    if num_blocks > 1:
        matches = reduce(
            DataFrame.union, map(materialise_matches, range(1, num_blocks))
        )
        findings = stored(
            matches.groupBy("key").agg(collect_set("match").alias("finding")),
            "document-matches",
        )
        annotated_docs = join_findings(
            docs,
            findings,
            lambda finding: {column: coalesce(finding, array().cast(_MATCHES_SCHEMA))},
        )
        all_matches = concat(column, all_matches)
    return annotated_docs.withColumn(column, sort_array(all_matches)).withColumn(
        column, F.filter(column, is_best_match)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop documents that ``find_benchmark_items`` matches with the same arguments. The schema is unchanged."""
    matches_col = temp_column_name()
    annotated_docs = find_benchmark_items(
        docs, benchmark, column=matches_col, **match_options
    )
    return annotated_docs.filter(size(matches_col) == 0).drop(matches_col)


class ItemIndex:
    """Seed index for approximate matching against one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int, str]], edit_percent: int, min_item_chars: int
    ):
        codes, offsets, _ = normalise([text for _, text in items])
        texts = (
            _decode_code_points(codes[start:end]).strip()
            for start, end in pairwise(offsets)
        )
        valid_items = [
            (item_id, text)
            for (item_id, _), text in zip(items, texts)
            if len(text) >= min_item_chars
        ]
        self._item_ids = pa.array([item_id for item_id, _ in valid_items], pa.int64())
        self._items = Patterns([text for _, text in valid_items])
        self._budgets = self._items.lengths * edit_percent // 100

        sections: list[str] = []
        postings = defaultdict(list)
        for item_index, ((_, text), max_edits) in enumerate(
            zip(valid_items, self._budgets.tolist())
        ):
            for bounds in _sections(len(text), max_edits + 1):
                for start, end in pairwise(bounds):
                    postings[text[start:end]].append(
                        (item_index, end, len(sections), bounds[0], len(bounds) - 2)
                    )
                sections.append(text[bounds[0] : bounds[-1]])
        self._sections = Patterns(sections)
        self._uses = np.array(
            list(chain.from_iterable(postings.values())), np.int64
        ).reshape(-1, 5)
        self._use_offsets = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings):
            self._pieces.add_word(seed, seed_id)
        self._pieces.make_automaton()

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the best match for each item found in each text."""
        codes, offsets, source_positions = normalise(
            texts.fill_null("").to_numpy(False)
        )
        verified = [
            np.zeros((4, 0), np.int64),
            *(self._verify(codes, offsets, *hits) for hits in self._hits(codes)),
        ]
        rows, items, distances, ends = np.unique(
            np.concatenate(verified, axis=1), axis=1
        )
        best = run_offsets(rows, items)[:-1]
        fields = (
            self._item_ids.take(items[best]),
            distances[best],
            source_positions[ends[best] - 1] + 1,
        )
        row_offsets = np.searchsorted(rows[best], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            row_offsets,
            pa.StructArray.from_arrays(fields, fields=list(_MATCH_ARROW_TYPE)),
        )

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and posting indices of seed hits in bounded batches."""
        hits = (
            self._pieces.iter(_decode_code_points(codes))
            if len(self._uses)
            else iter(())
        )
        while batch := list(islice(hits, _HIT_BATCH_SIZE)):
            last_indices, seed_ids = np.array(batch).T
            starts = self._use_offsets[seed_ids]
            counts = np.diff(self._use_offsets)[seed_ids]
            for low, high in balanced_ranges(
                lengths_to_offsets(counts), _HIT_BATCH_SIZE
            ):
                yield np.repeat(
                    last_indices[low:high] + 1, counts[low:high]
                ), expand_ranges(starts[low:high], counts[low:high])

    def _verify(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        hit_ends: np.ndarray,
        posting_ids: np.ndarray,
    ) -> np.ndarray:
        def search(
            patterns: Patterns,
            pattern_ids: np.ndarray,
            rows: np.ndarray,
            starts: np.ndarray,
            edits: np.ndarray,
        ):
            low = np.maximum(starts - edits, offsets[rows])
            high = np.minimum(
                starts + patterns.lengths[pattern_ids] + edits, offsets[rows + 1]
            )
            return patterns.search(pattern_ids, codes, low, high)

        items, seed_ends, sections, section_starts, max_edits = self._uses[
            posting_ids
        ].T
        rows, starts = np.searchsorted(offsets, hit_ends) - 1, hit_ends - seed_ends
        distances, _ = search(
            self._sections, sections, rows, starts + section_starts, max_edits
        )
        rows, items, starts = np.unique(
            np.stack((rows, items, starts))[:, distances <= max_edits], axis=1
        )
        distances, ends = search(self._items, items, rows, starts, self._budgets[items])
        return np.stack((rows, items, distances, ends))[
            :, distances <= self._budgets[items]
        ]


def normalise(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated normalised code points, the text offsets and each code point's index in its source text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(text) for text in texts])
    lookup = np.zeros(codes.max(initial=0) + 1, np.uint32)
    lookup[codes] = 1
    characters = map(chr, np.flatnonzero(lookup))
    lookup[lookup > 0] = [
        ord(character.lower()[0] if character.isalnum() else " ")
        for character in characters
    ]
    codes = lookup[codes]

    keep_mask = np.append(codes != ord(" "), True)
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets] = True
    positions = np.flatnonzero(keep_mask[:-1])
    new_offsets = np.searchsorted(positions, offsets)
    return (
        codes[positions],
        new_offsets,
        positions - np.repeat(offsets[:-1], np.diff(new_offsets)),
    )


def _match_benchmark_items(index: ItemIndex) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def benchmark_matches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.matches(batch) for batch in text_batches(texts, _BATCH_BYTES)]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return benchmark_matches.asNondeterministic()("text")


def _sections(length: int, num_seeds: int) -> Iterator[list[int]]:
    """Split ``length`` evenly into seeds, group them evenly into sections and yield each section's seed boundaries."""
    seed_bounds = [length * i // num_seeds for i in range(num_seeds + 1)]
    num_sections = -(-num_seeds // max(1, WORD_BITS // -(-length // num_seeds)))
    section_bounds = (num_seeds * i // num_sections for i in range(num_sections + 1))
    return (seed_bounds[start : end + 1] for start, end in pairwise(section_bounds))


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")
