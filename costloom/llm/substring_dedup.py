"""Exact substring deduplication, using a run-length index that is sharded by content.

A *window* is a substring of the minimum match length. Identical windows must be co-located in one shard:

1. A window's *anchor* is its minimizer (the substring with the smallest hash), so identical windows have identical
   anchors. Adjacent windows usually share an anchor, which gives about one row per 70 bytes.
2. Windows with a unique anchor cannot be duplicates. Every other anchor is *routed* to the shard of one text
   segment that contains it. The anchors of a duplicated passage pick the same segment, so it is shuffled as a unit.
3. Each shard indexes at most two copies of each of its passages and finds the long matches.
4. In a skewed shard (too many distinct passages), content-defined chunking splits the passages into short pieces,
   so content shared by near-duplicates is stored once. The pieces are resharded with whole windows as anchors. Each
   resulting shard holds only substrings of one very short segment, which bounds its size for any number of copies.

Hashes are only used for shard assignment. The index always decides what to remove by comparing the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    collect_set,
    count,
    count_if,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from costloom.llm.arrays import (
    flatten_to_bytes,
    mix64,
    expand_ranges,
    run_offsets,
    rebatch_by_group,
)
from costloom.llm.frames import (
    hint_shuffle_hash,
    row_key,
    stored,
    with_struct_fields,
    join_findings,
)
from costloom.llm.run_length_index import TERMINATOR, RunLengthIndex

_STRETCH_BYTES = 2048
# A segment of this many windows has about 2,000 distinct substrings, or about 1 MB with two copies of each.
_SHORT_STRETCH_BYTES = 64
# Pieces average about half this many windows. Shorter pieces deduplicate better but overlap more.
_PIECE_WINDOWS = 48
_HASH_BATCH_SIZE = 1 << 15
# Small shards are batched into one index of about this size, which still fits in the CPU cache.
_INDEX_BYTES = 1 << 17
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Sets
    ``n_bytes``, ``removed_spans`` (maximal half-open ranges of UTF-8 bytes) and ``kept_bytes``, which is binary since
    a span may end mid-character. Other columns pass through. An index needs about 80 times ``shard_bytes`` of memory.

    Null text is treated as empty, and texts are never truncated. Each row is a separate document regardless of its
    ``doc_id``, so duplicate rows match each other. Empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = docs.select(
        row_key().alias("key"),
        lit(1).alias("copies"),
        F.col("text").cast("binary").alias("data"),
    )
    spans = _find_duplicate_spans(
        texts, min_length, min(64, (min_length + 1) // 2), shard_bytes
    )
    spans_by_key = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("finding")
    )
    with_spans = join_findings(
        docs,
        stored(spans_by_key, "spans"),
        lambda col: {"removed_spans": sort_array(col)},
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, f"n_bytes long, removed_spans {_SPANS_SCHEMA}, kept_bytes binary"
    )
    return with_struct_fields(
        with_spans, remove_spans_udf(F.col("text").cast("binary"), "removed_spans")
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, anchor: int, shard_bytes: int
) -> DataFrame:
    """Return the duplicate spans (``key, start, end``) in ``texts`` (``key, copies, data``). Spans may overlap."""
    routed = stored(_routed_passages(texts, window, anchor), "passages")
    passages = routed.groupBy("route", "digest", "data").agg(
        least(F.sum("copies"), lit(2)).alias("copies")
    )
    skewed_routes = (
        _find_skewed_routes(routed, shard_bytes) if anchor < window else None
    )
    if skewed_routes is None or skewed_routes.isEmpty():
        matches = _find_long_matches(passages, window)
    else:
        flagged = passages.join(
            skewed_routes.withColumn("crowded", lit(True)), "route", "left"
        )
        passages = stored(flagged, "distinct-passages")
        skewed_matches = _find_skewed_matches(
            passages.filter("crowded"), window, shard_bytes
        )
        matches = _find_long_matches(
            passages.filter(F.col("crowded").isNull()), window
        ).unionByName(skewed_matches)
    text_matches = routed.select("key", "offset", "digest").join(matches, "digest")
    return text_matches.select(
        "key",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _find_skewed_matches(
    passages: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the same rows as ``_find_long_matches`` for skewed shards, searching each distinct piece only once."""
    texts = passages.select(F.col("digest").alias("key"), "copies", "data")
    chunked = texts.mapInArrow(
        partial(_split_passages, window=window),
        "digest binary, copies long, offset long, data binary",
    )
    pieces = stored(chunked.withColumn("piece", unhex(sha2("data", 256))), "pieces")
    deduped = pieces.groupBy("piece", "data").agg(
        least(F.sum("copies"), lit(2)).alias("copies")
    )
    deduped = stored(
        deduped.withColumn("key", monotonically_increasing_id()), "distinct-pieces"
    )
    piece_spans = _find_duplicate_spans(
        deduped.select("key", "copies", "data"), window, window, shard_bytes
    )
    merged_spans = (
        _merged(piece_spans, "key")
        .join(deduped.select("key", "piece"), "key")
        .drop("key")
    )
    matches = pieces.select("digest", "offset", "piece").join(merged_spans, "piece")
    spans = matches.select(
        "digest",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )
    return _merged(spans, "digest")


def _merged(spans: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans per key. Each key is a passage or piece, which bounds the partition size."""
    window_spec = Window.partitionBy(key_col).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("gap", F.col("start") > prev_max_end).withColumn(
        "run", count_if("gap").over(window_spec)
    )
    return (
        runs.groupBy(key_col, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _routed_passages(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return candidate duplicate passages with their routes. Each candidate window is in exactly one passage."""
    key_type = texts.schema["key"].dataType.simpleString()
    texts = texts.filter(F.length("data") >= window)
    site_schema = f"key {key_type}, anchor long, first int, windows int, again boolean"
    sites = stored(
        texts.mapInArrow(
            partial(_find_anchor_sites, window=window, anchor=anchor), site_schema
        ),
        "anchors",
    )

    segment_bytes = _STRETCH_BYTES if anchor < window else _SHORT_STRETCH_BYTES
    segment_hash = xxhash64("key", floor(F.col("first") / segment_bytes))
    routes = sites.groupBy("anchor").agg(
        F.min(segment_hash).alias("route"),
        ((count("*") > 1) | bool_or("again")).alias("repeats"),
    )
    routed_sites = sites.join(
        stored(routes.filter("repeats").drop("repeats"), "routes"), "anchor"
    )
    sites_by_key = routed_sites.groupBy("key").agg(
        collect_set(struct("first", "windows", "route")).alias("sites")
    )

    candidates = texts.join(
        hint_shuffle_hash(
            stored(sites_by_key.withColumn("sites", sort_array("sites")), "suspects")
        ),
        "key",
    )
    passage_schema = (
        f"key {key_type}, copies long, route long, offset long, data binary"
    )
    passages = candidates.mapInArrow(
        partial(_build_passages, window=window, most=2 * segment_bytes), passage_schema
    )
    return passages.withColumn("digest", unhex(sha2("data", 256))).withColumn(
        "size", F.length("data")
    )


def _find_skewed_routes(passages: DataFrame, shard_bytes: int) -> DataFrame:
    copy_counts = passages.groupBy("route", "digest", "size").agg(
        least(F.sum("copies"), lit(2)).alias("copies")
    )
    route_sizes = copy_counts.groupBy("route").agg(
        F.sum(F.col("size") * F.col("copies")).alias("load")
    )
    return stored(
        route_sizes.filter(F.col("load") > shard_bytes).select("route"),
        "crowded-routes",
    )


def _find_long_matches(passages: DataFrame, window: int) -> DataFrame:
    shards = (
        passages.select("route", "digest", "copies", "data")
        .repartition("route")
        .sortWithinPartitions("route")
    )
    return shards.mapInArrow(
        partial(_mark_matches, window=window), "digest binary, start long, end long"
    )


def _find_anchor_sites(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per site (a run of windows sharing an anchor), with ``again`` set if it alone proves a repeat."""
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["data"])
        block_starts = range(0, len(data) - window + 1, _HASH_BATCH_SIZE)
        for block_group in (
            block_starts[i : i + 16] for i in range(0, len(block_starts), 16)
        ):
            block_sites = [
                _find_block_sites(data, offsets, start, window, anchor)
                for start in block_group
            ]
            hashes, site_starts, window_counts, is_repeated = map(
                np.concatenate, zip(*block_sites)
            )
            rows = np.searchsorted(offsets, site_starts, "right") - 1
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "anchor": hashes.view(np.int64),
                    "first": (site_starts - offsets[rows]).astype(np.int32),
                    "windows": window_counts.astype(np.int32),
                    "again": is_repeated | (batch["copies"].to_numpy()[rows] > 1),
                }
            )


def _find_block_sites(
    data: np.ndarray, offsets: np.ndarray, start: int, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    hashes = _rolling_hashes(
        data[start : start + _HASH_BATCH_SIZE + window - 1], anchor
    )
    minimizers = _sliding_argmin(hashes, window - anchor + 1)
    low, high = np.searchsorted(
        offsets, [start + 1, start + len(minimizers) + window - 1]
    )
    boundary_windows = expand_ranges(
        offsets[low:high] - start - window + 1, np.full(high - low, window - 1)
    )
    minimizers[
        boundary_windows[(boundary_windows >= 0) & (boundary_windows < len(minimizers))]
    ] = -1

    runs = run_offsets(minimizers)
    positions = minimizers[runs[:-1]]
    sites = run_offsets(
        hashes[positions],
        positions < 0,
        np.searchsorted(offsets, start + runs[:-1], "right"),
    )
    positions, is_valid = positions[sites[:-1]], positions[sites[:-1]] >= 0
    columns = (
        hashes[positions],
        start + runs[sites[:-1]],
        np.diff(runs[sites]),
        np.diff(sites) > 1,
    )
    return tuple(column[is_valid] for column in columns)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by repeatedly combining the hashes of shorter substrings."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < length:
        step = min(covered, length - covered)
        mixed = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * covered)
        mixed ^= mixed >> 32
        mixed += hashes[step:]
        hashes, covered = mixed, covered + step
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes, comparing only the high bits."""
    minima = (hashes >> 33 << 32).view(np.int64) | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0xFFFFFFFF


def _build_passages(
    batches: Iterable[pa.RecordBatch], window: int, most: int
) -> Iterator[pa.RecordBatch]:
    """Merge each text's adjacent sites that share a route into passages of up to ``most`` windows."""
    for batch in batches:
        sites, rows = (
            batch["sites"].flatten(),
            batch["sites"].value_parent_indices().to_numpy(),
        )
        site_starts, window_counts, routes = (
            sites.field(name).to_numpy() for name in ("first", "windows", "route")
        )
        runs = run_offsets(
            rows,
            routes,
            np.cumsum(site_starts != np.roll(site_starts + window_counts, 1)),
        )
        data, offsets = flatten_to_bytes(batch["data"])
        site_indices, starts, passages = [], [], []
        for site_index, end in zip(
            runs[:-1].tolist(), (site_starts + window_counts)[runs[1:] - 1].tolist()
        ):
            text = data[offsets[rows[site_index]] :]
            for start in range(site_starts[site_index], end, most):
                site_indices.append(site_index)
                starts.append(start)
                passages.append(
                    text[start : min(start + most, end) + window - 1].tobytes()
                )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows[site_indices]),
                "copies": batch["copies"].take(rows[site_indices]).cast(pa.int64()),
                "route": routes[site_indices],
                "offset": pa.array(starts, pa.int64()),
                "data": pa.array(passages, pa.binary()),
            }
        )


def _split_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split passages where a long anchor changes, so near-duplicates share boundaries. Each window is in one piece."""
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["data"])
        indexed_batch = pa.record_batch(
            {
                "key": np.arange(len(batch)),
                "copies": batch["copies"],
                "data": batch["data"],
            }
        )
        for sites in _find_anchor_sites(
            [indexed_batch], window, window - min(_PIECE_WINDOWS - 1, window // 2)
        ):
            rows, site_starts, window_counts = (
                sites[name].to_numpy() for name in ("key", "first", "windows")
            )
            byte_ranges = zip(
                (offsets[rows] + site_starts).tolist(),
                (window_counts + window - 1).tolist(),
            )
            yield pa.record_batch(
                {
                    "digest": batch["key"].take(rows),
                    "copies": batch["copies"].take(rows),
                    "offset": site_starts.astype(np.int64),
                    "data": pa.array(
                        [
                            data[start : start + size].tobytes()
                            for start, size in byte_ranges
                        ],
                        pa.binary(),
                    ),
                }
            )


def _mark_matches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index complete shards and yield the spans of each passage covered by a match of at least ``window`` bytes."""
    for shards in rebatch_by_group(batches, "route", "data", _INDEX_BYTES):
        duplicate_rows = np.flatnonzero(shards["copies"].to_numpy() > 1)
        data, offsets = flatten_to_bytes(
            shards["data"].take(np.append(np.arange(len(shards)), duplicate_rows))
        )
        text = np.insert(data, offsets[1:], TERMINATOR)
        offsets = offsets + np.arange(len(offsets))
        statistics = RunLengthIndex.build(text).matching_statistics(text)
        is_duplicate = np.concatenate([lengths >= window for lengths in statistics])[
            : offsets[len(shards)]
        ]
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "digest": shards["digest"].combine_chunks().take(rows),
                "start": starts - offsets[rows],
                "end": stops - offsets[rows] + window - 1,
            }
        )


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    merged_spans, kept_bytes = [], []
    for start, end, spans in zip(offsets, offsets[1:], sorted_spans.to_pylist()):
        merged: list[dict[str, int]] = []
        for span in spans or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        text, bounds = data[start:end], [
            0,
            *(bound for span in merged for bound in span.values()),
            None,
        ]
        merged_spans.append(merged)
        kept_bytes.append(
            b"".join(text[low:high] for low, high in zip(bounds[::2], bounds[1::2]))
        )
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = (
        pa.array(np.diff(offsets)),
        pa.array(merged_spans, span_type),
        pa.array(kept_bytes, pa.binary()),
    )
    return pa.StructArray.from_arrays(
        fields, ["n_bytes", "removed_spans", "kept_bytes"]
    )
