"""Deduplicate repeated runs of lines with content-defined chunking. Uses only Spark SQL functions.

A rolling hash is computed over the line hashes, and a chunk ends at each local minimum. Boundaries depend only on
nearby lines, so inserting text before a duplicated passage does not shift the chunks inside it. Chunks have at
least two lines and three on average.

Short passages and the ends of long ones rarely fill a chunk, so every pair of consecutive non-blank lines is also
checked. Pairs overlap, so they cover any duplicated passage from its first to its last non-blank line.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from costloom.llm.frames import (
    WORD_PATTERN,
    let,
    hint_shuffle_hash,
    row_key,
    stored,
    join_findings,
)


def remove_repeated_chunks(
    docs: DataFrame, window_lines: int = 2, with_counts: bool = True
) -> DataFrame:
    """Remove from ``text`` every chunk and line pair that occurs earlier in the corpus.

    Earlier means a lower ``doc_id`` (nulls first), then entirely on preceding lines. Fingerprints only select
    candidates; lines are removed only on an exact byte match. A non-blank line is kept at its first occurrence and
    wherever it repeats without a neighbouring line. Lines are split on line feeds. ``with_counts`` also sets
    ``n_lines``, ``n_removed_lines`` and ``n_removed_chunks``, the number of contiguous ranges removed. Other columns
    pass through.

    No rows are dropped. Null and empty texts are unchanged, a null text has zero lines, and long texts are never
    truncated. Rows with the same ``doc_id`` and ``text`` are treated as one document and get the same result.
    """
    # The spans cover each line three times in total, so drop their text and join it back only for candidates.
    spans = stored(
        line_chunks(docs, window_lines).unionByName(line_pairs(docs)).drop("chunk"),
        "line-spans",
    )
    counts = spans.groupBy("fingerprint").count()
    repeated = stored(
        counts.filter(col("count") > 1).select("fingerprint"), "repeated-chunks"
    )
    candidates = stored(
        _join_chunk_text(
            spans.join(hint_shuffle_hash(repeated), "fingerprint", "semi"), docs
        ),
        "suspect-chunks",
    )

    start, end = (
        struct("key", col(name).alias("line")) for name in ("first_line", "end_line")
    )
    dedup_keys = ["fingerprint", "chunk"]
    originals = stored(
        candidates.groupBy(*dedup_keys).agg(F.min(end).alias("original_end")),
        "original-chunks",
    )
    duplicates = candidates.join(originals, dedup_keys).filter(
        start >= col("original_end")
    )
    lines = duplicates.select(
        "key", explode(sequence("first_line", col("end_line") - 1)).alias("line")
    )
    removals = lines.groupBy("key").agg(
        sort_array(collect_set("line")).alias("finding")
    )

    def build_columns(removed_lines: Column) -> dict[str, Column]:
        return {"text": _remove_line_ranges(removed_lines)} | (
            _removal_counts(removed_lines) if with_counts else {}
        )

    return join_findings(docs, stored(removals, "chunk-cuts"), build_columns)


def line_chunks(docs: DataFrame, window_lines: int = 2) -> DataFrame:
    """Return multi-line chunks as ``key``, ``first_line``, ``end_line`` (exclusive), ``chunk`` and ``fingerprint``."""
    return _build_spans(docs, "chunk", lambda lines: _chunk_ranges(lines, window_lines))


def line_pairs(docs: DataFrame) -> DataFrame:
    """Return consecutive non-blank line pairs, including blank lines between them, in the ``line_chunks`` schema."""
    return _build_spans(docs, "pair", _pairs)


def _build_spans(
    docs: DataFrame, kind: str, build_ranges: Callable[[Column], Column]
) -> DataFrame:
    spans = let(
        split("text", "\n"), lambda lines: _add_chunk_field(lines, build_ranges(lines))
    )
    rows = docs.select(row_key().alias("key"), "text").select("key", inline(spans))
    # Hash the kind too, or every two-line chunk would become a candidate by matching the pair at the same position.
    return rows.withColumn("fingerprint", xxhash64(lit(kind), "chunk"))


def _join_chunk_text(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``chunk`` text to each span. Each document is joined and split once, regardless of its span count."""
    parts = collect_set(struct("first_line", "end_line", "fingerprint")).alias("parts")
    spans_by_doc = stored(spans.groupBy("key").agg(parts), "suspect-spans")
    texts = docs.select(row_key().alias("key"), "text").join(
        hint_shuffle_hash(spans_by_doc), "key"
    )
    return texts.select(
        "key",
        inline(
            let(
                split("text", "\n"), lambda lines: _add_chunk_field(lines, col("parts"))
            )
        ),
    )


def _add_chunk_field(lines: Column, ranges: Column) -> Column:
    return transform(
        ranges,
        lambda part: part.withField(
            "chunk", array_join(_slice_lines(lines, part), "\n")
        ),
    )


def _pairs(lines: Column) -> Column:
    def pair_consecutive(non_blank: Column) -> Column:
        return transform(
            F.slice(non_blank, 2, size(non_blank)),
            lambda last, index: _line_range(non_blank[index], last + 1),
        )

    return let(
        array_compact(
            transform(lines, lambda line, index: when(line.rlike(WORD_PATTERN), index))
        ),
        pair_consecutive,
    )


def _chunk_ranges(lines: Column, window_lines: int) -> Column:
    def build_ranges(bounds: Column) -> Column:
        ranges = transform(
            F.slice(bounds, 2, size(bounds)),
            lambda end, index: _line_range(bounds[index], end),
        )
        return F.filter(
            ranges,
            lambda part: size(
                F.filter(_slice_lines(lines, part), lambda x: x.rlike(WORD_PATTERN))
            )
            > 1,
        )

    return let(
        let(_rolling_hashes(lines, window_lines), _chunk_boundaries), build_ranges
    )


def _rolling_hashes(lines: Column, window_lines: int) -> Column:
    """Compute a cyclic polynomial hash per line: the XOR of the window's line hashes, each rotated based on its lag."""

    def rotate_hash(hashes: Column, index: Column, lag: int) -> Column:
        value = coalesce(get(hashes, index - lag), lit(0))
        bits = 21 * lag % 64
        return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))

    def hash_window(hashes: Column, index: Column) -> Column:
        terms = (rotate_hash(hashes, index, lag) for lag in range(window_lines))
        return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

    line_hashes = transform(lines, lambda line: xxhash64(line))
    return let(
        line_hashes,
        lambda hashes: transform(hashes, lambda _, index: hash_window(hashes, index)),
    )


def _chunk_boundaries(hashes: Column) -> Column:
    """Return the start line of each chunk, followed by the line count. No split creates a single-line chunk."""

    def find_boundary(value: Column, index: Column) -> Column:
        is_local_min = (value < get(hashes, index - 1)) & (
            value <= get(hashes, index + 1)
        )
        return when(is_local_min & (index + 2 < size(hashes)), index + 1)

    return concat(
        array(lit(0)),
        array_compact(transform(hashes, find_boundary)),
        array(size(hashes)),
    )


def _remove_line_ranges(removed_lines: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_lines
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    return when(removed_lines.isNull(), col("text")).otherwise(
        let(split("text", "\n"), rebuild_text)
    )


def _removal_counts(removed_lines: Column) -> dict[str, Column]:
    range_starts = F.filter(
        removed_lines,
        lambda line, index: ~get(removed_lines, index - 1).eqNullSafe(line - 1),
    )
    counts = {
        "n_lines": array_size(split("text", "\n")),
        "n_removed_lines": array_size(removed_lines),
        "n_removed_chunks": array_size(range_starts),
    }
    return {
        name: coalesce(count, lit(0)).cast("long") for name, count in counts.items()
    }


def _line_range(first: Column, end: Column) -> Column:
    return struct(first.alias("first_line"), end.alias("end_line"))


def _slice_lines(lines: Column, part: Column) -> Column:
    return F.slice(lines, part["first_line"] + 1, part["end_line"] - part["first_line"])
