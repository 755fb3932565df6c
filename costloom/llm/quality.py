"""Quality rules with adaptive thresholds per language and source, implemented entirely in Spark SQL functions.

Each signal gets a quantile sketch per language and source. A document is rejected if a signal falls outside a Tukey
fence, set at a multiple of the interquartile range (IQR) beyond its group's quartiles. Unlike a fixed percentile
cutoff, a fence rejects nothing in a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from costloom.llm import quantile_sketch
from costloom.llm.frames import WORD_PATTERN, let, row_key, stored, exclude_by_keys

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_GROUP_COLUMNS = ("lang", "source")
_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics. ``least_spread`` is a floor on the group's IQR, which is often 0."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    bad_when_low: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, bad_when_low=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.07),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.15),
)


def assess_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    fence: float = 3.0,
    min_group_size: int = 100,
) -> DataFrame:
    """Return the quality metrics, ``base_failed``, ``failed_signals`` and ``kept`` for each row of ``docs``.

    Documents that are too short or too repetitive fail the base rules and are excluded from threshold estimation.
    A group with fewer than ``min_group_size`` remaining documents falls back to the merged sketch for its language,
    then to the corpus-wide sketch.

    Null and empty texts have no words and fail; texts are never truncated. A null ``lang`` or ``source`` forms its
    own group, a value exactly on a fence passes, and duplicate rows are all counted. Columns other than
    ``doc_id, text, lang, source`` are ignored. Empty input returns no rows.
    """
    metrics = stored(measure(docs), "quality-measures")
    thresholds = stored(
        compute_thresholds(metrics, signals, fence, min_group_size),
        "quality-thresholds",
    )
    estimated_bytes = (
        thresholds.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    thresholds = (
        broadcast(thresholds) if estimated_bytes <= _BROADCAST_BYTES else thresholds
    )

    def check_signal(signal: QualitySignal) -> Column:
        value = _signal_value(signal)
        bounds = col("limits")[signal.name]
        return when(
            (value > bounds["high"]) | ((value < bounds["low"]) & signal.bad_when_low),
            signal.name,
        )

    joined = metrics.withColumn("group", struct(*_GROUP_COLUMNS)).join(
        thresholds, "group", "left"
    )
    assessed = joined.withColumn(
        "failed_signals", array_compact(array(*map(check_signal, signals)))
    )
    return assessed.withColumn(
        "kept", ~col("base_failed") & (size("failed_signals") == 0)
    ).drop("group", "limits")


def filter_by_quality(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that pass ``assess_quality`` with the same arguments, preserving all columns."""
    rejected = assess_quality(docs, **kwargs).filter(~col("kept"))
    return exclude_by_keys(docs, rejected.select("key"))


def measure(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality signals, in one pass over each text and without a shuffle."""
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Lowercase letters and whitespace make up most of a text. Stripping them speeds up the other character counts.
    stripped_text = regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")
    tokenized = docs.select(
        row_key().alias("key"),
        "doc_id",
        *_GROUP_COLUMNS,
        words.alias("words"),
        lines.alias("lines"),
        stripped_text.alias("marks")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": length(regexp_replace("marks", "[^#*$%&|<>]+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": length(regexp_replace("marks", r"\P{Lu}+", "")),
        "n_non_letters": length(regexp_replace("marks", r"[\p{L}\p{M}]+", "")),
    }
    metrics = tokenized.select(
        "key",
        "doc_id",
        *_GROUP_COLUMNS,
        *(n.cast("long").alias(name) for name, n in counts.items())
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def compute_thresholds(
    metrics: DataFrame,
    signals: Sequence[QualitySignal],
    fence: float,
    min_group_size: int,
) -> DataFrame:
    """Return one row per language and source ``group``, with ``limits`` mapping each signal to ``low`` and ``high``."""
    values = create_map(
        *(
            part
            for signal in signals
            for part in (lit(signal.name), _signal_value(signal))
        )
    )
    observations = metrics.filter(~col("base_failed")).select(
        *_GROUP_COLUMNS, explode(values).alias("signal", "value")
    )
    sketches = stored(
        quantile_sketch.build_sketch(
            observations, [*_GROUP_COLUMNS, "signal"], "value"
        ),
        "quality-sketches",
    )

    def compute_bounds(group_cols: Sequence[str], output_col: str) -> DataFrame:
        keys = [*group_cols, "signal"]
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        min_iqr = create_map(
            *(
                lit(part)
                for signal in signals
                for part in (signal.name, signal.least_spread)
            )
        )
        margin = fence * greatest(col("q3") - col("q1"), min_iqr[col("signal")])
        bounds = struct(
            (col("q1") - margin).alias("low"), (col("q3") + margin).alias("high")
        )
        has_enough_samples = col("weight") >= (min_group_size if group_cols else 0)
        return quartiles.select(
            struct(*keys).alias("scope"),
            when(has_enough_samples, bounds).alias(output_col),
        )

    def join_fallback_bounds(df: DataFrame, fallback_bounds: DataFrame) -> DataFrame:
        keys = fallback_bounds.schema["scope"].dataType.names
        return df.withColumn("scope", struct(*keys)).join(fallback_bounds, "scope")

    group_bounds = compute_bounds(_GROUP_COLUMNS, "own").select("scope.*", "own")
    all_bounds = reduce(
        join_fallback_bounds,
        [compute_bounds(["lang"], "language"), compute_bounds([], "corpus")],
        group_bounds,
    )
    entry = struct("signal", coalesce("own", "language", "corpus"))
    by_group = all_bounds.groupBy(struct(*_GROUP_COLUMNS).alias("group"))
    return by_group.agg(map_from_entries(collect_list(entry)).alias("limits"))


def _signal_value(signal: QualitySignal) -> Column:
    return try_divide(signal.numerator, signal.denominator)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting the trigrams makes duplicates adjacent."""

    def build_trigram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, 3)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def get_duplicate_starts(current: Column, index: Column) -> Column:
            previous = get(trigrams, index - 1)
            return when(
                current["words"] == previous["words"],
                array(current["start"], previous["start"]),
            )

        starts = flatten(array_compact(transform(trigrams, get_duplicate_starts)))
        return size(
            array_distinct(
                flatten(transform(starts, lambda start: sequence(start, start + 2)))
            )
        )

    trigrams = sort_array(transform(sequence(lit(1), size(words) - 2), build_trigram))
    return when(size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)
