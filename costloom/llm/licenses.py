"""Licence detection using the Dice coefficient over word bigrams. Uses only Spark SQL functions, with no shuffle.

A licence is usually a small part of a document, so each sentence, line and paragraph is scored as well as the full
text. Two sets of sizes ``a`` and ``b`` with ``c`` bigrams in common score ``2c / (a + b)``. Since ``c`` is at most
the smaller size, a passage is compared only with templates of a similar size. Each template also has prefilter
words, at least one of which must appear in a match; texts with none of them are not split into passages. Neither
filter introduces false negatives.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    concat,
    concat_ws,
    exists,
    from_json,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from costloom.llm.frames import let
from costloom.llm.license_templates import TEMPLATES, LicenseTemplate

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Treat any line without letters or digits as a paragraph break, so that empty comment lines count too.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s"
# Notices such as "Copyright 2020 Some Name." vary between files and are not part of the licence text.
_COPYRIGHT_PATTERN = (
    r"(?im)^[^\p{L}\p{N}\n©(]*+(?:copyright|\(c\)|©)(?:[ :]|\(c\)|©)*+\d{4}[^\n.]*+"
)
_CATALOGUE_SCHEMA = (
    "array<struct<license: string, family: string, bigrams: array<string>>>"
)
_MATCHES_SCHEMA = (
    "array<struct<license: string, family: string, dice: double, passage: string>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """Set ``licenses`` to the licences detected in each text, as ``license, family, dice, passage`` structs.

    Texts and templates are normalised the same way: copyright notices are stripped, words are lowercased
    alphanumeric runs, and 'licence' becomes 'license'. Each passage matches its highest-scoring template if the score
    is at least ``min_percent``. Each licence is listed once, with the passage that shares the most bigrams with its
    template. The list is sorted by that overlap, so a grant ranks above boilerplate such as 'All rights reserved'.
    Ties are broken by higher score, then alphabetically by licence name.

    Null, empty and single-word texts have no licences, and long texts are never truncated. Rows are processed
    independently, so duplicates are preserved. Other columns pass through.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    entries = _build_catalogue(docs.sparkSession, templates)
    catalogue = from_json(lit(json.dumps(entries)), _CATALOGUE_SCHEMA)
    vocabulary = sorted(
        {
            word
            for entry in entries
            for bigram in entry["bigrams"]
            for word in bigram.split(" ")
        }
    )
    prefilter_words = sorted(
        {
            word
            for entry in entries
            for word in _select_prefilter_words(entry["bigrams"], min_percent)
        }
    )

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return 200 * overlap.cast("long") >= min_percent * (
            size.cast("long") + other_size
        )

    def find_best_match(passage: Column, bigrams: Column) -> Column:
        def passes_size_filter(entry: Column) -> Column:
            sizes = F.size(bigrams), F.size(entry["bigrams"])
            return meets_threshold(least(*sizes), *sizes)

        def score_template(entry: Column) -> Column:
            def build_match(overlap: Column) -> Column:
                sizes = F.size(bigrams), F.size(entry["bigrams"])
                candidate = _ranked_match(
                    2 * overlap / (sizes[0] + sizes[1]), overlap, entry, passage
                )
                return when(meets_threshold(overlap, *sizes), candidate)

            return let(F.size(array_intersect(bigrams, entry["bigrams"])), build_match)

        return array_min(
            transform(F.filter(catalogue, passes_size_filter), score_template)
        )["match"]

    def match_passage(passage: Column) -> Column:
        def prefilter_and_match(words: Column, distinct_words: Column) -> Column:
            # Every out-of-vocabulary word, unless it is last, starts a bigram that is in no template. With too many
            # of them no template can meet the threshold, which filters out ordinary prose before building bigrams.
            min_oov_bigrams = (
                F.size(F.filter(distinct_words, lambda word: ~word.isin(vocabulary)))
                - 1
            )
            max_overlap = F.size(words) - 1 - min_oov_bigrams
            is_candidate = let(
                max_overlap,
                lambda overlap: meets_threshold(overlap, F.size(words) - 1, overlap),
            )
            return when(
                is_candidate,
                let(_bigrams(words), lambda bigrams: find_best_match(passage, bigrams)),
            )

        return let(
            _words(passage),
            lambda words: prefilter_and_match(words, array_distinct(words)),
        )

    text = coalesce("text", lit(""))
    splits = (
        split(text, delimiter)
        for delimiter in (_SENTENCE_BREAK_PATTERN, "\n", _PARAGRAPH_BREAK_PATTERN)
    )
    may_match = exists(_extract_words(text), lambda word: word.isin(prefilter_words))
    passages = when(may_match, array_distinct(concat(*splits, array(text)))).otherwise(
        array()
    )
    ranked = sort_array(array_compact(transform(passages, match_passage)))
    return docs.withColumn(
        "licenses", let(ranked, _best_match_per_license).cast(_MATCHES_SCHEMA)
    )


def _build_catalogue(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Compute each template's bigrams with the same Spark expressions used for document texts."""
    texts = lit([template.text for template in templates]).cast("array<string>")
    (all_bigrams,) = (
        spark.range(1)
        .select(transform(texts, lambda text: let(_words(text), _bigrams)))
        .first()
    )
    return [
        {"license": template.license, "family": template.family, "bigrams": bigrams}
        for template, bigrams in zip(templates, all_bigrams)
        if bigrams
    ]


def _select_prefilter_words(bigrams: Sequence[str], min_percent: int) -> Iterator[str]:
    """Yield a template's longest words until the bigrams containing none of them cannot reach ``min_percent``."""
    remaining = [bigram.split(" ") for bigram in bigrams]
    while 200 * len(remaining) >= min_percent * (len(remaining) + len(bigrams)):
        longest = max(chain.from_iterable(remaining), key=len)
        remaining = [pair for pair in remaining if longest not in pair]
        yield longest


def _words(passage: Column) -> Column:
    return _extract_words(regexp_replace(passage, _COPYRIGHT_PATTERN, ""))


def _extract_words(text: Column) -> Column:
    normalised = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalised, lit(_WORD_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return array_distinct(
        transform(next_words, lambda word, index: concat_ws(" ", words[index], word))
    )


def _ranked_match(
    dice: Column, overlap: Column, entry: Column, passage: Column
) -> Column:
    """Build a sortable struct that ranks templates per passage; its nested ``match`` ranks passages per text."""
    rank = (-dice).alias("rank")
    license_fields = (entry[name].alias(name) for name in ("license", "family"))
    return struct(
        rank,
        struct(
            (-overlap).alias("extent"), rank, *license_fields, passage.alias("passage")
        ).alias("match"),
    )


def _best_match_per_license(ranked: Column) -> Column:
    best_matches = F.filter(
        ranked,
        lambda match, index: array_position(ranked["license"], match["license"])
        == index + 1,
    )
    return transform(
        best_matches,
        lambda best: struct(
            best["license"], best["family"], -best["rank"], best["passage"]
        ),
    )
