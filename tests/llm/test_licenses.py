"""Tests for license detection. The copyright notices here are synthetic."""

import re
import textwrap
from itertools import pairwise

import pytest

from costloom.llm import queries
from costloom.llm.license_templates import TEMPLATES, LicenseTemplate
from costloom.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.rows import values


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def brute_force_license_matches(
    text, templates=tuple((template, bigrams(template.text)) for template in TEMPLATES)
):
    """Return each license's longest match, scoring all templates on every sentence, line, paragraph and the full text."""
    matches, dice_by_license = [], {}
    for segment_bigrams in map(
        bigrams,
        {
            *re.split(r"[.!?]\s", text),
            *text.split("\n"),
            *re.split(r"\n[^\w\n]*\n", text),
            text,
        },
    ):
        overlaps = (
            (
                len(segment_bigrams & candidate_bigrams),
                len(segment_bigrams) + len(candidate_bigrams),
                candidate.license,
            )
            for candidate, candidate_bigrams in templates
        )
        neg_dice, neg_overlap, name = min(
            (-2 * overlap / total_size, -overlap, name)
            for overlap, total_size, name in overlaps
        )
        if -neg_dice >= 0.8:
            matches.append((neg_overlap, neg_dice, name))
    for _, neg_dice, name in sorted(matches):
        dice_by_license.setdefault(name, -neg_dice)
    return list(dice_by_license.items())


def detect_license_matches(spark, texts, **options):
    result_df = scan_licenses(make_documents_df(spark, texts), **options).orderBy(
        "doc_id"
    )
    return [
        [(match.license, match.dice) for match in matches]
        for matches in values(result_df, "licenses")
    ]


def test_pruning_preserves_all_matches(spark):
    template_texts = [template.text for template in TEMPLATES]
    edited_texts = [
        replace_random_words(text, seed, min(seed, len(text.split(" "))))
        for text in template_texts
        for seed in range(4)
    ]
    texts = [
        *edited_texts,
        *(
            f"{generate_text(1, 20)}\n\n{text} {generate_text(2, 2)}\n\n{TEMPLATES[0].text}"
            for text in edited_texts[::3]
        ),
    ]
    assert detect_license_matches(spark, texts + EDGE_CASE_TEXTS) == [
        brute_force_license_matches(text or "") for text in texts + EDGE_CASE_TEXTS
    ]


def test_each_template_matches_its_own_license(spark):
    top_matches = [
        matches[0]
        for matches in detect_license_matches(
            spark, [template.text for template in TEMPLATES]
        )
    ]
    assert top_matches == [(template.license, 1.0) for template in TEMPLATES]


def test_ignores_wrapping_comment_markers_case_spelling_and_copyright_notices(spark):
    header = next(
        template.text
        for template in reversed(TEMPLATES)
        if template.license == "GPL-2.0"
    )
    comment = textwrap.indent(
        textwrap.fill(header.upper().replace("LICENSE", "LICENCE"), 40), " * "
    )
    source = (
        f"/* Copyright (C) 2019 Some One\n{comment}\n */\n{generate_text(1, 50_000)}"
    )
    assert detect_license_matches(
        spark, [source, "© 2021 Example Ltd. All rights reserved."]
    ) == [
        [("GPL-2.0", 1.0)],
        [("LicenseRef-All-Rights-Reserved", 1.0)],
    ]


def test_full_license_outranks_boilerplate_and_clause_shared_with_shorter_license(
    spark,
):
    def get_longest_template(name):
        return max(
            (template.text for template in TEMPLATES if template.license == name),
            key=len,
        )

    notice = "Copyright 2021 Example Ltd. All rights reserved."
    bsd_text = re.sub(r" (?=\d\. )", "\n\n", get_longest_template("BSD-3-Clause"))
    actual = detect_license_matches(
        spark,
        [
            f"{notice}\n\n{replace_random_words(get_longest_template('MIT'), 1, 1)}",
            f"{notice}\n\n{bsd_text}",
        ],
    )
    assert [matches[0][0] for matches in actual] == ["MIT", "BSD-3-Clause"]


def test_detects_inline_notices_and_spdx_identifiers(spark):
    expected_by_text = {
        f"{generate_text(1, 40, 40)} Released under the MIT License. {generate_text(2, 40, 40)}": [
            ("MIT", 1.0)
        ],
        f"// SPDX-License-Identifier: Apache-2.0\n{generate_text(3, 40)}": [
            ("Apache-2.0", 1.0)
        ],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": [
            ("GPL-2.0", 2 * 5 / (5 + 7))
        ],
        "Licensed under the GNU Lesser General Public License, version 2.1": [
            ("LGPL-2.1", 1.0)
        ],
        "# SPDX-License-Identifier: Unheard": [],
    }
    assert detect_license_matches(spark, list(expected_by_text)) == list(
        expected_by_text.values()
    )


def test_custom_templates_give_expected_score_and_tie_break(spark):
    templates = [
        LicenseTemplate("Z", "reserved", "a b c d e"),
        LicenseTemplate("Y", "reserved", "a b c d f"),
        LicenseTemplate("X", "", ""),
    ]
    assert detect_license_matches(
        spark, ["a b c d x", "a b c x"], templates=templates, min_percent=75
    ) == [[("Y", 0.75)], []]
    assert detect_license_matches(spark, ["a b"], templates=[]) == [[]]


def test_query_matches_brute_force(spark, medium_dir):
    expected = {
        doc_id: brute_force_license_matches(text)
        for doc_id, text in read_column_by_id(medium_dir).items()
    }
    rows = queries.license_scan(spark, medium_dir).collect()
    assert {row.doc_id: row.all_licenses for row in rows} == {
        key: list(dict(matches)) for key, matches in expected.items()
    }
    assert [row.dice for row in sorted(rows) if row.license] == pytest.approx(
        [x[0][1] for x in expected.values() if x]
    )
    assert len({row.license for row in rows}) > 3
