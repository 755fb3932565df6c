"""Tests for JSON record parsing. The corrupted records are synthetic test data."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from costloom.functions.json_values import is_object, is_well_formed
from costloom.operators.curation import build_fact
from costloom.operators.record_fields import with_typed_fields
from costloom.operators.records import to_cost_records
from costloom.queries.curated import whole_dollar_fact
from costloom.schemas import LINE_ITEMS
from costloom.sources import json_files
from costloom.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.odd_tables import EDGE_CASE_RECORDS
from tests.rows import (
    frame,
    make_line_item,
    make_raw_df,
    make_raw_row,
    values,
    write_tables,
)

PLAIN_RECORD = (
    '{"usage_date":"2026-01-15","account_id":"a","service":"s3","usage_qty":10.5,"unit":"gb",'
    '"cost_usd":-0.25,"tags":{"team":"t","env":"e","app":"p","owner":"o"},"note":true}'
)


def make_raw_df_from_texts(spark, texts):
    return make_raw_df(
        spark,
        *(
            make_raw_row(text, file_row=row_number)
            for row_number, text in enumerate(texts)
        ),
    )


def parse_field_variants(spark, field_name, json_literals):
    raw_df = make_raw_df_from_texts(
        spark, [f'{{"{field_name}":{literal}}}' for literal in json_literals]
    )
    return dict(
        zip(
            json_literals,
            values(
                with_typed_fields(raw_df, field_name).orderBy("file_row"), field_name
            ),
        )
    )


def generate_corrupted_records(valid_json: str = PLAIN_RECORD) -> list[str | None]:
    """Return `valid_json`, fixed edge cases, and fuzzed copies of `valid_json` with one or two small edits."""
    rng = Random(3)
    texts = [valid_json, *EDGE_CASE_RECORDS, None, ""]
    insertions = [
        *'",:{}[]\\ \t0-x',
        "",
        '"team":"t",',
        ',"unit":"gb"',
        ',"note":1',
        ',"tags":{}',
        "null",
    ]
    for _ in range(6000):
        text = valid_json
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(insertions)
                + text[position + rng.choice([0, 0, 1, 1, 12]) :]
            )
        texts.append(text)
    return texts


def test_corrupted_record_fields_match_reference_parser(spark):
    for row in with_typed_fields(
        make_raw_df_from_texts(spark, generate_corrupted_records()), *LINE_ITEMS.names
    ).collect():
        assert {
            name: row[name] for name in LINE_ITEMS.names
        } == brute_force.parse_line_item(row.raw_json), row.raw_json


def test_json_validation_matches_reference_parser(spark):
    json_col = col("raw_json")
    validation_df = make_raw_df_from_texts(spark, generate_corrupted_records()).select(
        json_col, is_well_formed(json_col), is_object(json_col)
    )
    for record, is_valid_json, is_json_object in validation_df.collect():
        parsed = brute_force.parse(record)
        assert (is_valid_json, is_json_object) == (
            parsed is not brute_force.MALFORMED,
            isinstance(parsed, dict),
        ), record


@pytest.mark.parametrize("chars_at_once", [1, 7, 1 << 20])
def test_corrupted_array_splitting_matches_reference_parser_across_chunk_sizes(
    monkeypatch, chars_at_once
):
    monkeypatch.setattr(json_files, "_CHARS_AT_ONCE", chars_at_once)
    valid_json = '[{"a":"},{\\"\\ud83d\\ude80 and a longer text","b":{"c":[1]}},\n -12.5e+3 ,true,{}]'
    for text in filter(None, generate_corrupted_records(valid_json)):
        records = json_files.read_records(text.encode(), multiline=True)
        assert list(map(brute_force.parse, records)) == list(
            brute_force.parse_file_records(text, True)
        ), text
        try:
            autodetected_records = list(
                map(brute_force.parse, json_files.read_records(text.encode()))
            )
        except json_files.UnreadableFile:
            autodetected_records = None
        assert autodetected_records == brute_force.parse_content_records(
            text.encode()
        ), text


def test_large_mixed_array_preserves_record_text_verbatim():
    edge_cases = [
        "null",
        "[[1]]",
        '{"a":1e400,"b":12345678901234567890,"resource_id":1.0,"c":{"d":{"e":{}}}}',
    ]
    records = [
        '{"z": 1.0, "a": 1.23456789012345678e11}',
        PLAIN_RECORD,
        '{"a":"' + "\\n" * 50 + '"}',
        *edge_cases,
    ] * 5000
    assert (
        list(json_files.read_records(("[\n" + ",\n".join(records) + "\n]").encode()))
        == records
    )


def test_amounts_preserve_precision_and_round_half_away_from_zero(spark):
    expected = {
        "999999999999.999999": Decimal("999999999999.999999"),
        " 123456789012.1234565": Decimal("123456789012.123457"),
        "-0.0000005": Decimal("-0.000001"),
        '"1.25"': Decimal("1.25"),
        "25E-1": Decimal("2.5"),
        "1.23456789012345678e11": Decimal("123456789012.345678"),
        '"1.23456789012345678e11"': Decimal("123456789012.345678"),
        "9.99999999999999999e11": Decimal("999999999999.999999"),
        "9.999999999999999995e11": None,
        "0.0000004" + "9" * 40: 0,
        " 0.0000004" + "9" * 40: 0,
        "1e-999999999": 0,
        "1e999999999": None,
        '"1e-999999999"': 0,
        '"0e50"': 0,
        "999999999999.9999995": None,
        '"1e999999999"': None,
        '"01"': None,
        '".5"': None,
        '"1d"': None,
    }
    assert parse_field_variants(spark, "cost_usd", expected) == expected


def test_date_parsing_requires_full_format_match_and_valid_date(spark):
    expected = {
        '"2024-02-29"': date(2024, 2, 29),
        '"02/29/2024"': date(2024, 2, 29),
        '"29-FEB-2024"': date(2024, 2, 29),
        '"02/29/2026"': None,
        '"31-Apr-2026"': None,
        '"15-January-2026"': None,
        '"2026-01-15T00:00"': None,
        '"0000-01-01"': None,
    }
    assert parse_field_variants(spark, "usage_date", expected) == expected


def test_whole_dollar_fact_rounds_source_amounts_only_once(spark, tmp_path):
    costs = ["2.5", "-2.5", "0.4999996"]
    data_dir = write_tables(
        tmp_path,
        cost_raw=[
            make_raw_row(f'{{"usage_qty":1.5,"cost_usd":{cost}}}') for cost in costs
        ],
    )
    assert sorted(
        values(whole_dollar_fact(spark, data_dir), "cost_usd", "usage_qty")
    ) == [(-3, 2), (0, 2), (3, 2)]


def test_line_items_round_trip_through_json(spark, odd_dir):
    lines = read_table(spark, odd_dir, "cost_lines").select(*LINE_ITEMS.names)
    raw_df = to_cost_records(lines).select(col("cost_record").alias("raw_json"))
    assert_same_rows(
        with_typed_fields(raw_df, *LINE_ITEMS.names)
        .select(*LINE_ITEMS.names)
        .collect(),
        lines.collect(),
    )


def test_serialization_uses_only_required_json_escapes(spark):
    lines = frame(
        spark,
        [
            make_line_item(None, 0, app='\x1f\n"\\/é\x7f\U0001f680'),
            make_line_item(None, None),
        ],
    )
    assert values(to_cost_records(lines), "cost_record") == [
        '{"cost_usd":0.000000,"tags":{"app":"\\u001F\\n\\"\\\\/é\x7f\U0001f680"}}',
        '{"tags":{}}',
    ]


def test_build_fact_retains_duplicate_and_malformed_records(spark):
    assert (
        build_fact(
            make_raw_df_from_texts(spark, [PLAIN_RECORD, PLAIN_RECORD, "junk", None])
        ).count()
        == 4
    )
