"""Tests for the curated model and job state. The corrupted records are synthetic test data."""

from dataclasses import replace
from datetime import date
from itertools import permutations
from unittest import mock

import pytest

from costloom.errors import ValidationError
from costloom.plans import curate, job_state
from costloom.plans.current_records import CurrentRecords
from costloom.plans.retraction import retract_files
from costloom.plans.star_schema import StarSchema, publish_star_schema
from costloom.schemas import STATE
from costloom.sources.warehouse import Warehouse
from tests.rows import (
    day,
    frame,
    make_line_item,
    make_timestamp,
    make_raw_df,
    make_raw_row,
    stops_before_commit,
    values,
)


def make_cost_record(usage_day: int, cost: object, loaded: int, **lineage) -> dict:
    return make_raw_row(
        f'{{"usage_date":"{day(usage_day)}","cost_usd":{cost}}}',
        loaded=loaded,
        **lineage,
    )


@pytest.fixture
def raw(spark):
    return make_raw_df(
        spark,
        make_cost_record(0, 1, loaded=1),
        make_cost_record(1, 2, loaded=2),
        make_cost_record(0, 4, loaded=3),
    )


def read_fact_costs(warehouse):
    return sorted(values(warehouse.fact.read(), "cost_usd"))


def test_rebuild_overwrites_model(raw, warehouse):
    assert (
        curate.rebuild_model(raw, warehouse).collect()
        == curate.rebuild_model(raw, warehouse).collect()
    )
    assert read_fact_costs(warehouse) == [1, 2, 4]


def test_rebuild_reports_unparseable_amounts_with_lineage(spark, warehouse):
    curate.rebuild_model(
        make_raw_df(
            spark,
            make_cost_record(0, 1, 1),
            make_cost_record(0, '"12,50"', 1, file_row=2),
        ),
        warehouse,
    )
    faulty_df = warehouse.table(curate.FAULTY_RECORDS).read()
    assert values(faulty_df, "filename", "file_row", "faults") == [
        ("bill.json", 2, ["bad_cost"])
    ]


def test_rebuild_with_out_of_range_dates_fails_and_preserves_fact_table(
    spark, raw, warehouse
):
    curate.rebuild_model(
        make_raw_df(spark, make_cost_record(1, 7, loaded=2)),
        warehouse,
        expected_dates=(day(1), day(9)),
    )
    with pytest.raises(ValidationError, match="outside"):
        curate.rebuild_model(
            raw.union(make_raw_df(spark, make_raw_row("junk"))),
            warehouse,
            expected_dates=(day(1), day(9)),
        )
    assert read_fact_costs(warehouse) == [7]
    assert warehouse.table(curate.FAULTY_RECORDS).read().isEmpty()
    assert values(
        warehouse.table(curate.MODEL_PROFILE).read(), "fact_rows", "date_verdict"
    ) == [(1, "ok")]


def test_default_date_range_is_derived_from_load_dates(spark, raw, warehouse):
    out_of_range_df = make_raw_df(
        spark,
        *(
            make_raw_row(f'{{"usage_date":"{year}-01-01"}}', loaded=2)
            for year in (1901, 9999)
        ),
    )
    profile_df = curate.rebuild_model(raw.union(out_of_range_df), warehouse)
    date_check = values(
        profile_df, "unexpected_rows", "expected_from", "expected_to", "date_verdict"
    )
    assert date_check == [(2, day(-399), day(4), "unexpected_dates")]


def test_late_rows_on_watermark_date_are_curated_exactly_once(spark, warehouse):
    first_row = make_cost_record(0, 1, loaded=1)
    late_row = make_cost_record(0, 2, loaded=1, filename="late.json")
    for rows in (
        [first_row],
        [first_row, late_row],
        [first_row, late_row],
        [first_row, first_row, late_row, make_cost_record(0, 4, loaded=2)],
    ):
        curate.curate_increment(make_raw_df(spark, *rows), warehouse)
        assert len(read_fact_costs(warehouse)) == len(rows)
    assert (read_fact_costs(warehouse), job_state.read_watermark(warehouse)) == (
        [1, 1, 2, 4],
        day(2),
    )
    with pytest.raises(ValueError, match="not begun"):
        curate.curate_increment(
            make_raw_df(spark, first_row), warehouse, date(2999, 1, 1)
        )


def test_retraction_rewrites_only_affected_partitions_and_survives_rebuild(
    spark, warehouse
):
    def make_billing_row(filename, usage_date, cost, service):
        return make_raw_row(
            f'{{"usage_date":"{usage_date}","cost_usd":{cost},"service":"{service}"}}',
            filename,
        )

    def read_snapshot():
        services_df = warehouse.table(f"{curate.DIMENSION_FOLDER}/service").read()
        return (
            read_fact_costs(warehouse),
            values(services_df),
            {*warehouse.fact.read().inputFiles(), *services_df.inputFiles()},
        )

    good_rows = [
        make_billing_row("good", day(0), 1, "s3"),
        make_billing_row("good", day(1), 2, "s3"),
    ]
    bad_row = make_billing_row("bad", day(1), 4, "s3")
    raw_df = make_raw_df(
        spark,
        *good_rows,
        bad_row,
        make_billing_row("bad", day(2), 8, "gpu"),
        make_billing_row("bad", "undated", 16, "gpu"),
    )
    curate.rebuild_model(raw_df, warehouse)
    before = read_snapshot()
    with stops_before_commit("curated/fact"):
        retract_files(make_raw_df(spark, bad_row), warehouse)
    assert read_snapshot() == before

    retract_files(make_raw_df(spark, bad_row), warehouse)
    after = read_snapshot()
    assert after[:2] == ([1, 2], ["s3"])
    assert [f"={day(0)}/" in path for path in before[2] & after[2]] == [True]
    retract_files(make_raw_df(spark, bad_row), warehouse)
    assert read_snapshot() == after
    curate.rebuild_model(raw_df, warehouse)
    assert read_snapshot()[:2] == after[:2]


def test_incremental_runs_add_late_records_and_never_rewind_watermark(raw, warehouse):
    for cutoff_day, watermark_day, expected_costs in [
        (2, 2, [1, 2]),
        (3, 3, [1, 2, 4]),
        (3, 3, [1, 2, 4]),
        (1, 3, [1, 2, 4]),
    ]:
        curate.curate_increment(raw, warehouse, day(cutoff_day))
        assert (job_state.read_watermark(warehouse), read_fact_costs(warehouse)) == (
            day(watermark_day),
            expected_costs,
        )


@pytest.mark.parametrize("stop_at", ["curated/fact", "/state/"])
def test_incremental_run_recovers_from_crash(raw, warehouse, stop_at):
    curate.curate_increment(raw, warehouse, day(1))
    with stops_before_commit(stop_at):
        curate.curate_increment(raw, warehouse, day(2))
    assert job_state.read_watermark(warehouse) == day(1)
    curate.curate_increment(raw, warehouse, day(3))
    assert read_fact_costs(warehouse) == [1, 2, 4]


def test_incremental_run_after_full_rebuild_adds_no_duplicates(raw, warehouse):
    curate.curate_increment(raw, warehouse, day(1))
    curate.rebuild_model(raw, warehouse)
    curate.curate_increment(raw, warehouse, day(3))
    assert read_fact_costs(warehouse) == [1, 2, 4]


def test_seed_state_inserts_only_missing_keys(warehouse):
    job_state.seed_state(warehouse)
    job_state.seed_state(warehouse)
    assert values(warehouse.state.read()) == [("last_transform_dt", None)]
    job_state.store_watermark(warehouse, day(0))
    job_state.seed_state(warehouse, {"last_transform_dt": None, "format": "3"})
    assert sorted(values(warehouse.state.read())) == [
        ("format", "3"),
        ("last_transform_dt", "2026-01-01"),
    ]


def test_account_watermark_update_is_atomic_and_idempotent(spark, warehouse):
    initial_state = ("last_transform_dt/a", "never")
    warehouse.state.replace(
        frame(spark, [dict(zip(STATE.names, initial_state))], STATE)
    )
    line_items_df = frame(
        spark,
        [make_line_item(0, 1, account_id="a"), make_line_item(0, 1, account_id="b")],
    )
    with stops_before_commit("/state/"):
        job_state.advance_account_watermarks(warehouse, line_items_df)
    assert values(warehouse.state.read()) == [initial_state]
    for expected_outcomes in (["inserted", "updated"], ["kept", "kept"]):
        assert (
            sorted(
                values(
                    job_state.advance_account_watermarks(warehouse, line_items_df),
                    "outcome",
                )
            )
            == expected_outcomes
        )
        assert values(warehouse.state.read(), "state_value") == ["2026-01-02"] * 2


def test_dimension_merge_is_idempotent(spark, warehouse):
    line_items_df = frame(
        spark,
        [
            make_line_item(0, 1),
            make_line_item(0, 1),
            make_line_item(0, 1, account_id="a"),
        ],
    )
    assert values(
        curate.merge_dimension(line_items_df, warehouse, "account"), "inserted"
    ) == [True, True]
    assert values(
        curate.merge_dimension(line_items_df, warehouse, "account"), "inserted"
    ) == [False, False]


def test_current_records_merge_is_order_independent_and_idempotent(spark, tmp_path):
    filename = "exports/dt=2026-01-01/a.json"
    initial_df = make_raw_df(
        spark,
        make_raw_row("1", filename, 1),
        make_raw_row("2", filename, 2),
        make_raw_row("3", "elsewhere"),
    )
    correction_df = make_raw_df(spark, make_raw_row(None, filename, 1, loaded=5))
    for index, batches in enumerate(permutations([initial_df, correction_df])):
        current_records = CurrentRecords(Warehouse(spark, str(tmp_path / str(index))))
        for batch_df in [*batches, initial_df]:
            current_records.merge(batch_df)
        assert sorted(
            values(
                current_records.read(),
                "filename",
                "file_row",
                "ingest_ts",
                "raw_json",
                "load_count",
            )
        ) == [
            ("elsewhere", 1, make_timestamp(0), "3", 1),
            (filename, 1, make_timestamp(5), None, 2),
            (filename, 2, make_timestamp(0), "2", 1),
        ]


def test_similar_tuples_get_distinct_surrogate_keys_and_invalid_dimensions_are_rejected(
    spark, warehouse
):
    tags = [
        ("a", "bc"),
        ("ab", "c"),
        ("abc", None),
        (None, "abc"),
        ("abc", ""),
        ("abc", "-"),
    ]
    star = publish_star_schema(
        frame(spark, [make_line_item(0, 1, team=team, env=env) for team, env in tags]),
        warehouse,
    )
    tags_df = star.dimensions["tags"]
    assert tags_df.select("tags_key").distinct().count() == len(tags)
    for invalid_df in (tags_df.union(tags_df), tags_df.filter("team IS NOT NULL")):
        with pytest.raises(ValidationError, match="dimension tags"):
            replace(star, dimensions=star.dimensions | {"tags": invalid_df}).validate()


def test_invalid_star_schema_is_not_published(spark, warehouse):
    with mock.patch.object(
        StarSchema, "validate", side_effect=ValidationError
    ), pytest.raises(ValidationError):
        publish_star_schema(frame(spark, [make_line_item(0, 1)]), warehouse)
    assert (
        not warehouse.table("star/fact").exists()
        and not warehouse.table("star/tags").exists()
    )
