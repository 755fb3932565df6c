import json
from decimal import Decimal
from pathlib import Path

import pytest

from costloom.operators.records import nest_tags, to_cost_records
from costloom.plans import curate, export
from costloom.plans.restate import export_and_restate
from costloom.plans.validation import control_totals
from costloom.queries.pricing import export_daily
from costloom.schemas import USAGE_LINES
from costloom.sources import day_exports, filesystem, generations
from costloom.sources.stage import Stage
from costloom.sources.tables import read_table
from costloom.streaming.file_load import refresh
from tests.rows import (
    day,
    make_export_files_df,
    file_row,
    frame,
    make_line_item,
    stops_before_commit,
    values,
)


@pytest.fixture
def folders(stage):
    return day_exports.DayExport(stage)


def read_exported_files(day_export) -> dict[str, str]:
    root = Path(day_export.stage.path.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_text("utf-8")
        for path in root.rglob("part-*.json")
    }


def usage(spark, *day_offsets):
    return frame(
        spark,
        [
            make_line_item(offset, None, usage_qty=Decimal(10), team="a")
            for offset in day_offsets
        ],
        USAGE_LINES,
    )


def test_export_writes_json_lines_partitioned_by_date(spark, warehouse, folders):
    listing_df = export.price_and_export(usage(spark, 0, 0, None), warehouse, folders)
    files = read_exported_files(folders)
    record = {"usage_qty": 10, "cost_usd": 0.5, "tags": {"team": "a"}}
    assert {
        name.split("/")[1]: list(map(json.loads, body.splitlines()))
        for name, body in files.items()
    } == {
        "dt=2026-01-01": [{"usage_date": "2026-01-01", **record}] * 2,
        "dt=undated": [record],
    }
    assert dict(values(listing_df, "filename", "size_bytes")) == {
        name: len(body) for name, body in files.items()
    }


def test_new_export_leaves_no_stale_files(spark, warehouse, folders):
    export.price_and_export(usage(spark, 0, 1), warehouse, folders)
    export.price_and_export(usage(spark, 1), warehouse, folders)
    assert len(read_exported_files(folders)) == 1
    assert values(export.folder_totals(folders)) == [(day(1), 1, 1, Decimal("0.5"))]


def test_later_run_overwrites_export_fully_or_by_partition(spark, folders):
    def reopen_export():
        return day_exports.DayExport(Stage(spark, folders.stage.path))

    def read_daily_costs():
        assert (
            folders.listing().count()
            == folders.stage.listing().count()
            == export.folder_totals(folders).count()
        )
        return dict(values(export.folder_totals(folders), "usage_date", "total_cost"))

    folders.overwrite(
        nest_tags(frame(spark, [make_line_item(0, 1), make_line_item(1, 2)]))
    )
    reopen_export().overwrite_days(nest_tags(frame(spark, [make_line_item(1, 20)])))
    assert read_daily_costs() == {day(0): 1, day(1): 20}
    with stops_before_commit("generations"):
        reopen_export().overwrite(nest_tags(frame(spark, [make_line_item(0, 99)])))
    assert read_daily_costs() == {day(0): 1, day(1): 20}
    reopen_export().overwrite(nest_tags(frame(spark, [make_line_item(2, 3)])))
    assert read_daily_costs() == {day(2): 3}
    assert len(folders.unused_folders()) == 4


def test_streaming_load_ingests_export_only_after_commit(spark, folders, warehouse):
    with stops_before_commit("generations"):
        folders.overwrite(nest_tags(frame(spark, [make_line_item(0, 1)])))
    assert refresh(folders.stage, warehouse) == 0
    generation = folders.unused_folders()[0].rpartition("=")[2]
    filesystem.write_marker(
        spark, f"{folders.stage.path}/{generations.MARKER_FOLDER}/{generation}"
    )
    assert refresh(folders.stage, warehouse) == 1


def test_reexported_spend_is_counted_once_even_after_crash(spark, stage, warehouse):
    initial_df = frame(spark, [make_line_item(0, 1), make_line_item(None, 2)])
    corrected_df = frame(spark, [make_line_item(0, 10), make_line_item(0, 10)])
    assert control_totals(
        export_and_restate(initial_df, stage.path, warehouse.root)
    ) == (2, 3)
    with stops_before_commit("curated/fact"):
        export_and_restate(corrected_df, stage.path, warehouse.root)
    assert control_totals(warehouse.fact.read()) == (2, 3)
    assert control_totals(
        export_and_restate(corrected_df, stage.path, warehouse.root)
    ) == (2, 20)
    assert warehouse.raw.read().count() == 6
    curate.update_fact(warehouse)
    assert control_totals(warehouse.fact.read()) == (2, 20)


def test_restatement_output_is_much_smaller_than_uncompressed_json(
    spark, stage, warehouse, tmp_path
):
    line_items_df = frame(
        spark,
        [
            make_line_item(0, i, service="storage", resource_id=f"res-{i}")
            for i in range(20_000)
        ],
    )
    assert control_totals(
        export_and_restate(line_items_df, stage.path, warehouse.root)
    ) == control_totals(line_items_df)
    text_bytes = sum(map(len, values(to_cost_records(line_items_df), "cost_record")))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("part-*")) < text_bytes / 4
    )
    assert values(
        export.folder_totals(day_exports.DayExport(stage)), "record_count"
    ) == [20_000]


def test_export_refuses_to_overwrite_external_files(stage):
    stage.put(
        make_export_files_df(
            stage.spark, file_row("exports/dt=2026-01-01/vendor.json", "{}")
        )
    )
    with pytest.raises(FileExistsError):
        day_exports.DayExport(stage)


def test_reexport_overwrites_only_changed_partitions(spark, folders):
    existing_rows = [
        make_line_item(0, 1),
        make_line_item(1, 2),
        make_line_item(None, 3),
    ]
    new_rows = [make_line_item(1, 10), make_line_item(None, 20)]
    folders.overwrite(nest_tags(frame(spark, existing_rows)))
    files_before = read_exported_files(folders)
    assert export.reexport_changed_days(
        frame(spark, existing_rows + new_rows), frame(spark, new_rows), folders
    ) == {day(1), None}
    assert [
        name.split("/")[1]
        for name in read_exported_files(folders)
        if name in files_before
    ] == ["dt=2026-01-01"]
    assert dict(values(export.folder_totals(folders), "usage_date", "total_cost")) == {
        day(0): 1,
        day(1): 12,
        None: 23,
    }


def test_large_partition_is_split_into_multiple_files(spark, folders, monkeypatch):
    monkeypatch.setattr(day_exports, "RECORDS_PER_FILE", 4)
    folders.overwrite(nest_tags(frame(spark, [make_line_item(0, 1)] * 10)))
    assert sorted(
        body.count("\n") for body in read_exported_files(folders).values()
    ) == [2, 4, 4]


def test_partition_sizes_match_serialized_record_bytes(spark, odd_dir):
    expected: dict = {}
    for usage_date, record in to_cost_records(
        read_table(spark, odd_dir, "cost_lines")
    ).collect():
        expected[usage_date] = expected.get(usage_date, 0) + len(record.encode()) + 1
    assert (
        dict(values(export_daily(spark, odd_dir), "folder_date", "size_bytes"))
        == expected
    )
