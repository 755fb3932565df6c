"""Tests for file ingestion. The corrupted file contents are synthetic test data."""

import gzip
import os
from collections import Counter, defaultdict
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, rpad

from costloom.operators.load_audit import load_reconciliation, load_status
from costloom.plans import ingest
from costloom.plans.load_history import LoadHistory
from costloom.queries.loading import ingest_mixed_stage, ingest_raw, live_stage_status
from costloom.sources import json_files, stored_table
from costloom.sources.stage import CHUNK_BYTES, Stage
from costloom.sources.stage_writer import encode_filename, write_files
from costloom.sources.tables import read_table
from costloom.sources.warehouse import Warehouse
from costloom.streaming.file_load import loading_continuously, refresh
from costloom.streaming.runner import start_stream
from tests import brute_force
from tests.odd_tables import EDGE_CASE_RECORDS
from tests.rows import (
    make_export_files_df,
    file_row,
    make_timestamp,
    make_raw_df,
    make_raw_row,
    setting,
    stops_before_commit,
    values,
)

TWO_RECORDS = '{"cost_usd":1}\n{"cost_usd":2}\n'


def put(stage, *filenames, body=TWO_RECORDS, multiline=False):
    stage.put(
        make_export_files_df(
            stage.spark, *(file_row(name, body, multiline) for name in filenames)
        )
    )


def local_path(stage, filename):
    return Path(stage.path.removeprefix("file:"), filename)


def read_staged_files(stage):
    files_df = stage.read(values(stage.listing(), "path"))
    return sorted(
        (name, content.decode())
        for name, content in values(files_df, "filename", "content")
    )


def count_rows_per_file(table):
    return dict(values(table.read().groupBy("filename").count()))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_raw_table_matches_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        (file.filename, row_number): (
            record is not brute_force.MALFORMED,
            record,
            brute_force.as_text(brute_force.get_nested_value(record, "resource_id")),
        )
        for file in read_table(spark, data_dir, "export_files").collect()
        for row_number, record in enumerate(
            brute_force.parse_file_records(file.body, file.multiline), 1
        )
    }
    rows = ingest_raw(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.raw_json is not None) == row.well_formed
        actual = (row.well_formed, brute_force.parse(row.raw_json), row.resource_id)
        assert actual == expected[row.filename, row.file_row]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_mixed_stage_records_and_status_match_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_rows = []
    expected_status = defaultdict(Counter)
    for file in read_table(spark, data_dir, "stage_objects").collect():
        records = brute_force.parse_content_records(file.content)
        expected_rows += [(file.filename, 0, "unreadable", None, None, None)] * (
            records is None
        )
        for row_number, record in enumerate(records or (), 1):
            usage_date, resource_id, cost = (
                brute_force.get_nested_value(record, key)
                for key in ("usage_date", "resource_id", "cost_usd")
            )
            fields = (
                brute_force.as_date(usage_date),
                brute_force.as_text(resource_id),
                brute_force.as_amount(cost, 6),
            )
            outcome = "malformed" if record is brute_force.MALFORMED else "well_formed"
            expected_rows.append((file.filename, row_number, outcome, *fields))

        folder_counts = expected_status[
            brute_force.as_date(
                file.filename.removeprefix("exports/dt=").partition("/")[0]
            )
        ]
        if file.modified_ts >= make_timestamp(43):
            folder_counts.update(pending_files=1, pending_bytes=len(file.content))
        else:
            folder_counts.update(
                {"failed_files": 1}
                if records is None
                else {"loaded_files": 1, "raw_rows": len(records)}
            )

    assert sorted(values(ingest_mixed_stage(spark, data_dir))) == sorted(expected_rows)
    status_rows = [row.asDict() for row in live_stage_status(spark, data_dir).collect()]
    assert {
        row.pop("folder_date"): Counter(row) for row in status_rows
    } == expected_status


def test_array_over_variant_size_limit_yields_one_record_per_element(stage, warehouse):
    elements = [
        "null",
        "7",
        '{"a":{"b":{"c":[{"d":1e400}]}}}',
        *['{"note":"' + "x" * 10_000 + '"}'] * 14_000,
    ]
    local_path(stage, "backfill.json").write_bytes(
        gzip.compress(("[\n" + ",\n".join(elements) + "]").encode(), 1)
    )
    ingest.load_stage(stage, warehouse)
    assert count_rows_per_file(warehouse.raw) == {"backfill.json": 14_003}
    assert (
        values(
            warehouse.raw.read().filter("file_row <= 3").orderBy("file_row"), "raw_json"
        )
        == elements[:3]
    )


def test_unreadable_file_is_quarantined_once_and_loaded_after_repair(stage, warehouse):
    truncated_gzip = gzip.compress(TWO_RECORDS.encode())[:-3]
    for name, content in {
        "bad.json.gz": truncated_gzip,
        "good": TWO_RECORDS.encode(),
        "blank": b" ",
        "empty": b"",
    }.items():
        local_path(stage, name).write_bytes(content)
    ingest.load_stage(stage, warehouse)
    with mock.patch.object(
        Stage, "read", side_effect=AssertionError("a known file was opened")
    ):
        ingest.load_stage(stage, warehouse)
        assert refresh(stage, warehouse) == 2
        assert values(LoadHistory(warehouse).status(stage.listing())) == [
            (None, 3, 1, 0, 0, 2)
        ]
        assert load_status(stage.listing(), warehouse.raw.read()).first()[:4] == (
            4,
            1,
            3,
            len(truncated_gzip) + 1,
        )
    quarantined_df = warehouse.table(ingest.UNREADABLE_FILES).read()
    assert values(quarantined_df, "filename", "content", "fault") == [
        ("bad.json.gz", truncated_gzip, "damaged_gzip")
    ]

    for name in ("bad.json.gz", "empty"):
        local_path(stage, name).write_text(TWO_RECORDS)
    ingest.load_stage(stage, warehouse)
    assert count_rows_per_file(warehouse.raw) == {
        "good": 2,
        "bad.json.gz": 2,
        "empty": 2,
    }


def test_oversized_file_fails_without_aborting_load(stage, warehouse, monkeypatch):
    monkeypatch.setattr(ingest, "WHOLE_FILE_BYTES", 10)
    put(stage, "huge")
    put(stage, "small", body="{}")
    ingest.load_stage(stage, warehouse)
    assert count_rows_per_file(warehouse.raw) == {"small": 1}
    assert values(LoadHistory(warehouse).recordless.read(), "filename", "fault") == [
        ("huge", "too_large")
    ]


def test_batches_respect_byte_limit_and_load_history_is_compacted(
    stage, warehouse, monkeypatch
):
    monkeypatch.setattr(ingest, "BYTES_PER_BATCH", len(TWO_RECORDS))
    monkeypatch.setattr(stored_table, "WRITES_PER_FOLD", 2)
    for filenames in ("ab", "c", "d", "e"):
        put(stage, *filenames)
        ingest.load_stage(stage, warehouse)
    assert len(warehouse.raw.read().inputFiles()) == 5
    assert len(LoadHistory(warehouse).loaded_files().inputFiles()) == 2
    assert count_rows_per_file(warehouse.raw) == dict(
        values(LoadHistory(warehouse).loaded_files())
    )


def test_load_does_not_collect_or_look_up_valid_files_by_name(spark, stage, warehouse):
    def collect_spy(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    put(stage, *(f"bill-{i}" for i in range(50)))
    collected_rows = []
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    with mock.patch.object(dataframe_cls, "collect", collect_spy), mock.patch.object(
        Stage, "read", side_effect=AssertionError
    ):
        ingest.load_stage(stage, warehouse)
    assert "bill-" not in str(collected_rows)
    assert warehouse.raw.read().count() == 100


def test_storage_error_is_not_treated_as_file_corruption():
    with pytest.raises(TimeoutError):
        json_files.read_records(mock.Mock(side_effect=TimeoutError))


def test_arbitrary_filenames_round_trip_without_path_traversal(spark, tmp_path):
    stage = Stage(spark, str(tmp_path / "a stage"))
    names = [
        "a",
        "a/b",
        "/abs",
        "../up",
        "x/",
        "_SUCCESS",
        ".hidden",
        "a+b %41",
        "c:d",
        "e@lines",
        "ü" * 300,
        "",
    ]
    put(stage, *names)
    assert read_staged_files(stage) == sorted((name, TWO_RECORDS) for name in names)
    assert os.listdir(tmp_path) == ["a stage"]


def test_repeated_staging_does_not_overwrite_existing_files(stage):
    put(stage, "a")
    put(stage, "a", "b", body="{}")
    assert read_staged_files(stage) == [("a", TWO_RECORDS), ("b", "{}")]


def test_staging_and_loading_work_on_filesystem_accessible_only_to_spark(
    spark, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri()
    )
    stage = Stage(spark, "viewfs://cluster/shared/stage")
    warehouse = Warehouse(spark, "viewfs://cluster/shared/tables")
    put(stage, "exports/dt=2026-01-01/a+b %41.json", "_c@lines")
    assert read_staged_files(stage) == [
        ("_c@lines", TWO_RECORDS),
        ("exports/dt=2026-01-01/a+b %41.json", TWO_RECORDS),
    ]
    put(stage, "d" * 317, body="[\n1,\n2,\n3]", multiline=True)
    refresh(stage, warehouse, curate=True)
    assert count_rows_per_file(warehouse.fact) == {
        "exports/dt=2026-01-01/a+b %41.json": 2,
        "_c@lines": 2,
        "d" * 317: 3,
    }


def test_external_files_keep_their_names_and_need_no_format_hint(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "drop" / "exports" / "dt=2026-01-01"
    folder.mkdir(parents=True)
    (folder / "a b%20[1]*.json").write_text(
        '[\n  {"cost_usd": 1},\n  {"cost_usd": 2}\n]'
    )
    refresh(Stage(spark, str(tmp_path / "drop")), warehouse)
    assert count_rows_per_file(warehouse.raw) == {
        "exports/dt=2026-01-01/a b%20[1]*.json": 2
    }


@pytest.fixture
def tiny_blocks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "BLOCKWISE_BYTES", 0)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        yield


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("load", [ingest.load_stage, refresh])
def test_large_and_compressed_files_have_sequential_row_numbers_across_blocks(
    spark, tmp_path, warehouse, load
):
    body = "\r\n\n".join(EDGE_CASE_RECORDS * 10).encode()
    folder = tmp_path / "big drop"
    contents = {
        "a+b %41.json": b"\xef\xbb\xbf" + body,
        "array.json": b"[\n1,\n2\n]",
        "damaged.json": body[:3000] + b"\xff",
        "packed.json": gzip.compress(body),
        "packed.json.gz": gzip.compress(body),
    }
    stage = Stage(spark, str(folder))
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    assert (
        stage.read_lines([str(folder / "a+b %41.json")])
        .select("block_start")
        .distinct()
        .count()
        > 10
    )

    load(stage, warehouse)
    loaded_rows = values(
        warehouse.raw.read().orderBy("filename", "file_row"),
        "filename",
        "file_row",
        "raw_json",
    )
    assert [
        (name, row_number, brute_force.parse(raw_json))
        for name, row_number, raw_json in loaded_rows
    ] == [
        (name, *record)
        for name, content in contents.items()
        for record in enumerate(brute_force.parse_content_records(content) or (), 1)
    ]


@pytest.mark.usefixtures("tiny_blocks")
def test_gzip_json_lines_load_even_above_whole_file_size_limit(
    stage, warehouse, monkeypatch
):
    monkeypatch.setattr(ingest, "WHOLE_FILE_BYTES", 10)
    multi_member_gzip = gzip.compress(TWO_RECORDS.encode("utf-8-sig")) + gzip.compress(
        TWO_RECORDS.encode()
    )
    local_path(stage, "a b%20[1].json.gz").write_bytes(multi_member_gzip)
    ingest.load_stage(stage, warehouse)
    assert sorted(values(warehouse.raw.read(), "file_row", "raw_json")) == list(
        enumerate(TWO_RECORDS.split() * 2, 1)
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_corrupt_gzip_files_load_no_rows_and_do_not_block_valid_files(stage, warehouse):
    valid_gzip = gzip.compress(TWO_RECORDS.encode())
    corrupt_files = {
        "cut.gz": valid_gzip[:-3],
        "checksum.gz": valid_gzip + valid_gzip[:-8] + bytes(4) + valid_gzip[-4:],
        "tail.gz": valid_gzip + b"x",
    }
    valid_files = {
        "good.gz": valid_gzip,
        "plain.gz": TWO_RECORDS.encode(),
        "array.gz": gzip.compress(b"[\n1,\n2]"),
    }
    for name, content in (corrupt_files | valid_files).items():
        local_path(stage, name).write_bytes(content)
    ingest.load_stage(stage, warehouse)
    assert count_rows_per_file(warehouse.raw) == dict.fromkeys(valid_files, 2)
    assert (
        dict(
            values(
                warehouse.table(ingest.UNREADABLE_FILES).read(), "filename", "content"
            )
        )
        == corrupt_files
    )


def test_array_is_parsed_once():
    with mock.patch.object(
        json_files, "_value_records", wraps=json_files._value_records
    ) as parse_spy:
        assert list(json_files.read_records(b'[1,\n{"a": 2}]')) == ["1", '{"a": 2}']
    assert parse_spy.call_count == 1


def test_large_array_records_are_written_by_multiple_tasks(stage, warehouse):
    elements = [f'{{"cost_usd":{cost}}}' for cost in range(30_000)]
    local_path(stage, "backfill.json").write_text(f"[{','.join(elements)}]")
    ingest.load_stage(stage, warehouse)
    assert len(warehouse.raw.read().inputFiles()) > 1
    assert values(warehouse.raw.read().orderBy("file_row"), "raw_json") == elements


def test_many_evenly_sized_files_load_without_shuffling_records(
    spark, stage, warehouse
):
    file_count = 2 * spark.sparkContext.defaultParallelism
    for i in range(file_count):
        local_path(stage, f"{i}.json").write_text(
            TWO_RECORDS + " " * ingest.SPREAD_BYTES
        )
    with mock.patch.object(
        ingest, "_spread", side_effect=AssertionError("records were shuffled")
    ):
        ingest.load_stage(stage, warehouse)
    assert warehouse.raw.read().count() == 2 * file_count


def test_refresh_skips_loaded_filenames_even_if_content_changes(stage, warehouse):
    put(stage, "a", "b", "c")
    assert refresh(stage, warehouse, bytes_per_batch=60) == 6
    assert refresh(stage, warehouse) == 6
    local_path(stage, encode_filename("a", multiline=False)).write_text("{}")
    put(stage, "b", body="{}", multiline=True)
    assert refresh(stage, warehouse) == 6


def test_file_is_loaded_regardless_of_modification_time(stage, warehouse):
    put(stage, "recent")
    refresh(stage, warehouse)
    restored_path = local_path(stage, "restored")
    restored_path.write_text(TWO_RECORDS)
    os.utime(restored_path, (1e9, 1e9))
    assert refresh(stage, warehouse) == 4


@pytest.mark.parametrize("stop_at", ["raw/records", "raw/loaded_files", "curated/fact"])
def test_restart_loads_rows_exactly_once(stage, warehouse, stop_at):
    put(stage, "a", "b")
    with stops_before_commit(stop_at):
        refresh(stage, warehouse, curate=True, bytes_per_batch=1)
    refresh(stage, warehouse, curate=True, bytes_per_batch=1)
    assert (
        count_rows_per_file(warehouse.raw)
        == count_rows_per_file(warehouse.fact)
        == {"a": 2, "b": 2}
    )


def test_curation_backfills_earlier_loads_without_new_files(stage, warehouse):
    put(stage, "a")
    refresh(stage, warehouse)
    refresh(stage, warehouse, curate=True)
    assert count_rows_per_file(warehouse.fact) == {"a": 2}


def test_running_stream_ingests_newly_arrived_files(stage, warehouse):
    with loading_continuously(
        stage, warehouse, curate=True, interval="100 milliseconds"
    ) as query:
        put(stage, "a")
        query.processAllAvailable()
        put(stage, "b")
    assert not query.isActive
    assert count_rows_per_file(warehouse.fact) == {"a": 2, "b": 2}


def test_stream_keeps_no_per_file_state_and_lists_only_changed_folders(stage, tmp_path):
    def collect_arrivals():
        rows = []
        start_stream(
            stage.arrivals(1000),
            lambda batch_df, _: rows.extend(batch_df.collect()),
            str(checkpoint_dir),
        ).awaitTermination()
        return sorted(rows)

    checkpoint_dir = tmp_path / "checkpoint"
    put(stage, "old/bill-1", "new/bill-2")
    local_path(stage, "new/_unfinished").write_text("{")
    assert collect_arrivals() == sorted(stage.listing(with_empty=False).collect())
    assert not any(
        b"bill-" in path.read_bytes()
        for path in checkpoint_dir.rglob("*")
        if path.is_file()
    )
    put(stage, "new/bill-3")
    assert [row.filename for row in collect_arrivals()] == ["new/bill-2", "new/bill-3"]


def test_refresh_after_crash_also_loads_new_folders(stage, warehouse):
    put(stage, "old/a")
    with stops_before_commit("raw/records"):
        refresh(stage, warehouse)
    put(stage, "new/b")
    assert refresh(stage, warehouse) == 4


def test_load_falls_back_to_spark_readers_when_python_cannot_access_stage(
    stage, warehouse
):
    put(stage, "a", "b")
    with mock.patch("costloom.sources.stage.can_reach", return_value=False):
        assert refresh(Stage(stage.spark, stage.path), warehouse) == 4


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_load_preserves_existing_rows(spark, warehouse, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(ingest, "BROADCAST_NAME_BYTES", broadcast_bytes)
    warehouse.raw.replace(make_raw_df(spark, make_raw_row("{}", "known")))
    files_df = make_export_files_df(
        spark, file_row("known", TWO_RECORDS), file_row("new", TWO_RECORDS)
    )
    for _ in range(2):
        ingest.load_files(files_df, warehouse)
        assert count_rows_per_file(warehouse.raw) == {"known": 1, "new": 2}
    load_times = dict(values(warehouse.raw.read(), "filename", "ingest_ts"))
    assert load_times["known"] == make_timestamp(0) != load_times["new"]


def test_strict_load_quarantines_file_once_and_loads_it_after_repair(spark, warehouse):
    malformed_body = '[1,2]\n{"cut off\n3'
    files_df = make_export_files_df(
        spark, file_row("good", TWO_RECORDS), file_row("bad", malformed_body)
    )
    for _ in range(2):
        assert values(ingest.load_files_strict(files_df, warehouse)) == [("bad", 1, 3)]
    assert count_rows_per_file(warehouse.raw) == {"good": 2}
    assert values(
        warehouse.table(ingest.REJECTED_FILES).read(), "filename", "body"
    ) == [("bad", malformed_body)]

    ingest.load_files_strict(
        make_export_files_df(spark, file_row("bad", "[1,2]\n3", modified=1)), warehouse
    )
    assert count_rows_per_file(warehouse.raw) == {"good": 2, "bad": 3}


def test_reconciliation_limits_arrow_batch_size(spark):
    body_col = rpad(lit(TWO_RECORDS), 20_000, " ").alias("body")
    filenames_df = spark.range(1000, numPartitions=1).select(
        col("id").cast("string").alias("filename")
    )
    with mock.patch.object(
        json_files,
        "split_file_batches",
        with_batch_size_check(json_files.split_file_batches),
    ):
        reconciliation_df = load_reconciliation(
            filenames_df.select("*", lit(False).alias("multiline"), body_col),
            make_raw_df(spark),
        )
        assert (
            values(reconciliation_df, "staged_records", "verdict")
            == [(2, "pending")] * 1000
        )


def with_batch_size_check(func):
    """Wrap `func` to raise MemoryError on any batch over 4 MiB. Its last argument must be the batch iterator."""

    def check_batch_size(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"{batch.nbytes} bytes at once")
        return batch

    return lambda *args: func(*args[:-1], map(check_batch_size, args[-1]))


def test_large_body_is_loaded_without_oversized_arrow_batches(spark, warehouse):
    records = [f'{{"note":"{"€" * 1000}","cost_usd":{cost}}}' for cost in range(2000)]
    jsonl_file = file_row("lines", "\n".join(records))
    array_file = file_row("array", f"[{','.join(records)}]", multiline=True)
    files_df = make_export_files_df(
        spark, jsonl_file, file_row("empty", ""), array_file, file_row("small", "{}")
    ).coalesce(1)
    with mock.patch.object(
        json_files,
        "split_file_batches",
        with_batch_size_check(json_files.split_file_batches),
    ):
        ingest.load_files(files_df, warehouse)
    assert values(warehouse.raw.read().orderBy("filename", "file_row"), "raw_json") == [
        *records,
        *records,
        "{}",
    ]


def test_large_files_are_staged_byte_for_byte_without_oversized_arrow_batches(
    spark, stage
):
    bodies = {
        "large": "€ab" * CHUNK_BYTES,
        "even": "x" * CHUNK_BYTES,
        "over": "x" * CHUNK_BYTES + "y",
        "empty": "",
    }
    rows = [
        file_row(name, body)
        for name, body in ({"known": "z" * 3 * CHUNK_BYTES} | bodies).items()
    ]
    put(stage, "known")
    with mock.patch(
        "costloom.sources.stage.write_files", with_batch_size_check(write_files)
    ):
        stage.put(make_export_files_df(spark, *rows).coalesce(1))
    for name, body in (bodies | {"known": TWO_RECORDS}).items():
        assert (
            local_path(stage, encode_filename(name, multiline=False)).read_bytes()
            == body.encode()
        )
