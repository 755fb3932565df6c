from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import input_file_name

from costloom.errors import ValidationError
from costloom.plans import raw_retention
from costloom.plans.curate import update_fact
from costloom.plans.ingest import load_files
from costloom.queries.loading import compact_raw_history
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    make_export_files_df,
    file_row,
    make_raw_df,
    make_raw_row,
    stops_before_commit,
    values,
)

MONTHLY_SUMMARY_SQL = """
SELECT date_trunc('month', ingest_ts)::DATE AS load_month, count(*), count(DISTINCT filename),
    coalesce(sum(strlen(raw_json)), 0), load_month < max(load_month) OVER (), count(DISTINCT ingest_ts::DATE)
FROM cost_raw GROUP BY 1 ORDER BY 1
"""


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_each_completed_month_is_compacted_to_one_file_without_data_loss(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    months, (_, expected) = sorted(
        compact_raw_history(spark, data_dir).collect()
    ), run_sql(MONTHLY_SUMMARY_SQL, data_dir)
    assert [month[:5] for month in months] == [month[:5] for month in expected]
    for month, (*_, load_day_count) in zip(months, expected):
        assert month.files_before >= load_day_count
        assert month.files_after == (1 if month.compacted else month.files_before)


def test_compaction_is_atomic_idempotent_and_does_not_affect_incremental_loads(
    spark, warehouse
):
    def get_raw_files():
        return set(warehouse.raw.read().inputFiles())

    for load_day in (3, 3, 4, 40):
        warehouse.raw.append(
            make_raw_df(spark, make_raw_row(None, f"day-{load_day}", loaded=load_day))
        )
    update_fact(warehouse)
    rows_before = warehouse.raw.read().collect()
    raw_files_before = get_raw_files()
    fact_files_before = warehouse.fact.read().inputFiles()

    with stops_before_commit("raw/records"):
        raw_retention.compact_raw(warehouse)
    with mock.patch.object(
        raw_retention, "_fingerprint", side_effect=[1, 2]
    ), pytest.raises(ValidationError):
        raw_retention.compact_raw(warehouse)
    assert get_raw_files() == raw_files_before

    assert raw_retention.compact_raw(warehouse) == [date(2026, 1, 1)]
    assert raw_retention.compact_raw(warehouse) == []
    assert (len(get_raw_files()), len(get_raw_files() & raw_files_before)) == (2, 1)
    assert_same_rows(warehouse.raw.read().collect(), rows_before)

    load_files(
        make_export_files_df(spark, file_row("day-3", "{}"), file_row("new", "{}")),
        warehouse,
    )
    update_fact(warehouse)
    assert sorted(values(warehouse.fact.read(), "filename")) == [
        "day-3",
        "day-3",
        "day-4",
        "day-40",
        "new",
    ]
    assert set(fact_files_before) < set(warehouse.fact.read().inputFiles())


def test_compaction_balances_rows_across_output_files(spark, warehouse):
    rows = [
        make_raw_row("1" * 100, f"bill-{i}", loaded=load_day)
        for i in range(2000)
        for load_day in (3, 40)
    ]
    warehouse.raw.replace(
        make_raw_df(spark, *rows, make_raw_row("{}", loaded=70)).repartition(12)
    )
    assert raw_retention.compact_raw(warehouse, json_bytes_per_file=21_000) == [
        date(2026, 1, 1),
        date(2026, 2, 1),
    ]
    rows_per_file = values(
        warehouse.raw.read().groupBy(input_file_name()).count(), "count"
    )
    assert (len(rows_per_file), sum(rows_per_file)) == (21, 4001)
    assert max(rows_per_file) < 260
