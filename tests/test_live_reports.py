from decimal import Decimal

import pytest

from costloom.schemas import COST_LINES
from costloom.streaming.live_reports import (
    DailySpend,
    LoadMonitor,
    SpikeAlerts,
    TagDimension,
)
from costloom.streaming.replay import replay_table
from tests.rows import (
    day,
    frame,
    make_line_item,
    make_timestamp,
    make_raw_df,
    make_raw_row,
    make_daily_series,
    stops_before_commit,
    values,
)


class FileStreamSource:
    """A Parquet streaming source of line items. Each `deliver` call writes one file, read as one micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)

    def deliver(self, *lines):
        frame(self.spark, lines).coalesce(1).write.mode("append").parquet(self.folder)
        return (
            self.spark.readStream.schema(COST_LINES)
            .option("maxFilesPerTrigger", 1)
            .parquet(self.folder)
        )


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed")


def test_late_lines_update_daily_total_without_intermediate_rounding(feed, warehouse):
    DailySpend(warehouse).catch_up(
        feed.deliver(make_line_item(0, "0.004"), make_line_item(400, 1))
    )
    job = DailySpend(warehouse)
    totals = job.catch_up(feed.deliver(make_line_item(0, "0.004")))
    assert sorted(values(totals)) == [
        (day(0), None, 2, Decimal("0.01")),
        (day(400), None, 1, 1),
    ]
    assert values(job.table.read_last_write(), "usage_date") == [day(0)]


def test_replayed_batch_is_not_double_counted(spark, warehouse):
    job = DailySpend(warehouse)
    for batch_id in (0, 0, 1, 1):
        job.apply_batch(frame(spark, [make_line_item(None, 5)]), batch_id)
    assert values(job.read()) == [(None, None, 2, 10)]
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.apply_batch(frame(spark, [make_line_item(None, 5)]), 0)


def test_late_line_retracts_alert(feed, warehouse):
    job = SpikeAlerts(warehouse)
    assert values(
        job.catch_up(feed.deliver(*make_daily_series(100, 200, service="s3")))
    ) == [("s3", day(1), 200, 100.0, 2.0)]
    assert (
        values(job.catch_up(feed.deliver(make_line_item(0, 100, service="s3")))) == []
    )


@pytest.mark.parametrize("stop_at", ["live/service_totals", "live/spike_alerts"])
def test_alerts_recover_from_failure_before_commit(feed, warehouse, stop_at):
    stream = feed.deliver(*make_daily_series(100, 200, service="s3"))
    with stops_before_commit(stop_at):
        SpikeAlerts(warehouse).catch_up(stream)
    assert values(SpikeAlerts(warehouse).catch_up(stream)) == [
        ("s3", day(1), 200, 100.0, 2.0)
    ]


def test_late_line_backdates_tag_first_seen_date(feed, warehouse):
    feed.deliver(make_line_item(5, 1, team="a"), make_line_item(None, 1))
    tag_dim = TagDimension(warehouse).catch_up(
        feed.deliver(make_line_item(2, 1, team="a"), make_line_item(None, 1))
    )
    assert set(values(tag_dim)) == {("a", None, None, day(2), day(5)), (None,) * 5}


def test_file_spanning_batches_is_counted_once_after_retry(spark, warehouse):
    job = LoadMonitor(warehouse)
    second_batch = make_raw_df(spark, make_raw_row(None, file_row=2))
    job.apply_batch(
        make_raw_df(spark, make_raw_row("{}"), make_raw_row("{}", loaded=1)), 0
    )
    with stops_before_commit("live/load_by_hour"):
        job.apply_batch(second_batch, 1)
    job.apply_batch(second_batch, 1)
    assert sorted(values(job.read())) == [
        (make_timestamp(0), 2, 1, 2, 1),
        (make_timestamp(1), 1, 1, 2, 0),
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_table_streams_all_rows_in_multiple_batches(
    spark, tmp_path, warehouse, files
):
    frame(spark, make_daily_series(*range(30))).repartition(files).write.parquet(
        str(tmp_path / "cost_lines.parquet")
    )
    job = TagDimension(warehouse)
    query = job.start(
        replay_table(
            spark, str(tmp_path), "cost_lines", "usage_date", "team", "env", "app"
        )
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 30)
