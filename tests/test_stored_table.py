from unittest import mock

import pytest
from pyspark.sql.types import StructType

from costloom.sources import filesystem, stored_table
from costloom.sources.scratch import scratch_folder
from costloom.sources.stored_table import Progress
from tests.rows import day, frame, stops_before_commit, values

SCHEMA = "usage_date date, label string"


@pytest.fixture
def table(warehouse):
    return warehouse.table(
        "labels", StructType.fromDDL(SCHEMA), day_column="usage_date"
    )


def make_labels_df(table, **days):
    rows = [
        {"label": label, "usage_date": None if n is None else day(n)}
        for label, n in days.items()
    ]
    return frame(table.spark, rows, table.schema)


def stored(table):
    return "".join(sorted(values(table.read(), "label")))


def test_table_is_empty_before_first_write(table):
    assert not table.exists()
    assert table.read().dtypes == [("usage_date", "date"), ("label", "string")]
    assert stored(table) == ""


def test_append_adds_rows_and_replace_overwrites_table(table):
    table.append(make_labels_df(table, a=0))
    table.append(make_labels_df(table, b=0))
    snapshot_df = table.read()
    table.replace(make_labels_df(table, c=1))
    assert stored(table) == "c"
    assert sorted(values(snapshot_df, "label")) == ["a", "b"]


def test_replace_days_preserves_other_days(table):
    table.replace(make_labels_df(table, a=0, b=1, c=None))
    table.append(make_labels_df(table, d=1))
    table.replace_days(make_labels_df(table, e=1, f=None))
    table.replace_days(make_labels_df(table))
    table.append(make_labels_df(table, g=1))
    assert stored(table) == "aefg"


def test_uncommitted_write_leaves_data_and_progress_unchanged(table):
    table.replace(make_labels_df(table, a=0), Progress("batch", 1))
    with stops_before_commit("labels"):
        table.replace(make_labels_df(table, b=0), Progress("batch", 2))
    assert (stored(table), table.position("batch"), table.position("day")) == (
        "a",
        1,
        None,
    )


def test_unused_folders_excludes_folders_with_live_rows(table):
    table.replace(make_labels_df(table, a=0, b=1))
    table.replace_days(make_labels_df(table, c=0))
    assert table.unused_folders() == []
    table.replace_days(make_labels_df(table, d=1))
    (unused_folder,) = table.unused_folders()
    assert sorted(values(table.spark.read.parquet(unused_folder), "label")) == [
        "a",
        "b",
    ]


def test_follow_applies_appends_once_and_rebuilds_after_overwrite(table, warehouse):
    downstream_table = warehouse.table("copy", table.schema)
    for write, label, expected in [
        (table.append, "a", "a"),
        (table.append, "b", "ab"),
        (table.replace, "c", "c"),
    ]:
        write(make_labels_df(table, **{label: 0}))
        downstream_table.follow(table, lambda df: df)
        downstream_table.follow(table, lambda df: df)
        assert stored(downstream_table) == expected
        assert values(downstream_table.read_last_write(), "label") == [label]


def test_append_and_follow_list_only_latest_commit_markers(
    table, warehouse, monkeypatch
):
    monkeypatch.setattr(stored_table, "MARKERS_PER_PAGE", 2)
    downstream_table = warehouse.table("copy", table.schema)
    for label in "abcd":
        with mock.patch.object(
            filesystem, "list_names", wraps=filesystem.list_names
        ) as list_names_spy:
            table.append(make_labels_df(table, **{label: 0}))
            downstream_table.follow(table, lambda df: df)
    assert not any(
        call.args[1].endswith("page-000000") for call in list_names_spy.call_args_list
    )
    assert stored(downstream_table) == stored(table) == "abcd"


def test_published_table_is_readable_without_explicit_schema(table, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("reports/labels").read()
    warehouse.publish("reports/labels", make_labels_df(table, a=0))
    assert values(warehouse.table("reports/labels").read()) == [(day(0), "a")]


def test_scratch_folder_uses_session_checkpoint_dir():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": "hdfs://shared/checkpoints/"}
    )
    assert scratch_folder(cluster_session, "step").startswith(
        "hdfs://shared/checkpoints/costloom/step-"
    )


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        },
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "step")


def test_scratch_folder_sets_default_checkpoint_dir_in_local_mode():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.side_effect": [None, "/chosen"],
        }
    )
    session.sparkContext.master = "local[2]"
    assert scratch_folder(session, "step").startswith("/chosen/costloom/step-")
    session.sparkContext.setCheckpointDir.assert_called_once()
