from decimal import Decimal
from pathlib import Path

import pytest

from costloom import cli
from costloom.errors import ValidationError
from costloom.plans import curate, explain
from costloom.plans.end_to_end import STEPS, latest_finished_run, run_all, score_exports
from costloom.plans.validation import control_totals
from costloom.schemas import USAGE_LINES
from tests.rows import (
    day,
    make_export_files_df,
    file_row,
    frame,
    make_line_item,
    stops_before_commit,
    values,
    write_tables,
)

DEFAULT_TAGS = {
    name: "x"
    for name in (
        "account_id",
        "cloud_vendor",
        "region",
        "usage_type",
        "team",
        "env",
        "app",
    )
}
USAGE = [
    make_line_item(offset, None, usage_qty=Decimal(qty), service="s3", **DEFAULT_TAGS)
    for offset, qty in enumerate([100, 100, 400])
]


def test_run_resumes_after_crash_at_each_step_and_rerun_adds_no_duplicates(
    spark, tmp_path
):
    usage_df = frame(spark, USAGE, USAGE_LINES)
    root = str(tmp_path)
    for step in STEPS:
        with stops_before_commit(f"_steps/{step}"):
            run_all(usage_df, root, day(2))
        assert latest_finished_run(spark, root) is None

    resumed = run_all(usage_df, root, day(2))
    rerun = run_all(usage_df, root, day(2))
    assert resumed.root != rerun.root == latest_finished_run(spark, root).root
    for warehouse in (resumed, rerun):
        assert control_totals(warehouse.fact.read()) == (3, 30)
        assert values(warehouse.state.read(), "state_key") == ["last_transform_dt"]
        assert values(warehouse.table("reports/anomalies").read()) == [
            (day(2), 20, 5, 4)
        ]
        assert values(warehouse.table("reports/drilldown").read()) == [
            (day(2), "s3", "x", 20)
        ]
        assert values(warehouse.table(explain.EXPLANATION).read(), "likely_cause") == [
            "storage_growth"
        ]


def test_run_fails_if_unexpected_file_changes_row_count(spark, tmp_path):
    usage_df = frame(spark, USAGE, USAGE_LINES)
    warehouse = run_all(usage_df, str(tmp_path), day(2), stop_after="export")
    Path(warehouse.root, "stage", "stray.json").write_text("{}")
    with pytest.raises(ValidationError, match="expected 3, found 4"):
        run_all(usage_df, str(tmp_path), day(2))
    assert (
        run_all(usage_df, str(tmp_path), day(2), stop_after="load", resume=False)
        .raw.read()
        .count()
        == 3
    )


def test_later_exports_restate_scores_and_add_to_quarantine(spark, stage, warehouse):
    def stage_and_score(filename, *costs):
        records = [
            f'{{"usage_date":"{day(offset)}","cost_usd":{cost}}}'
            for offset, cost in enumerate(costs)
        ]
        # The truncated last line is synthetic test data.
        stage.put(
            make_export_files_df(
                spark, file_row(filename, "\n".join([*records, '{"usage_da']))
            )
        )
        return sorted(values(score_exports(stage, warehouse), "total_cost", "is_spike"))

    assert stage_and_score("first", 10, 20) == [(10, False), (20, True)]
    assert stage_and_score("late", 5) == [(15, False), (20, False)]
    faulty_df = warehouse.table(curate.FAULTY_RECORDS).read()
    assert sorted(values(faulty_df, "filename", "file_row")) == [
        ("first", 3),
        ("late", 2),
    ]


@pytest.mark.usefixtures("spark")
def test_cli_runs_pipeline_from_usage_to_explanation(tmp_path, capsys):
    data_dir = write_tables(tmp_path, usage_lines=USAGE)
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    for command, expected in [
        (["list"], "spend_anomalies"),
        (["query", "price_usage", "--data", data_dir], "20.000000"),
        (
            [
                "run",
                "--usage",
                f"{data_dir}/usage_lines.parquet",
                "--root",
                data_dir,
                "--day",
                "2026-01-03",
            ],
            "finished",
        ),
        (
            ["load", "--stage", f"{data_dir}/runs/000001/stage", *warehouse_args],
            "raw rows: 3",
        ),
        (
            ["status", "--stage", f"{data_dir}/runs/000001/stage", *warehouse_args],
            "2026-01-03|           1|",
        ),
        (["compact", *warehouse_args], "months compacted: 0"),
        (["curate", *warehouse_args], "30.000000"),
        (["report", "--day", "2026-01-03", *warehouse_args], "anomalies: 1 rows"),
        (["explain", *warehouse_args], "storage_growth"),
        (
            [
                "sql",
                "SELECT max(record:tags.team::string || '!') FROM raw_records",
                *warehouse_args,
            ],
            "x!",
        ),
        (
            [
                "sql",
                "SELECT cost_usd FROM fact JOIN top_anomaly USING (usage_date)",
                *warehouse_args,
            ],
            "20.000000",
        ),
        (["curate", "--incremental", *warehouse_args], "fact rows: 3"),
        (["retract", "never-loaded.json", *warehouse_args], "fact rows: 3"),
        (
            [
                "restate",
                "--lines",
                f"{data_dir}/cost_lines.parquet",
                "--stage",
                f"{tmp_path}/out",
                *warehouse_args,
            ],
            "rows: 0",
        ),
    ]:
        cli.main(command)
        assert expected in capsys.readouterr().out
