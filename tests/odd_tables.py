"""Small billing tables with far more data quality issues than production data.

All data is synthetic, including the deliberately malformed JSON.
"""

import gzip
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.rows import day, file_row, make_timestamp

_COLUMN_CHOICES = {
    "account_id": ["acct-1"] * 4
    + ["acct-2", "acct-3", "ACCT-1", "", "\U0001f680", None],
    "cloud_vendor": ["north", "north", "south", None],
    "service": ["ec2", "ec2", "eks", "s3", "cloudwatch", "EC2", "", None],
    "region": ["east", "east", "west", None],
    "resource_id": [f"res-{i}" for i in range(40)]
    + ["res-0"] * 20
    + ["", "r" * 1000, None],
    "usage_type": [
        "compute_hours",
        "requests",
        "iops",
        "log_ingest_gb",
        "data_transfer_gb",
        "REQUESTS",
        None,
    ],
    "unit": ["hours", "gb", None],
    "currency": ["USD", "USD", None],
    "team": ["team-03"] * 4
    + ["Team-3", "team003", "team 0", "team-3\n", " ", "", "～", "\U0001f680", None],
    "env": ["prod"] * 4
    + ["PROD", "prod ", "production", "stage", "staging", "dev", "K", None],
    "app": [
        "app-01",
        "app-01",
        "APP_1",
        "app--1",
        "app-123",
        'say "hi"\\',
        "tab\there",
        "É",
        None,
    ],
}
_COSTS = [
    "0",
    "0.004",
    "-0.004",
    "0.005",
    "0.5",
    "1",
    "1",
    "2.5",
    "-2.5",
    "3.333333",
    "10",
    "17",
    None,
]
_QUANTITIES = ["0", "0.1", "0.25", "-0.25", "1", "12.3456", "1000", None]
_SPIKE_FACTORS = {1: 4, 14: 9, 15: 7, 30: 5, 44: 6}

EDGE_CASE_RECORDS = [
    "{}",
    "[]",
    "null",
    "true",
    "0",
    '"heartbeat"',
    "upload interrupted",
    '{"usage_date":"2026-01-02","cost_usd":1',
    '{"usage_date":"2026-01-02","cost_usd":1} trailing',
    '{"usage_date":"2026-01-02"}{"usage_date":"2026-01-03"}',
    '{"usage_date":"2026-01-02"},{"cost_usd":5}',
    '{"usage_date":"2026-01-02"}]',
    '{"usage_date":"2026-01-02","cost_usd":1,"cost_usd":2}',
    '{"usage_date":"2026-01-02","tags":{"team":"a","team":"b"}}',
    '{"usage_date":"2026-01-02","cost_usd":NaN}',
    '{"usage_date":"2026-01-02",}',
    "{'usage_date':'2026-01-02'}",
    ' \t{"usage_date":"01/15/2026","cost_usd":"1.25","usage_qty":"2e1"}\r',
    '{"usage_date":"15-jAn-2026","cost_usd":0.0000005,"usage_qty":-0.00005}',
    '{"usage_date":"2026-02-30","cost_usd":"12,50","usage_qty":"NaN"}',
    '{"usage_date":"2026","cost_usd":" 1","usage_qty":"+1"}',
    '{"usage_date":"2026-01-15\\n","cost_usd":1e12,"usage_qty":true}',
    '{"usage_date":"2026-1-5","cost_usd":[1],"usage_qty":null}',
    '{"usage_date":20260115,"cost_usd":5e-7,"account_id":1068,"service":true,"region":1.0}',
    '{"USAGE_DATE":"2026-01-15","Cost_Usd":3,"TAGS":{"team":"a"},"tags":"none"}',
    '{"usage_date":"2026-01-15","tags":[{"team":"a"}],"\\u0073ervice":"escaped key"}',
    '{"usage_date":"2026-01-15","cost_usd":2,"service":{"z":1,"a":[true, null]},"unit":"{not json"}',
    '{"usage_date":"2026-01-15","cost_usd":4,"tags":{"team":null,"Team":7,"a.b":{"z":1,"a":2},"":""}}',
    '[{"usage_date":"2026-01-15","cost_usd":1.5,"resource_id":"in-array"},null,"text",[1,2],{}]',
    '[{"cost_usd":1,"cost_usd":2},{"usage_date":"2026-01-15","cost_usd":3,"a":{"b":{"c":[{}]}}}]',
]

_EDGE_CASE_FILENAMES = [
    "exports/dt=2026-02-30/unreal.json",
    "exports/dt=unknown/with space (copy).json",
    "exports/_hidden/.dot.json",
    "exports/100%25+a:b@c[1]*.json.gz",
    "../outside//name",
    "über/" + "ä" * 120,
    "exports",
]


def _generate_line_items(rng: Random) -> list[dict]:
    line_items = []
    for offset in [None, *range(20), *range(21, 50)]:
        for _ in range(25):
            cost = rng.choice(_COSTS)
            quantity = rng.choice(_QUANTITIES)
            factor = _SPIKE_FACTORS.get(offset, 1)
            ingest_ts = make_timestamp(
                (offset or 0) + rng.choice([-1, 0, 1, 1, 1, 1, 2, 9]),
                rng.choice([0, 23]),
            )
            line_items.append(
                {name: rng.choice(choices) for name, choices in _COLUMN_CHOICES.items()}
                | {
                    "usage_date": None if offset is None else day(offset),
                    "cost_usd": (
                        None if cost is None or offset == 9 else Decimal(cost) * factor
                    ),
                    "usage_qty": (
                        None if quantity is None else Decimal(quantity) * factor
                    ),
                    "filename": "bill.json",
                    "ingest_ts": ingest_ts,
                }
            )
    closed_account_item = line_items[30] | {
        "account_id": "closed",
        "usage_date": day(-100),
    }
    sentinel_date_items = [
        line_items[-1] | {"usage_date": sentinel}
        for sentinel in (date.min, date(1582, 10, 10))
    ]
    return [*line_items, *line_items[::50], closed_account_item, *sentinel_date_items]


def _to_json_record(line_item: dict) -> str:
    fields = {name: line_item[name] for name in _COLUMN_CHOICES} | {
        "usage_date": str(line_item["usage_date"])
    }
    amounts = {
        name: float(line_item[name])
        for name in ("usage_qty", "cost_usd")
        if line_item[name] is not None
    }
    tags = {name: fields.pop(name) for name in ("team", "env", "app")}
    return json.dumps(fields | amounts | {"tags": tags}, ensure_ascii=False)


def _make_export_files(line_items: list[dict]) -> list[dict]:
    files = []
    for i in range(50):
        records = [
            _to_json_record(item) for item in line_items[i * 25 + 20 : i * 25 + 28]
        ]
        multiline = i % 5 == 0
        body = (
            "[\n" + ",\n".join(records) + "\n]\n"
            if multiline
            else "\r\n \n".join(records)
        )
        files.append(file_row(f"exports/dt={day(i)}/part-{i}.json", body, multiline, i))
    return [
        *files,
        *(
            file_row(name, files[1]["body"], modified=index % 2)
            for index, name in enumerate(_EDGE_CASE_FILENAMES)
        ),
        file_row("odd/lines.json", "\n".join(EDGE_CASE_RECORDS)),
        file_row("odd/two_documents.json", "{}\n{}", multiline=True),
        file_row("odd/empty.json", ""),
        file_row("odd/blank.json", " \r\n\t", multiline=True),
        file_row("odd/blank_too.json", " \r\n\t"),
        file_row("odd/no_records.json", "[]\n[ ]"),
    ]


def _raw(files: list[dict]) -> list[dict]:
    def make_rows(filename: str, records: list, ingest_ts: datetime) -> list[dict]:
        return [
            {
                "ingest_ts": ingest_ts,
                "filename": filename,
                "file_row": row_number,
                "raw_json": record,
            }
            for row_number, record in enumerate(records, 1)
        ]

    rows = make_rows(
        "odd/lines.json",
        [*EDGE_CASE_RECORDS, None, ""],
        make_timestamp(43) - timedelta(microseconds=1),
    )
    for file in files[1:50:5] + files[3:50:5]:
        rows += make_rows(
            file["filename"], file["body"].split("\r\n \n"), file["modified_ts"]
        )
    reloaded = files[3]["body"].split("\r\n \n")
    rows += make_rows("again.json", reloaded, make_timestamp(9)) * 2 + make_rows(
        "reversed.json", reloaded[::-1], make_timestamp(9)
    )
    corrections = ['{"usage_date":"2026-01-02","cost_usd":99,"account_id":"new"}', None]
    return [
        *rows,
        *rows[:3],
        *make_rows(files[1]["filename"], corrections, make_timestamp(45, 3)),
    ]


def _make_stage_objects(files: list[dict]) -> list[dict]:
    json_lines, json_array = (files[i]["body"].encode() for i in (1, 0))
    compressed = gzip.compress(json_array)
    contents = [
        *(file["body"].encode() for file in files),
        compressed,
        gzip.compress(json_lines[:99]) + gzip.compress(json_lines[99:]),
        gzip.compress(b"\xef\xbb\xbf" + json_lines),
        gzip.compress(b""),
        b"\xef\xbb\xbf" + json_array,
        b'{\n "cost_usd": 1\n}',
        compressed[:-5],
        compressed[:40] + bytes(8) + compressed[48:],
        compressed + b"stray",
        json_array[:-9],
        json_lines + b"\n\xff",
        b"stray text\n" + json_lines,
        b"",
    ]
    return [
        {
            "filename": f"{partition_dir}/{i} {modified}.json",
            "modified_ts": make_timestamp(modified),
            "content": content,
        }
        for i, content in enumerate(contents)
        for partition_dir, modified in [
            (f"exports/dt={day(i % 3)}", 42),
            ("exports/dt=2026-02-30", 43),
        ]
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    line_items = _generate_line_items(Random(7))
    files = _make_export_files(line_items)
    state = [
        ("last_transform_dt/acct-1", "2026-01-20"),
        ("last_transform_dt/acct-1", "2026-01-20"),
        ("last_transform_dt/acct-1", "2026-02-30"),
        ("last_transform_dt/acct-2", "2027-01-01"),
        ("last_transform_dt/acct-2", None),
        ("last_transform_dt/", "2026-02-01 "),
        ("LAST_TRANSFORM_DT", "2026-01-01"),
        (None, "orphan"),
    ]
    rates = [
        ("compute_hours", "north", day(0), Decimal("0.5")),
        ("compute_hours", "north", day(10), Decimal("0.00000002")),
        ("compute_hours", "north", day(10), Decimal("0.7")),
        ("compute_hours", "north", day(20), None),
        ("requests", "south", day(5), Decimal("0.000002")),
        ("requests", "south", day(5), Decimal("0.000002")),
        ("iops", "north", None, Decimal("1")),
        ("iops", None, day(0), Decimal("1")),
        ("iops", "south", day(400), Decimal("1")),
    ]
    notes = [
        None,
        "",
        "s3cache ec2_spot",
        "S3, RDS and ec2",
        "iops\nrequests",
        "és3é EKS",
        "cloudwatch data_transfer_gb DATA_TRANSFER_GB",
        "filler " * 2000 + "lambda",
    ]
    return {
        "cost_lines": line_items,
        "usage_lines": line_items,
        "export_files": files,
        "stage_objects": _make_stage_objects(files),
        "watched_spend": line_items,
        "anomaly_marks": [
            item | {"kind": kind}
            for item in line_items[::90]
            for kind in ("level", "level", None)
        ],
        "cost_raw": _raw(files),
        "job_state": [
            dict(zip(["state_key", "state_value"], entry)) for entry in state
        ],
        "usage_rates": [
            dict(zip(["usage_type", "cloud_vendor", "valid_from", "rate_usd"], rate))
            for rate in rates
        ],
        "cause_notes": [
            {"note_id": note_id, "note_text": text}
            for note_id, text in enumerate(notes)
        ],
    }
