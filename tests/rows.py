"""Helpers for building small test inputs."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costloom import schemas
from costloom.sources import filesystem
from costloom.sources.tables import INPUT_SCHEMAS, table_path

FIRST_DAY = date(2026, 1, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2026-01-01 (a Thursday)."""
    return FIRST_DAY + timedelta(days=offset)


def make_timestamp(offset: int, hour: int = 0) -> datetime:
    return datetime(2026, 1, 1, hour) + timedelta(days=offset)


def make_line_item(offset: int | None, cost: object, **overrides: object) -> dict:
    """Build a line item for the given day offset, ingested the next day. Unspecified columns are null."""
    return {
        "usage_date": None if offset is None else day(offset),
        "cost_usd": None if cost is None else Decimal(str(cost)),
        "filename": "bill.json",
        "ingest_ts": make_timestamp((offset or 0) + 1),
        **overrides,
    }


def make_daily_series(*costs: object, **overrides: object) -> list[dict]:
    """Build one line item per cost, on consecutive days."""
    return [
        make_line_item(offset, cost, **overrides) for offset, cost in enumerate(costs)
    ]


def make_raw_row(
    text: str | None, filename: str = "bill.json", file_row: int = 1, loaded: int = 0
) -> dict:
    return {
        "ingest_ts": make_timestamp(loaded),
        "filename": filename,
        "file_row": file_row,
        "raw_json": text,
    }


def file_row(
    filename: str, body: str, multiline: bool = False, modified: int = 0
) -> dict:
    return {
        "filename": filename,
        "modified_ts": make_timestamp(modified),
        "multiline": multiline,
        "body": body,
    }


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.COST_LINES
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, rows, schemas.RAW)


def make_export_files_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, rows, schemas.EXPORT_FILES)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in DataFrame order as tuples, or as scalars if there is only one column."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def stops_before_commit(path_substring: str) -> Iterator[None]:
    """Fail any commit marker write whose path contains ``path_substring``, and assert that the block raises."""
    original_write_marker = filesystem.write_marker

    def write_marker_or_fail(spark: SparkSession, path: str) -> None:
        if path_substring in path:
            raise OSError("simulated stop")
        original_write_marker(spark, path)

    with mock.patch.object(filesystem, "write_marker", write_marker_or_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield
