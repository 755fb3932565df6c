"""Persistent key-value state for the transform job."""

from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from costloom.functions.dates import parse_iso_date
from costloom.operators.markers import TRANSFORM_WATERMARK_KEY, advance_watermarks
from costloom.operators.relational import get_rows_to_insert
from costloom.schemas import STATE
from costloom.sources.warehouse import STATE_TABLE, Warehouse

DEFAULT_STATE = {TRANSFORM_WATERMARK_KEY: None}


def seed_state(
    warehouse: Warehouse, defaults: Mapping[str, str | None] = DEFAULT_STATE
) -> None:
    """Insert defaults for missing keys without modifying existing rows."""
    defaults_df = _create_state_df(warehouse.spark, defaults)
    warehouse.state.append(
        get_rows_to_insert(defaults_df, warehouse.state.read(), ["state_key"])
    )


def read_watermark(warehouse: Warehouse) -> date | None:
    """Return the latest transformed load date, or None before the first run."""
    watermarks = warehouse.state.read().filter(
        col("state_key") == TRANSFORM_WATERMARK_KEY
    )
    return watermarks.agg(F.max(parse_iso_date(col("state_value")))).first()[0]


def store_watermark(warehouse: Warehouse, day: date) -> None:
    """Record that all loads up to and including ``day`` have been transformed."""
    other_rows = warehouse.state.read().filter(
        ~col("state_key").eqNullSafe(TRANSFORM_WATERMARK_KEY)
    )
    warehouse.state.replace(
        other_rows.unionByName(
            _create_state_df(
                warehouse.spark, {TRANSFORM_WATERMARK_KEY: day.isoformat()}
            )
        )
    )


def advance_account_watermarks(
    warehouse: Warehouse, line_items: DataFrame
) -> DataFrame:
    """Atomically advance all account watermarks and return the persisted state with each row's ``outcome``."""
    return warehouse.publish(
        STATE_TABLE, advance_watermarks(warehouse.state.read(), line_items)
    )


def _create_state_df(
    spark: SparkSession, entries: Mapping[str, str | None]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table([list(entries), list(entries.values())], STATE.names), STATE
    )
