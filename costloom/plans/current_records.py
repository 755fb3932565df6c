"""Maintain the latest version of each record when files are reloaded with corrections.

Records are keyed by ``filename`` and ``file_row`` and deduplicated by latest ``ingest_ts``. The table is
partitioned by folder date, so a merge rewrites only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    flatten,
    max_by,
    size,
)
from pyspark.sql.types import (
    ArrayType,
    DateType,
    StructField,
    StructType,
    TimestampNTZType,
)

from costloom.functions.dates import folder_date, is_in_dates
from costloom.operators.relational import collect_distinct_days
from costloom.schemas import RAW
from costloom.sources.stored_table import StoredTable
from costloom.sources.warehouse import Warehouse

_RECORD_KEY_COLUMNS = ["folder_date", "filename", "file_row"]
_SCHEMA = StructType(
    [
        *RAW.fields,
        StructField("load_times", ArrayType(TimestampNTZType())),
        StructField("folder_date", DateType()),
    ]
)


class CurrentRecords:
    """Table holding the latest version of each record and a small array of its load timestamps."""

    def __init__(self, warehouse: Warehouse):
        path = f"{warehouse.root}/curated/current_records"
        self._records = StoredTable(
            warehouse.spark, path, _SCHEMA, "folder_date", rebalances=False
        )

    def merge(self, raw: DataFrame) -> None:
        """Upsert raw rows. The merge is idempotent and order-independent, so it is safe to retry if interrupted."""
        source_df = raw.select(
            *RAW.names,
            array("ingest_ts").alias("load_times"),
            folder_date().alias("folder_date"),
        )
        partition_filter = is_in_dates(
            col("folder_date"), collect_distinct_days(source_df, "folder_date")
        )
        latest_df = (
            self._records.read()
            .filter(partition_filter)
            .unionByName(source_df)
            # A single shuffle co-locates each record's versions and limits the file count per date partition.
            .repartitionByRange(*_RECORD_KEY_COLUMNS)
            .groupBy(*_RECORD_KEY_COLUMNS)
            .agg(
                F.max("ingest_ts").alias("ingest_ts"),
                max_by("raw_json", "ingest_ts").alias("raw_json"),
                array_distinct(flatten(collect_set("load_times"))).alias("load_times"),
            )
        )
        self._records.replace_days(latest_df)

    def read(self) -> DataFrame:
        """Return the current records in the raw schema expected by ``build_fact``, plus ``load_count``."""
        return self._records.read().select(
            *RAW.names, size("load_times").cast("bigint").alias("load_count")
        )
