"""The tables that the jobs maintain, all under one root folder."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costloom import schemas
from costloom.functions.dates import load_day
from costloom.session import run_concurrently
from costloom.sources.scratch import scratch_folder
from costloom.sources.stored_table import Check, StoredTable

STATE_TABLE = "state"


class RawTable(StoredTable):
    """Raw records partitioned by load date. Each load falls into a single partition, so no shuffle is needed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.RAW, "loads_from", rebalances=False)

    def _with_day(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.day_column in df.columns
            else df.withColumn(self.day_column, load_day())
        )


class Warehouse:
    """Provides access to job state, the raw and typed records, and any other table by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = self.table(STATE_TABLE, schemas.STATE)
        self.raw = RawTable(spark, f"{self.root}/raw/records")
        self.withdrawn = self.table("curated/withdrawn_files", schemas.FILENAMES)
        self.fact = self.table("curated/fact", schemas.FACT, day_column="usage_date")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, for a one-off run."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(
        self, name: str, schema: StructType | None = None, day_column: str | None = None
    ) -> StoredTable:
        """Return a handle to the named table, such as ``reports/daily``, whether or not it exists yet."""
        return StoredTable(self.spark, f"{self.root}/{name}", schema, day_column)

    def publish(
        self,
        name: str,
        df: DataFrame,
        day_column: str | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite the named table with ``df``, provided that it passes ``check``, and return the stored rows."""
        table = self.table(name, df.schema, day_column)
        table.replace(df, check=check)
        return table.read()

    def publish_all(
        self, folder: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Publish independent tables concurrently, each as ``<folder>/<name>``."""
        writes = {
            name: partial(self.publish, f"{folder}/{name}", df)
            for name, df in tables.items()
        }
        return run_concurrently(self.spark, writes)
