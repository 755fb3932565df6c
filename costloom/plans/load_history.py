"""Per-file load status, tracked so that loads do not have to scan the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from costloom.functions.dates import folder_date
from costloom.operators.relational import join_null_safe
from costloom.schemas import LOADED_FILES, RECORDLESS_FILES
from costloom.sources.warehouse import Warehouse

_FILE_VERSION_COLUMNS = ["filename", "size_bytes", "modified_ts"]


class LoadHistory:
    """Tracks ingestion into the raw table using two small metadata tables.

    ``loaded`` is synced from the raw table, so it stays correct after an interruption; its files are never reloaded.
    ``recordless`` lists empty files and unreadable files, the latter with their ``fault``. These are retried
    when they change, so a corrected or completed file can be loaded under the same name.
    """

    def __init__(self, warehouse: Warehouse):
        self._raw = warehouse.raw
        self.loaded = warehouse.table("raw/loaded_files", LOADED_FILES)
        self.recordless = warehouse.table("raw/recordless_files", RECORDLESS_FILES)

    def loaded_files(self) -> DataFrame:
        """Sync with the raw table and return ``filename, raw_rows`` for all loaded files."""
        self.loaded.follow(self._raw, _count_rows_per_file)
        return self.loaded.read()

    def raw_rows(self) -> int:
        """Return the row count of the raw table."""
        return (
            self.loaded.read_as_follower(self._raw, _count_rows_per_file)
            .agg(F.sum("raw_rows"))
            .first()[0]
            or 0
        )

    def fold(self) -> None:
        """Compact both tables so small files do not accumulate across loads."""
        self.loaded.fold()
        self.recordless.fold()

    def pending(self, listing: DataFrame) -> DataFrame:
        """Filter a stage listing to the files that have not been processed yet."""
        if self._raw.exists():
            listing = listing.join(self.loaded_files(), "filename", "anti")
        if self.recordless.exists():
            listing = join_null_safe(
                listing, self.recordless.read(), _FILE_VERSION_COLUMNS, "anti"
            )
        return listing

    def status(self, listing: DataFrame) -> DataFrame:
        """Summarize a listing's loaded, failed and pending files per date folder. Read-only."""
        loaded = self.loaded.read_as_follower(self._raw, _count_rows_per_file)
        row_counts = loaded.groupBy("filename").agg(F.sum("raw_rows").alias("raw_rows"))
        skipped = (
            self.recordless.read()
            .groupBy(*_FILE_VERSION_COLUMNS)
            .agg(F.max("fault").isNotNull().alias("failed"))
        )
        files = join_null_safe(
            listing.join(row_counts, "filename", "left"),
            skipped,
            _FILE_VERSION_COLUMNS,
            "left",
        )
        failed = when(col("raw_rows").isNotNull(), False).otherwise(col("failed"))
        return files.groupBy(folder_date().alias("folder_date")).agg(
            count_if(~failed).alias("loaded_files"),
            count_if(failed).alias("failed_files"),
            count_if(failed.isNull()).alias("pending_files"),
            F.sum(when(failed.isNull(), col("size_bytes")).otherwise(0)).alias(
                "pending_bytes"
            ),
            coalesce(F.sum("raw_rows"), lit(0)).alias("raw_rows"),
        )


def _count_rows_per_file(raw: DataFrame) -> DataFrame:
    return raw.groupBy("filename").agg(count("*").alias("raw_rows"))
