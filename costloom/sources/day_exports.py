"""JSON Lines exports in the staging folder, partitioned by date under ``exports/dt=YYYY-MM-DD/``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from costloom.functions.dates import folder_date
from costloom.session import tuned_for_small_files
from costloom.sources import filesystem, generations
from costloom.sources.generations import EXPORT_FOLDER, MARKER_FOLDER
from costloom.sources.stage import Stage

UNDATED_FOLDER = "undated"

# About 30 MB of JSON per file, small enough for a single task to load.
RECORDS_PER_FILE = 100_000


class DayExport:
    """A date-partitioned export in a stage, supporting full and partition overwrites across runs.

    Overwrites are atomic: once committed, stage listings and loads no longer see the old files. Superseded files
    written by this instance are then deleted; files from earlier runs are left to retention policies. Vendor
    deliveries use the same layout, so a non-empty export folder not created by this library is rejected.
    If ``compressed`` is set, new files are gzipped to about a tenth of the size. Reads and loads support both formats.
    """

    def __init__(self, stage: Stage, compressed: bool = False):
        self.stage = stage
        self.compressed = compressed
        self.path = f"{stage.path}/{EXPORT_FOLDER}"
        self._own_generations: list[str] = []
        if filesystem.list_names(stage.spark, self.path) and not stage.has_own_export():
            raise FileExistsError(
                f"{self.path} holds files of another system; export to a new stage"
            )
        filesystem.make_folder(stage.spark, f"{stage.path}/{MARKER_FOLDER}")

    def overwrite(self, records_df: DataFrame) -> None:
        """Overwrite the entire export with the nested cost records, partitioned by ``usage_date``."""
        self._write(records_df, replaces_all=True)

    def overwrite_days(self, records_df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``records_df``."""
        self._write(records_df, replaces_all=False)

    def read(self, fields: str) -> DataFrame:
        """Read all exported records using the DDL schema ``fields``, and add a ``folder_date`` column."""
        spark = self.stage.spark
        folders = [f"{self.stage.path}/{folder}" for folder in self._current()]
        with tuned_for_small_files(spark):
            reader = spark.read.option("basePath", self.path)
            records_df = reader.json(
                list(map(filesystem.literal, folders)),
                f"{fields}, dt string",
                mode="FAILFAST",
            )
        return records_df.withColumn("folder_date", col("dt").try_cast("date")).drop(
            "dt", "generation"
        )

    def listing(self) -> DataFrame:
        """Return one row per exported file, with its partition date, size and modification time."""
        files_df = self.stage.listing(with_empty=False).filter(
            generations.extract_generation_folder(col("filename")) != ""
        )
        return files_df.select(
            "filename", folder_date().alias("folder_date"), "size_bytes", "modified_ts"
        )

    def holds(self, filename: Column) -> Column:
        """Return a boolean column indicating whether ``filename`` belongs to the current export."""
        return generations.extract_generation_folder(filename).isin(self._current())

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which are safe to delete once no job reads or writes them."""
        unused = set(
            generations.list_all_folders(self.stage.spark, self.stage.path)
        ) - set(self._current())
        return [f"{self.stage.path}/{folder}" for folder in sorted(unused)]

    def _current(self) -> list[str]:
        return generations.list_current_folders(self.stage.spark, self.stage.path)

    def _write(self, records_df: DataFrame, replaces_all: bool) -> None:
        spark = self.stage.spark
        generation = generations.new_generation_name(
            spark, self.stage.path, replaces_all
        )
        partition_value = coalesce(
            col("usage_date").cast("string"), lit(UNDATED_FOLDER)
        )
        writer = (
            records_df.withColumn("dt", partition_value)
            # Rebalance to write few files per date while still splitting skewed partitions across tasks.
            .hint("rebalance", "dt")
            .withColumn("generation", lit(generation))
            .write.partitionBy("dt", "generation")
            .mode("append")
            .option("maxRecordsPerFile", RECORDS_PER_FILE)
        )
        with tuned_for_small_files(spark):
            writer.json(
                self.path,
                compression="gzip" if self.compressed else "none",
                ignoreNullFields=True,
            )
        filesystem.write_marker(
            spark, f"{self.stage.path}/{MARKER_FOLDER}/{generation}"
        )
        for unused_folder in self.unused_folders() if self._own_generations else ():
            if unused_folder.rpartition("=")[2] in self._own_generations:
                filesystem.remove_temp_folder(spark, unused_folder)
        self._own_generations.append(generation)
