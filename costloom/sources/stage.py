"""The staging folder for incoming JSON billing files."""

import re
from collections.abc import Iterable
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    substr,
    timestamp_millis,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from costloom.functions.dates import to_utc_ntz
from costloom.session import tuned_for_small_files
from costloom.sources import filesystem, generations
from costloom.sources.scratch import scratch_folder
from costloom.sources.stage_arrivals import StageArrivals
from costloom.sources.stage_writer import NAME_SEGMENT_SEPARATOR, SUFFIXES, write_files
from costloom.sources.task_files import can_reach

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST = r"\A[^/]*:(?://[^/]*)?"
_SUFFIX = rf"(?:{'|'.join(SUFFIXES.values())})\z"

# By default a file stream ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"
CHUNK_BYTES = 1024**2


def to_binary_contents(files_df: DataFrame) -> DataFrame:
    """Normalize files to ``filename, multiline, content``, given either a text ``body`` and layout, or raw bytes."""
    if "body" in files_df.columns:
        return files_df.select(
            "filename", "multiline", col("body").cast("binary").alias("content")
        )
    multiline = (
        col("multiline")
        if "multiline" in files_df.columns
        else lit(None).cast("boolean")
    )
    return files_df.select("filename", multiline.alias("multiline"), "content")


def split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split files into ``filename, multiline, piece, is_last`` rows, so Python workers need not buffer whole files.

    Chunk order is preserved only until the next shuffle.
    """
    sized_df = to_binary_contents(files_df).withColumn(
        "size", greatest(length("content"), lit(1))
    )
    offsets_df = sized_df.withColumn(
        "start", explode(sequence(lit(1), "size", lit(CHUNK_BYTES)))
    )
    chunk = substr("content", "start", lit(CHUNK_BYTES))
    is_last = col("size") - col("start") < CHUNK_BYTES
    return offsets_df.select(
        "filename", "multiline", chunk.alias("piece"), is_last.alias("is_last")
    )


class Stage:
    """A folder of JSON files of any layout, plain or gzip. A ``filename`` is a path relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        filesystem.make_folder(spark, self.path)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Stage":
        """Create an empty stage in shared scratch space, for a one-off run."""
        return cls(spark, scratch_folder(spark, "stage"))

    @cached_property
    def path_for_tasks(self) -> str | None:
        """The stage path for Python tasks, or None if only Spark's built-in readers can access it."""
        folder = filesystem.resolve_mount_path(self.spark, self.path)
        return folder if can_reach(folder) else None

    def put(self, files_df: DataFrame) -> None:
        """Write each row as a file, byte for byte, preserving its filename and its layout if known.

        Files that are already staged are not overwritten, so an interrupted put is safe to retry.
        """
        write_partition = partial(
            write_files, filesystem.resolve_mount_path(self.spark, self.path)
        )
        with tuned_for_small_files(files_df.sparkSession):
            split_into_chunks(files_df).mapInArrow(
                write_partition, "files long"
            ).write.format("noop").mode("append").save()

    def listing(self, with_empty: bool = True) -> DataFrame:
        """List ``path, filename, size_bytes, modified_ts`` of the currently staged files, without opening them.

        Superseded export files are excluded. Empty files have a null path and timestamp.
        """
        with tuned_for_small_files(self.spark):
            scan_df = self._scan(self.spark.read)
        files_df = self._describe(scan_df)
        if with_empty:
            uris_df = self.spark.createDataFrame(
                pa.table(
                    {"uri": pa.array(filesystem.input_files(scan_df), pa.string())}
                )
            )
            names_df = uris_df.select(
                self._filename(_percent_decode(col("uri"))).alias("filename")
            ).distinct()
            files_df = names_df.join(files_df, "filename", "left").fillna(
                0, ["size_bytes"]
            )
        return self.current(files_df)

    def arrivals(self, bytes_per_batch: int) -> DataFrame:
        """Stream the ``listing`` columns for each non-empty file as it arrives, at least once. No file is opened.

        Tasks list the changed folders. If they cannot access the stage, fall back to Spark's file stream source,
        rate-limited to ``bytes_per_batch`` per trigger.
        """
        if not self.path_for_tasks:
            reader = self.spark.readStream.options(
                maxBytesPerTrigger=bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
            )
            return self._describe(self._scan(reader))
        self.spark.dataSource.register(StageArrivals)
        reader = self.spark.readStream.format(StageArrivals.name())
        cores = self.spark.sparkContext.defaultParallelism
        files_df = reader.load(stage=self.path_for_tasks, tasks=cores)
        path = concat(lit(self.path.rstrip("/")), "name")
        modified_ts = timestamp_millis("modified_ms")
        return self._describe(
            files_df.withColumns({"path": path, "modificationTime": modified_ts})
        )

    def current(self, files_df: DataFrame) -> DataFrame:
        """Filter to the files to load, excluding export markers and incomplete or superseded export files."""
        name = col("filename")
        folders = generations.list_current_folders(self.spark, self.path)
        return files_df.filter(
            generations.extract_generation_folder(name).isin("", *folders)
            & ~generations.is_marker(name)
        )

    def has_own_export(self) -> bool:
        """Return whether this library has started an export in this stage."""
        return bool(filesystem.find(self.spark, self.path, generations.MARKER_FOLDER))

    def read(self, paths: Iterable[str]) -> DataFrame:
        """Read the given files as ``filename, multiline, content``. ``multiline`` is null if the layout is unknown."""
        files_df = self.spark.read.load(
            list(map(filesystem.literal, paths)), "binaryFile", _BINARY_FILE_SCHEMA
        )
        return files_df.select(*self._name_and_layout(col("path")), "content")

    def addresses(self, listing_df: DataFrame) -> DataFrame:
        """Return ``filename, multiline, name`` for each listed file, with ``name`` relative to ``path_for_tasks``."""
        return listing_df.select(
            *self._name_and_layout(col("path")),
            self._relative(col("path")).alias("name"),
        )

    def read_lines(self, paths: Iterable[str]) -> DataFrame:
        """Read files as ``filename, block_start`` and binary ``line``. Blocks are read in parallel, each in order."""
        return self.spark.read.text(
            list(map(filesystem.literal, paths)), lineSep="\n"
        ).select(
            self._filename(_percent_decode(col("_metadata.file_path"))).alias(
                "filename"
            ),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").cast("binary").alias("line"),
        )

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.load(
            filesystem.literal(self.path),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
        )

    def _describe(self, files_df: DataFrame) -> DataFrame:
        return files_df.select(
            "path",
            self._filename(col("path")).alias("filename"),
            col("length").alias("size_bytes"),
            to_utc_ntz(col("modificationTime")).alias("modified_ts"),
        )

    def _name_and_layout(self, path: Column) -> tuple[Column, Column]:
        multiline = when(path.endswith(SUFFIXES[True]), True).when(
            path.endswith(SUFFIXES[False]), False
        )
        return self._filename(path).alias("filename"), multiline.alias("multiline")

    def _relative(self, path: Column) -> Column:
        # Readers report the scheme as either 'file:' or 'file://', so strip it before removing the folder prefix.
        folder = re.sub(_SCHEME_AND_HOST, "", self.path).rstrip("/")
        return substr(regexp_replace(path, _SCHEME_AND_HOST, ""), lit(len(folder) + 2))

    def _filename(self, path: Column) -> Column:
        name = self._relative(path)
        decoded_name = _percent_decode(
            regexp_replace(name, f"{NAME_SEGMENT_SEPARATOR}|{_SUFFIX}", "")
        )
        return coalesce(when(name.rlike(_SUFFIX), decoded_name), name)


def _percent_decode(path: Column) -> Column:
    # Escape plus signs: they are literal in paths, but form decoding would turn them into spaces.
    return try_url_decode(replace(path, lit("+"), lit("%2B")))
