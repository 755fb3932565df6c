"""Generation tracking that determines which files exported by this library are current.

Each write creates new ``exports/dt=<day>/generation=<name>/`` folders and is committed once its marker exists in
``exports/generations/``. It then supersedes either all earlier generations or only the date partitions it contains.
This makes overwrites atomic and lets a later run overwrite an export without deleting an earlier run's files.
"""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_extract

from costloom.sources import filesystem

EXPORT_FOLDER = "exports"
MARKER_FOLDER = f"{EXPORT_FOLDER}/generations"

_GENERATION_NAME_PATTERN = "[0-9]{8}-(?:all|days)-[0-9a-f]{8}"


def new_generation_name(
    spark: SparkSession, stage_path: str, replaces_all: bool
) -> str:
    """Generate a name that sorts after all committed generations and does not collide with aborted writes."""
    sequence_number = (
        len(filesystem.list_names(spark, f"{stage_path}/{MARKER_FOLDER}")) + 1
    )
    return f"{sequence_number:08d}-{'all' if replaces_all else 'days'}-{uuid.uuid4().hex[:8]}"


def list_all_folders(spark: SparkSession, stage_path: str) -> list[str]:
    """List all generation folders relative to the stage, oldest first within each date partition."""
    return filesystem.find(spark, stage_path, f"{EXPORT_FOLDER}/dt=*/generation=*")


def list_current_folders(spark: SparkSession, stage_path: str) -> list[str]:
    """List the latest committed generation folder for each date partition in the current export."""
    committed_names = filesystem.list_names(spark, f"{stage_path}/{MARKER_FOLDER}")
    if not committed_names:
        return []
    last_full_overwrite = max(
        (name for name in committed_names if "-all-" in name), default=""
    )
    active_names = {name for name in committed_names if name >= last_full_overwrite}
    folder_parts = (
        folder.rpartition("=") for folder in list_all_folders(spark, stage_path)
    )
    return list(
        {
            prefix: f"{prefix}={name}"
            for prefix, _, name in folder_parts
            if name in active_names
        }.values()
    )


def extract_generation_folder(filename: Column) -> Column:
    """Extract a file's generation folder, or an empty string if the file was not exported by this library."""
    return regexp_extract(
        filename,
        rf"\A({EXPORT_FOLDER}/dt=[^/]*/generation={_GENERATION_NAME_PATTERN})/",
        1,
    )


def is_marker(filename: Column) -> Column:
    """Return a boolean column indicating whether a staged file is a generation's commit marker."""
    return filename.rlike(rf"\A{MARKER_FOLDER}/{_GENERATION_NAME_PATTERN}\z")
