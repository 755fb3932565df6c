"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _fetch_string_array(spark: SparkSession, java_array) -> list[str]:
    """Fetch a Java array as a list of strings, avoiding a Py4J round trip per element."""
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    )
    return joined.split("\0") if joined else []


def _sorted_paths(spark: SparkSession, statuses) -> list[str]:
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return [] if paths is None else sorted(_fetch_string_array(spark, paths))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark uses to report file paths."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_mount_path(spark: SparkSession, folder: str) -> str:
    """Resolve an existing folder to its physical path, for code without access to the cluster's mount table."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.resolvePath(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        path.rpartition("/")[2]
        for path in _sorted_paths(spark, fs.listStatus(hadoop_path))
    ]


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to ``folder``, that match a glob pattern such as ``*/part-*``."""
    fs, hadoop_path = _resolve(spark, f"{literal(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        "/".join(path.split("/")[-depth:])
        for path in _sorted_paths(spark, fs.globStatus(hadoop_path))
    ]


def input_files(df: DataFrame) -> list[str]:
    """Return the URIs of a DataFrame's input files, including empty files that produce no rows."""
    return _fetch_string_array(df.sparkSession, df._jdf.inputFiles())


def read_head(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(max_bytes))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file containing a single newline. Its existence signals completion atomically."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    stream.write(ord("\n"))
    stream.close()


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for randomly named folders that the caller created in this run."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)
