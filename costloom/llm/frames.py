"""DataFrame and Column helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, transform, xxhash64

from costloom.sources.scratch import scratch_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STEP_SETTINGS = {
    # Clean up shuffle files as soon as a write finishes instead of deferring it.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default, AQE does not split a skewed join key if the next step groups by it, to avoid an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame in shared scratch storage and read it back, truncating lineage to avoid recomputation.

    Materialise an aggregate before joining it back to its input; otherwise AQE cannot split a skewed key.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    with step_settings(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily force skew join optimisation and shuffle file cleanup after each write."""
    previous_conf = {key: spark.conf.get(key, None) for key in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def row_key() -> Column:
    """Return a document join key that works even when ``doc_id`` is null or shared by different texts."""
    return F.struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the narrow side of a join with document texts.

    That side grows with the corpus, so it must not be broadcast. The hint also avoids sorting the texts.
    """
    return rows.hint("shuffle_hash")


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``findings`` to the documents and set the columns returned by ``build_columns(finding)``.

    ``findings`` must have at most one ``key, finding`` row per ``row_key``. Unmatched documents get a null finding.
    """
    key_col = temp_column_name()
    finding_col = temp_column_name()
    aliased_findings = findings.select(
        col("key").alias(key_col), col("finding").alias(finding_col)
    )
    joined = docs.withColumn(key_col, row_key()).join(
        hint_shuffle_hash(aliased_findings), key_col, "left"
    )
    return joined.withColumns(dict(build_columns(col(finding_col)))).drop(
        key_col, finding_col
    )


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the documents on ``row_key`` against the single-column DataFrame ``keys``."""
    key_col = temp_column_name()
    return (
        docs.withColumn(key_col, row_key())
        .join(hint_shuffle_hash(keys.toDF(key_col)), key_col, "anti")
        .drop(key_col)
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into columns, replacing any with the same name."""
    struct_col = temp_column_name()
    with_struct = rows.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a unique temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
