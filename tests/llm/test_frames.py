"""Tests for the shared DataFrame helpers on heavily skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    sha2,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from costloom.llm.frames import row_key, stored

# These settings make Spark plan a few megabytes of data the way it would plan terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def large(spark):
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session


def test_row_key_is_unique_for_distinct_texts_with_null_ids(spark):
    text = sha2(col("id").cast("string"), 256)
    docs_df = spark.range(400_000).select(
        lit(None).cast("long").alias("doc_id"), text.alias("text")
    )
    assert docs_df.select(row_key().alias("key")).distinct().count() == 400_000


def test_skewed_join_key_is_split_despite_downstream_group_by(large):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    members_df = large.range(0, 150_000, 1, 8).select(
        skewed_key.alias("group"), xxhash64("id").alias("payload")
    )
    joined_df = members_df.join(large.range(150_000).toDF("group"), "group").withColumn(
        "task", spark_partition_id()
    )
    groups_df = joined_df.groupBy("group").agg(
        count("*"), size(collect_set("task")), F.max("payload")
    )
    _, num_rows, num_tasks, _ = (
        stored(groups_df, "groups").filter(col("group") == 0).first()
    )
    assert num_rows == 50_000 and num_tasks >= 4


def test_stored_preserves_session_config(large):
    original_conf = large.conf.getAll
    stored(large.range(1), "one")
    assert large.conf.getAll == original_conf
