"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the folder that ``spark.checkpoint.dir`` names."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/costloom/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to scratch space and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    folder = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="costloom-"))
    return sc.getCheckpointDir()
