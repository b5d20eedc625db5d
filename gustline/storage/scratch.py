"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gustline.storage.files import FileSystem


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gustline-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    scratch_dir = f"{_get_scratch_root(spark).rstrip('/')}/{prefix}_{uuid.uuid4().hex}"
    fs = FileSystem(spark, scratch_dir)
    fs.make_folder(scratch_dir)
    fs.remove_at_exit(scratch_dir)
    return fs.qualified(scratch_dir)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics, so a later join broadcasts the result if and only if it is small.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute an integer aggregate in the same pass. The metric is 0 for empty input."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), prefix
    )
    return materialized_df, observation.get.get("measure") or 0
