"""Intermediate results, stored under ``spark.checkpoint.dir`` so they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from matchmart.storage.files import HadoopDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _new_temp_path(spark: SparkSession, parent_dir: str) -> str:
    name = f"matchmart-{uuid.uuid4().hex}"
    HadoopDirectory(spark, parent_dir).create_temporary(name)
    return f"{parent_dir.rstrip('/')}/{name}"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = _new_temp_path(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return _new_temp_path(spark, get_shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_via_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to Parquet and reading it back, for iterative self-joins.

    A checkpoint keeps the planner's size estimate, which each self-join squares. After about ten
    iterations it has millions of digits and planning stalls. A Parquet scan uses the actual size.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
