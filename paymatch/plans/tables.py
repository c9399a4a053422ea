"""Reading the input tables of a data folder and choosing a work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; ledger batches, "
                           "stream checkpoints and reports are written under it")
    return found.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/paymatch/{purpose}-{uuid.uuid4().hex}"


def free_shuffled_rows(spark: SparkSession) -> None:
    """Let Spark delete the shuffled rows of finished steps.

    It does so once the driver's JVM has noticed that nothing refers to them, which may take
    until the disks are full; asking it to look is enough.
    """
    spark.sparkContext._jvm.System.gc()


def stored_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back, so that later steps do not compute it again."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    free_shuffled_rows(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)
