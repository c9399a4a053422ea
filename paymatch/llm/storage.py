"""Intermediate tables and binary files in the folder that every machine of the cluster shares."""

from __future__ import annotations

import re
from collections.abc import MutableMapping
from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from paymatch.plans.tables import work_dir


#: Folders of tables that this process has stored.
_STORED: MutableMapping[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned here, once nothing reads them any more."""
    for table in tables:
        path = _STORED.pop(table)
        folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps then start from the stored rows: the work before is not repeated,
    and a lost executor loses nothing.  Spark deletes shuffled rows once the driver's JVM has
    noticed that nothing refers to them; asking it to look keeps disks from filling up.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """Address of a fresh shared folder, in the form :func:`open_folder` takes."""
    return re.sub(r"^(file:)?/+", "file:///", work_dir(spark, purpose))


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, for use inside tasks."""
    return fs.FileSystem.from_uri(address)
