"""A consecutive 1-based rank over a whole DataFrame without one-task windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymatch.plans.tables import work_dir

#: ``monotonically_increasing_id`` holds the row's place in its partition in so many low bits.
_PLACE_BITS = 33


def global_rank(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    The rows are dealt out in ranges of all ``order`` columns, so many rows with the same
    first value do not meet in one task, and written once under ``spark.checkpoint.dir``.
    A row's rank is its place in its range plus the rows of all earlier ranges; only the
    ranges' row counts meet in one task.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, "ranked")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    rows = (spark.read.parquet(path).withColumn("_range", F.shiftright("_at", _PLACE_BITS))
            .withColumn("_place", F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    return (rows.join(offsets, "_range")
            .withColumn(name, F.col("_offset") + F.col("_place") + 1).drop("_at", "_range", "_place", "_offset"))
