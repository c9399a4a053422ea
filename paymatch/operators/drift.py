"""Feed files whose columns look different from those of all other files."""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymatch.feeds import ACQUIRER_COLUMNS, GATEWAY_COLUMNS


def shape(value: Column) -> Column:
    """A value with each digit as 9 and each unbroken run of letters as A."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "A"), "[0-9]", "9")


def column_drift(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per file and column: its rows, NULLs, distinct shapes, and how far its mix of shapes is
    from that of all other files (0: the same, 1: nothing in common; NULL without others).

    Values that differ only in which digits and ASCII letters they hold are counted together
    before anything is shuffled, so few texts need their runs of letters found.
    Shapes that a file lacks need no rows of their own: their share in the other files is what
    those of its own shapes leave over.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    outline = F.translate("v.value", digits + ascii_letters, "9" * len(digits) + "A" * len(ascii_letters))
    outlines = (rows.select("file_id", values.alias("v")).groupBy("file_id", "v.column_name", outline.alias("outline"))
                .agg(F.count(F.lit(1)).alias("n")))
    counts = outlines.groupBy("file_id", "column_name", shape(F.col("outline")).alias("shape")).agg(F.sum("n").alias("n"))
    # NULL is a shape of its own; a marker that no shape can be keeps joins plain.
    counts = counts.withColumn("missing", F.col("shape").isNull()).withColumn("shape", F.coalesce("shape", F.lit("")))
    counts = counts.withColumn("everywhere", F.sum("n").over(Window.partitionBy("column_name", "missing", "shape")))
    files = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = files.agg(F.sum("n_rows").alias("total"))
    n, others = F.col("n_rows"), F.col("total") - F.col("n_rows")
    elsewhere = (F.col("everywhere") - F.col("n")) / others
    known = F.sum(F.when(others > 0, F.abs(F.col("n") / n - elsewhere)))
    left = 1 - F.sum(F.when(others > 0, elsewhere))
    return (counts.join(files, "file_id").join(F.broadcast(total))
            .groupBy("file_id", "column_name")
            .agg(F.first("n_rows").alias("n_rows"), F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("n_nulls"),
                 F.count(F.lit(1)).alias("n_shapes"), ((known + left) / 2).alias("drift")))


def feed_column_drift(gateway: DataFrame, acquirer: DataFrame) -> DataFrame:
    """Column drift of every file of both feeds, each compared with its own feed."""
    return column_drift(gateway, GATEWAY_COLUMNS).unionByName(column_drift(acquirer, ACQUIRER_COLUMNS))
