"""No row, digit or file may get lost on the way into the ledger."""

import datetime as dt
import glob
import os
import statistics
import zipfile

import pytest
from pyspark.sql import functions as F

from paymatch.feeds import GATEWAY
from paymatch.operators import gateway_reports, graph
from paymatch.operators.ordering import global_rank
from paymatch.streaming import jobs
from tests.helpers import gateway_df, gateway_row

RUN = dt.datetime(2026, 4, 2)


def test_rank_keeps_every_row_over_many_partitions(spark):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        files = spark.range(20000).select(
            F.timestamp_seconds(1_770_000_000 + F.col("id") * 7919 % 500_000).alias("at"),
            F.concat(F.lit("/in/"), "id").alias("path"), F.repeat(F.lit("x"), 200).alias("wide"))
        ranked = global_rank(files, ["at", "path"]).select("at", "path", "rank").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert [r["rank"] for r in sorted(ranked, key=lambda r: (r["at"], r["path"]))] == list(range(1, 20001))


def test_files_of_one_moment_are_ranked_in_several_tasks(spark):
    files = spark.range(20000).select(F.timestamp_seconds(F.lit(1_770_000_000)).alias("at"),
                                      F.format_string("/in/%05d", F.col("id") * 7919 % 20000).alias("path"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = global_rank(files, ["at", "path"])
        tasks = ranked.groupBy(F.spark_partition_id()).count().collect()
        assert max(t["count"] for t in tasks) < 10000
        assert ranked.where(F.col("rank") != F.substring("path", 5, 5).cast("int") + 1).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "src long, dst long")
    assert {r["label"] for r in graph.component_labels(edges).collect()} == {0}


def test_outliers_of_a_dominant_merchant(spark):
    amounts = [10, 11, 12, 13, 14] * 40 + [500, 900]
    rows = [gateway_row(f"{i:012d}", "03", f"{a}.00", merchant_id="BIG") for i, a in enumerate(amounts, 1)]
    sales = gateway_df(spark, rows).withColumn("file_id", F.lit(1)).withColumn("line_no", F.col(GATEWAY.rrn).cast("long"))
    found = {int(r["line_no"]): (float(r["median"]), float(r["mad"]))
             for r in gateway_reports.amount_outliers_by_merchant(sales).collect()}
    middle = statistics.median_low(amounts)
    spread = statistics.median_low(abs(a - middle) for a in amounts)
    assert found == {i: (middle, spread) for i, a in enumerate(amounts, 1) if abs(a - middle) > 10 * spread}


def test_late_rows_are_judged_by_all_earlier_files(spark, scratch):
    """The second file moves the watermark; the third holds rows late only because of it."""
    days = [["20260301", "20260302"], ["20260310"], ["20260303", "20260309"]]
    source, seen = os.path.join(scratch, "in"), set()
    for number, dates in enumerate(days):
        rows = [gateway_row(f"2603{number}{i:07d}", "03", "5.00", local_date=d, local_time="120000")
                for i, d in enumerate(dates)]
        part = (gateway_df(spark, rows).withColumn("file_id", F.lit(number).cast("long"))
                .withColumn("line_no", F.lit(1).cast("long")).select(*jobs.GATEWAY_ROWS_SCHEMA.fieldNames()))
        part.coalesce(1).write.mode("append").parquet(source)
        for name in set(os.listdir(source)) - seen:
            os.utime(os.path.join(source, name), (1_770_000_000 + 60 * number,) * 2)
        seen.update(os.listdir(source))
    stream = jobs.file_stream(spark, source, jobs.GATEWAY_ROWS_SCHEMA)
    kept = jobs.dedup_gateway(spark, stream, os.path.join(scratch, "out"), os.path.join(scratch, "state"))
    assert sorted(r[0].strftime("%m%d") for r in kept.select("event_time").collect()) == ["0301", "0302", "0309", "0310"]


def landed(spark, folder, dates):
    """One file of gateway sales for each list of dates."""
    for number, days in enumerate(dates):
        rows = [gateway_row(f"2603{number}{i:07d}", "03", "5.00", local_date=d, local_time="120000") for i, d in enumerate(days)]
        (gateway_df(spark, rows).withColumn("file_id", F.lit(number).cast("long")).withColumn("line_no", F.lit(1).cast("long"))
         .select(*jobs.GATEWAY_ROWS_SCHEMA.fieldNames()).coalesce(1).write.parquet(f"{folder}/{number}"))
        for name in os.listdir(f"{folder}/{number}"):
            os.utime(f"{folder}/{number}/{name}", (1_770_000_000 + 60 * number,) * 2)
    return f"{folder}/*/*.parquet"


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_hourly_counts_write_one_small_file_a_batch(spark, scratch, many_partitions):
    days = [["20260301", "20260302"], ["20260310"], ["20260303", "20260309"]]
    for files in (days[:2], days[2:]):  # the second run starts from what the first one stored
        source = landed(spark, f"{scratch}/in{len(files)}", files)
        for name in glob.glob(source) if files == days[2:] else ():
            os.utime(name, (1_770_009_000,) * 2)
        stream = jobs.file_stream(spark, f"{scratch}/in*/*/*.parquet", jobs.GATEWAY_ROWS_SCHEMA)
        found = jobs.hourly_type_counts(spark, stream, f"{scratch}/out", f"{scratch}/state")
    assert sorted(r["hour"].strftime("%m%d") for r in found.collect()) == ["0301", "0302", "0309", "0310"]
    assert all(len(glob.glob(f"{folder}/*.parquet")) == 1 for folder in glob.glob(f"{scratch}/out/parts/batch_id=*"))


def test_small_files_are_dealt_over_few_states(spark, scratch, many_partitions):
    stream = jobs.file_stream(spark, landed(spark, f"{scratch}/in", [["20260301"]]), jobs.GATEWAY_ROWS_SCHEMA)
    assert jobs.dedup_gateway(spark, stream, f"{scratch}/out", f"{scratch}/state").count() == 1
    assert len(glob.glob(f"{scratch}/state/state/0/[0-9]*")) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
