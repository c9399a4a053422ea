"""Streaming jobs: hourly counts, de-duplication, settlement totals, alerts
and continuous ledger loading."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymatch.feeds import ACQUIRER_COLUMNS, GATEWAY, GATEWAY_COLUMNS
from paymatch.functions.parsing import PLACEHOLDER_RRN, amount, event_time, iso_date, strip_space
from paymatch.operators.ledger import Ledger
from paymatch.operators.transforms import clean_acquirer, clean_gateway
from paymatch.plans.ingest import ingest

# A micro-batch of one file is dealt over so many tasks, each with its own state.  A stream
# keeps the number that it started with.
STATE = {"spark.sql.shuffle.partitions": "8"}
# Streams switch this off, also for the jobs that handle a micro-batch.
ADAPTIVE = {"spark.sql.adaptive.enabled": "true"}
# How late a gateway row may arrive, in event time, before it is dropped.
GATEWAY_LATENESS = dt.timedelta(hours=48)

GATEWAY_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in GATEWAY_COLUMNS])
ACQUIRER_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ACQUIRER_COLUMNS])


def file_stream(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """A stream of feed rows, one landed file per micro-batch."""
    reader = (spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", 1)
              .options(**(options or {})))
    return reader.load(source)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for a while."""
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _run(spark: SparkSession, writer, checkpoint: str, settings: dict[str, str] | None = None) -> None:
    """Process everything available, then stop (a scheduled run); progress is
    kept in ``checkpoint``.  The stream takes over ``settings`` when it starts."""
    with _settings(spark, settings or {}):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ------------------------------------------------------------------ hourly
def hourly_type_counts(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str,
                       lateness: dt.timedelta = GATEWAY_LATENESS) -> DataFrame:
    """Hourly counts and amounts per transaction type over a gateway stream,
    dropping rows that fall below the watermark.

    The watermark for a micro-batch is the greatest event time kept in
    earlier micro-batches minus ``lateness``; a row strictly below it is
    dropped.  Each micro-batch writes its hourly partial totals, with the
    greatest event time of each, under its batch id (overwritten if the batch
    is replayed), so totals are exact after a restart.  Stored batches are
    read for the watermark once, when the stream starts.  Returns the totals.
    """
    parts = f"{out_dir}/parts"
    schema = "hour timestamp, transaction_type string, n_rows bigint, amount decimal(28,2), max_time timestamp"
    latest: dict[int, dt.datetime | None] = {}  # after a batch: the greatest event time so far

    def greatest(session: SparkSession, path: str, before: int | None = None) -> dt.datetime | None:
        seen = session.read.schema(schema if before is None else f"{schema}, batch_id bigint").parquet(path)
        return (seen if before is None else seen.where(F.col("batch_id") < before)).agg(F.max("max_time")).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id and batch_id - 1 not in latest:
            latest[batch_id - 1] = greatest(session, parts, batch_id)
        top = latest.get(batch_id - 1)
        rows = (clean_gateway(batch).withColumn("event_time", event_time())
                .where(F.col("event_time").isNotNull()))
        if top is not None:
            rows = rows.where(F.col("event_time") >= F.lit(top - lateness))
        hours = (rows.groupBy(F.date_trunc("hour", "event_time").alias("hour"),
                              F.col("gateway_transaction_message_type").alias("transaction_type"))
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.sum(amount("gateway_transaction_amount")).alias("amount"),
                      F.max("event_time").alias("max_time")))
        with _settings(session, ADAPTIVE):
            hours.write.mode("overwrite").parquet(f"{parts}/batch_id={batch_id}")
        found = greatest(session, f"{parts}/batch_id={batch_id}")
        latest.clear()
        latest[batch_id] = max(filter(None, (top, found)), default=None)

    _run(spark, stream.writeStream.foreachBatch(handle), checkpoint)
    totals = spark.read.parquet(parts)
    return totals.groupBy("hour", "transaction_type").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"))


# ------------------------------------------------------------------- dedup
DEDUP_COLUMNS = [c for c in GATEWAY_COLUMNS if c != "gateway_record_sequence"]


def dedup_gateway(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str,
                  lateness: dt.timedelta = GATEWAY_LATENESS) -> DataFrame:
    """Drop repeated gateway rows (equal in every column but the record
    sequence) from a stream, keeping the first arrival.

    Spark's watermark keeps duplicate state only for event times above it
    and drops rows at or below it; the delay is ``lateness`` plus one
    millisecond so that, for whole-second event times, exactly the rows
    strictly below (latest kept time - ``lateness``) are late.  Output is an
    append-only Parquet sink.
    """
    rows = (clean_gateway(stream).withColumn("event_time", event_time())
            .where(F.col("event_time").isNotNull()))
    delay_ms = int(lateness.total_seconds() * 1000) + 1
    unique = (rows.withWatermark("event_time", f"{delay_ms} milliseconds")
              .dropDuplicates(DEDUP_COLUMNS + ["event_time"])
              .select(*DEDUP_COLUMNS, "event_time"))
    # With a single stateful step Spark drops late rows by the watermark of all earlier
    # files; prepared for several steps it would be one file behind.
    _run(spark, unique.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint,
         STATE | {"spark.sql.streaming.statefulOperator.allowMultiple": "false"})
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- settlement
def settlement_totals(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Running settled totals per merchant and currency over a settlement stream.

    A streaming aggregation in update mode: after each file the changed
    totals are written under the micro-batch id; the current totals are the
    latest written value per key.  Nothing is dropped as late, and repeated
    rows count each time they arrive.
    """
    settled = stream.where((F.col("acquirer_transaction_status") == "Settled")
                           & F.col("acquirer_merchant_id").isNotNull())
    totals = settled.groupBy(strip_space("acquirer_merchant_id").alias("merchant_id"),
                             F.col("acquirer_settled_currency").alias("settled_currency")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(amount("acquirer_settled_amount")).alias("settled_amount"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")

    _run(spark, totals.writeStream.outputMode("update").foreachBatch(handle), checkpoint, STATE)
    return latest_totals(spark.read.parquet(out_dir))


def latest_totals(updates: DataFrame) -> DataFrame:
    """The most recent total per (merchant, currency) from update batches."""
    last = updates.groupBy("merchant_id", "settled_currency").agg(
        F.max(F.struct("batch_id", "n_rows", "settled_amount")).alias("_l"))
    return last.select("merchant_id", "settled_currency",
                       F.col("_l.n_rows").cast("bigint").alias("n_rows"),
                       F.col("_l.settled_amount").cast("decimal(18,2)").alias("settled_amount"))


# ------------------------------------------------------------------ alerts
def unmatched_sale_alerts(spark: SparkSession, gateway_stream: DataFrame, acquirer_stream: DataFrame,
                          out_dir: str, checkpoint: str, wait: dt.timedelta = dt.timedelta(days=3),
                          lateness: dt.timedelta = GATEWAY_LATENESS) -> DataFrame:
    """Alert on gateway sales that stay without a settlement row for ``wait``.

    A stream-stream left outer join on RRN, bounded in event time: a sale is
    settled by an acquirer sale with the same RRN whose transaction day lies
    from the day before the sale to ``wait`` after it.  Once the watermarks
    pass that bound, Spark emits the sale with no counterpart: the alert.
    Join state is kept only inside the bound.  A sale with the placeholder RRN has no
    settlement of its own: it always raises an alert, and such rows never meet in the join.
    """
    sales = (clean_gateway(gateway_stream)
             .where((F.col("gateway_transaction_message_type") == "Sale")
                    & F.col(GATEWAY.rrn).isNotNull())
             .select("file_id", "line_no", F.col(GATEWAY.rrn).alias("g_rrn"),
                     F.col("gateway_merchant_id").alias("merchant_id"),
                     F.col("gateway_transaction_amount").alias("amount"),
                     event_time().alias("g_time"))
             .withColumn("g_key", F.nullif("g_rrn", F.lit(PLACEHOLDER_RRN)))
             .where(F.col("g_time").isNotNull())
             .withWatermark("g_time", f"{int(lateness.total_seconds())} seconds"))
    settled = (clean_acquirer(acquirer_stream)
               .where((F.col("acquirer_transaction_type") == "Sale")
                      & (F.col("acquirer_retrieval_reference_number") != PLACEHOLDER_RRN))
               .select(F.col("acquirer_retrieval_reference_number").alias("a_rrn"),
                       iso_date("acquirer_transaction_date").cast("timestamp").alias("a_time"))
               .where(F.col("a_time").isNotNull())
               .withWatermark("a_time", f"{int(lateness.total_seconds())} seconds"))
    cond = ((F.col("g_key") == F.col("a_rrn"))
            & (F.col("a_time") >= F.col("g_time") - F.expr("INTERVAL 1 DAY"))
            & (F.col("a_time") <= F.col("g_time") + F.expr(f"INTERVAL {int(wait.total_seconds())} SECONDS")))
    joined = sales.join(settled, cond, "leftOuter")
    alerts = (joined.where(F.col("a_rrn").isNull())
              .select("file_id", "line_no", F.col("g_rrn").alias("rrn"), "merchant_id", "amount",
                      F.col("g_time").alias("sale_time"),
                      (F.col("g_time") + F.expr(f"INTERVAL {int(wait.total_seconds())} SECONDS")).alias("due_by")))
    _run(spark, alerts.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint, STATE)
    return spark.read.parquet(out_dir)


# ----------------------------------------------------------------- ingest
def continuous_gateway_ingest(spark: SparkSession, stream: DataFrame, ledger_root: str, checkpoint: str,
                              run_at: dt.datetime | None = None) -> Ledger:
    """Load each gateway micro-batch into the ledger at ``ledger_root`` as it
    arrives.

    Every micro-batch re-opens the ledger from storage and commits one batch
    whose source names the stream batch; a replayed micro-batch whose batch
    is already committed is skipped, so a restart never loads a file twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ledger = Ledger.open(session, ledger_root)
        tag = f"{checkpoint}#batch={batch_id}"
        done = ledger.batches.where(F.col("committed") & (F.col("source_path") == tag)).limit(1).count()
        if done:
            return
        at = None if run_at is None else run_at + dt.timedelta(seconds=batch_id)
        with _settings(session, ADAPTIVE):
            ingest(ledger, batch.select(*GATEWAY_COLUMNS), GATEWAY, at, source_path=tag)

    _run(spark, stream.writeStream.foreachBatch(handle), checkpoint)
    return Ledger.open(spark, ledger_root)
