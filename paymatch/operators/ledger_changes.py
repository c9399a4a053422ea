"""What happened to the ledger between two points in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.feeds import ACQUIRER_COLUMNS, GATEWAY_COLUMNS, LEDGER_COLUMNS, SOURCE_COLUMNS
from paymatch.functions.keys import run_time
from paymatch.functions.parsing import compact_date
from paymatch.operators.ledger import committed_rows
from paymatch.operators.reconciliation import has_half


def _version() -> Column:
    """A stored row as a struct that orders like the ledger's versions do."""
    return F.struct("batch_seq", *SOURCE_COLUMNS, "ts")


def _utc_date(column: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(column).cast("timestamp")) / 86400).cast("int"))


def ledger_changes(history: DataFrame, batches: DataFrame, since: dt.datetime) -> DataFrame:
    """Keys that batches written at or after ``since`` inserted or changed, in ledger layout
    with ``change`` ('inserted' or 'updated') and ``changed_columns`` (in ledger order).

    A new ``ts`` alone is no change; NULL equals NULL.  Applying the rows to the ledger of
    before ``since`` gives the current values of every key.  Only keys that a new batch holds
    are looked at, and both states come from one aggregation over their versions.
    """
    done = batches.where(F.col("committed")).select("batch_seq", (F.col("written_at") < run_time(since)).alias("_old"))
    touched = history.join(done.where(~F.col("_old")), "batch_seq", "left_semi").select("record_key").distinct()
    states = (history.join(done, "batch_seq").join(touched, "record_key", "left_semi").groupBy("record_key")
              .agg(F.max(_version()).alias("_new"), F.max(F.when(F.col("_old"), _version())).alias("_before")))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_new.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in SOURCE_COLUMNS]))
    inserted = F.col("_before").isNull()
    return (states.withColumn("changed_columns", changed).where(inserted | (F.size("changed_columns") > 0))
            .select(F.when(inserted, "inserted").otherwise("updated").alias("change"), "changed_columns",
                    *[F.col("record_key") if c == "record_key" else F.col(f"_new.{c}").alias(c) for c in LEDGER_COLUMNS])
            .withColumn("ts", F.col("ts").cast("timestamp")))


def match_rate_by_day(history: DataFrame, batches: DataFrame, days: int = 3) -> DataFrame:
    """Per local date: current gateway sales, and those that any version shows matched to a
    settlement at most ``days`` days later.

    Whether a sale matched in time needs only its earliest matched version, which comes from
    the same aggregation as its current row.
    """
    both = has_half(GATEWAY_COLUMNS) & has_half(ACQUIRER_COLUMNS)
    keys = committed_rows(history, batches).groupBy("record_key").agg(
        F.max(_version()).alias("_now"), F.min(F.when(both, F.col("ts"))).alias("_matched_at"))
    sales = keys.where(F.col("_now.gateway_transaction_message_type") == "Sale").select(
        compact_date(F.col("_now.gateway_local_date")).alias("local_date"), _utc_date("_matched_at").alias("_matched_on"))
    in_time = F.coalesce(F.datediff("_matched_on", "local_date") <= days, F.lit(False))
    return (sales.where(F.col("local_date").isNotNull()).groupBy("local_date")
            .agg(F.count(F.lit(1)).alias("sales"), F.count_if(in_time).alias("matched"))
            .withColumn("match_rate", F.col("matched") / F.col("sales")))
