"""Reports, checks and fraud signals over the gateway transaction log.

Time-window questions ("within an hour", "within seven days") are answered
with event-time buckets: rows are grouped by (key, bucket) and each bucket
also sees the rows of the bucket that follows, so no key, however hot, is
processed as one unbounded group and no all-pairs join is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymatch.feeds import GATEWAY_COLUMNS, GATEWAY_TYPE_CODES
from paymatch.functions.parsing import (
    AMOUNT_PATTERN,
    amount,
    compact_date,
    event_time,
    is_blank,
    plain_decimal,
    seconds_of_day,
    valid_rrn,
)
from paymatch.operators.transforms import clean_gateway

APPROVED = "00"


def _with_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` and its epoch seconds; rows with an invalid date or
    time are skipped."""
    return (df.withColumn("event_time", event_time())
              .where(F.col("event_time").isNotNull())
              .withColumn("_epoch", F.unix_seconds("event_time")))


def authorization_outcomes(gateway: DataFrame) -> DataFrame:
    """Approved authorizations per merchant: completed by a sale, reversed, open.

    One aggregation per (merchant, RRN) pair marks what happened to it, then a
    second counts pairs per merchant; no join between the event kinds.
    """
    clean = clean_gateway(gateway)
    t = F.col("gateway_transaction_message_type")
    pairs = (clean.where(F.col("gateway_merchant_id").isNotNull()
                         & F.col("gateway_retrieval_reference_number").isNotNull())
             .groupBy("gateway_merchant_id", "gateway_retrieval_reference_number")
             .agg(F.max((t == "Authorization") & (F.col("gateway_response_code") == APPROVED)).alias("approved"),
                  F.max(t == "Sale").alias("completed"),
                  F.max(t == "Reversal").alias("reversed")))
    return (pairs.where(F.col("approved")).groupBy(F.col("gateway_merchant_id").alias("merchant_id"))
            .agg(F.count(F.lit(1)).alias("approved"),
                 F.count_if("completed").alias("completed"),
                 F.count_if("reversed").alias("reversed"),
                 F.count_if(~F.col("completed") & ~F.col("reversed")).alias("open")))


def stale_authorizations(gateway: DataFrame, horizon_hours: int = 168) -> DataFrame:
    """Approved authorizations with no sale or reversal for the same RRN and
    merchant from the authorization's time up to ``horizon_hours`` later.

    For each authorization the earliest completion at or after its time is
    found in two parts: inside its own hour (a running minimum over the
    (key, hour) group, completions ordered first on equal times) and in the
    following ``horizon_hours`` hours (a window over one row per key and
    hour).
    """
    clean = _with_time(clean_gateway(gateway))
    t = F.col("gateway_transaction_message_type")
    keyed = clean.where(F.col("gateway_retrieval_reference_number").isNotNull()
                        & F.col("gateway_merchant_id").isNotNull())
    auths = keyed.where((t == "Authorization") & (F.col("gateway_response_code") == APPROVED))
    done = keyed.where(t.isin("Sale", "Reversal"))
    key = ["gateway_retrieval_reference_number", "gateway_merchant_id"]
    events = (auths.select(*key, "file_id", "line_no", "event_time", "_epoch",
                           "gateway_transaction_amount", F.lit(0).alias("_kind"))
              .unionByName(done.select(*key, F.lit(None).cast("bigint").alias("file_id"),
                                       F.lit(None).cast("bigint").alias("line_no"), "event_time", "_epoch",
                                       F.lit(None).cast("string").alias("gateway_transaction_amount"),
                                       F.lit(1).alias("_kind")))
              .withColumn("_hour", F.floor(F.col("_epoch") / 3600)))
    later_first = (Window.partitionBy(*key, "_hour")
                   .orderBy(F.col("_epoch").desc(), F.col("_kind").desc())
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    completion = F.when(F.col("_kind") == 1, F.col("_epoch"))
    events = events.withColumn("_next_same_hour", F.min(completion).over(later_first))
    per_hour = events.groupBy(*key, "_hour").agg(F.min(completion).alias("_hour_min"))
    ahead = Window.partitionBy(*key).orderBy("_hour").rangeBetween(1, horizon_hours)
    per_hour = per_hour.withColumn("_next_hours", F.min("_hour_min").over(ahead)).select(*key, "_hour", "_next_hours")
    a = events.where(F.col("_kind") == 0).join(per_hour, [*key, "_hour"], "left")
    limit = F.col("_epoch") + horizon_hours * 3600
    covered = (F.coalesce(F.col("_next_same_hour") <= limit, F.lit(False))
               | F.coalesce(F.col("_next_hours") <= limit, F.lit(False)))
    return a.where(~covered).select(
        "file_id", "line_no",
        F.col("gateway_retrieval_reference_number").alias("rrn"),
        F.col("gateway_merchant_id").alias("merchant_id"),
        F.col("event_time").alias("auth_time"),
        F.col("gateway_transaction_amount").alias("amount"))


def decline_rate_by_terminal(gateway: DataFrame) -> DataFrame:
    """Daily authorization attempts, declines and decline rate per terminal."""
    clean = clean_gateway(gateway)
    day = compact_date("gateway_local_date")
    auths = clean.where((F.col("gateway_transaction_message_type") == "Authorization") & day.isNotNull())
    declined = ~F.coalesce(F.col("gateway_response_code") == APPROVED, F.lit(False))
    return (auths.groupBy(F.col("gateway_terminal_id").alias("terminal_id"), day.alias("local_date"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(declined).alias("declines"))
            .withColumn("decline_rate", F.col("declines").cast("double") / F.col("attempts")))


def hourly_volume_by_acquirer(gateway: DataFrame) -> DataFrame:
    """Hourly counts and amounts per acquirer and transaction type."""
    clean = _with_time(clean_gateway(gateway))
    return (clean.groupBy(F.col("gateway_acquirer_id").alias("acquirer_id"),
                          F.date_trunc("hour", "event_time").alias("hour"),
                          F.col("gateway_transaction_message_type").alias("transaction_type"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(amount("gateway_transaction_amount")).cast("decimal(18,2)").alias("amount")))


def sales_with_amounts(gateway: DataFrame) -> DataFrame:
    """Clean sales of known merchants whose amount parses."""
    clean = clean_gateway(gateway)
    return (clean.where((F.col("gateway_transaction_message_type") == "Sale")
                        & F.col("gateway_merchant_id").isNotNull())
            .withColumn("amount", amount("gateway_transaction_amount"))
            .where(F.col("amount").isNotNull()))


def top_merchants_by_volume(gateway: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the largest sale volume (a top-k report)."""
    per = sales_with_amounts(gateway).groupBy(F.col("gateway_merchant_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("amount").cast("decimal(18,2)").alias("total_amount"))
    top = per.orderBy(F.col("total_amount").desc(), F.col("merchant_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_amount").desc(), F.col("merchant_id"))))
    return ranked.select(F.col("rank").cast("int"), "merchant_id", "n_sales", "total_amount")


def card_velocity(gateway: DataFrame, window_seconds: int = 3600, threshold: int = 5) -> DataFrame:
    """Cards used at least ``threshold`` times within ``window_seconds``.

    Each row counts the same card's rows in [t, t + window).  Rows are
    grouped by (card, bucket of the window's length); every row is also
    copied into the previous bucket as look-ahead, so a bucket's own rows see
    every row they need and no card is processed as one group.
    """
    clean = clean_gateway(gateway).dropDuplicates(GATEWAY_COLUMNS)
    rows = _with_time(clean.where((F.col("gateway_response_code") == APPROVED)
                                  & F.col("gateway_card_number").isNotNull()))
    rows = rows.select(F.col("gateway_card_number").alias("card_number"), "event_time", "_epoch",
                       F.floor(F.col("_epoch") / window_seconds).alias("_b"))
    own = rows.withColumn("_own", F.lit(True))
    ahead = rows.withColumn("_b", F.col("_b") - 1).withColumn("_own", F.lit(False))
    frame = (Window.partitionBy("card_number", "_b").orderBy("_epoch")
             .rangeBetween(0, window_seconds - 1))
    counted = (own.unionByName(ahead).withColumn("_n", F.count(F.lit(1)).over(frame))
               .where(F.col("_own")))
    best = counted.groupBy("card_number").agg(F.max(F.struct("_n", (-F.col("_epoch")).alias("_neg"))).alias("_m"))
    return (best.where(F.col("_m._n") >= threshold)
            .select("card_number", F.col("_m._n").cast("bigint").alias("max_in_hour"),
                    F.timestamp_seconds(-F.col("_m._neg")).alias("window_start")))


def duplicate_charges(gateway: DataFrame, max_seconds: int = 600) -> DataFrame:
    """Pairs of sales with the same card, merchant and amount text, different
    RRNs, the later within ``max_seconds`` of the earlier.

    The self-join key includes a bucket of ``max_seconds``; the later row is
    also offered to the previous bucket, so only rows that can pair meet.
    """
    clean = clean_gateway(gateway)
    sales = _with_time(clean.where((F.col("gateway_transaction_message_type") == "Sale")
                                   & F.col("gateway_card_number").isNotNull()
                                   & F.col("gateway_merchant_id").isNotNull()
                                   & F.col("gateway_transaction_amount").isNotNull()))
    base = sales.select("file_id", "line_no", "_epoch",
                        F.col("gateway_card_number").alias("card"),
                        F.col("gateway_merchant_id").alias("merchant"),
                        F.col("gateway_transaction_amount").alias("amt"),
                        F.col("gateway_retrieval_reference_number").alias("rrn"),
                        F.floor(F.col("_epoch") / max_seconds).alias("_b"))
    a = base.alias("a")
    b = (base.withColumn("_b", F.explode(F.array(F.col("_b"), F.col("_b") - 1)))).alias("b")
    cond = ((F.col("a.card") == F.col("b.card")) & (F.col("a.merchant") == F.col("b.merchant"))
            & (F.col("a.amt") == F.col("b.amt")) & (F.col("a._b") == F.col("b._b")))
    pairs = a.join(b, cond).where(
        (F.col("b._epoch") - F.col("a._epoch")).between(0, max_seconds)
        & ~F.coalesce(F.col("a.rrn") == F.col("b.rrn"), F.lit(False))
        & (F.struct("a._epoch", "a.file_id", "a.line_no") < F.struct("b._epoch", "b.file_id", "b.line_no")))
    return pairs.select(
        F.col("a.file_id").alias("a_file_id"), F.col("a.line_no").alias("a_line_no"),
        F.col("b.file_id").alias("b_file_id"), F.col("b.line_no").alias("b_line_no"),
        (F.col("b._epoch") - F.col("a._epoch")).cast("bigint").alias("seconds_apart"),
    ).distinct()


def dcc_usage_summary(gateway: DataFrame) -> DataFrame:
    """Dynamic currency conversion volume and quoted rates per currency."""
    clean = clean_gateway(gateway).where(F.col("gateway_dcc_indicator") == "Y")
    rate = plain_decimal("gateway_dcc_rate", "decimal(38,10)").cast("double")
    return clean.groupBy(F.col("gateway_dcc_currency").alias("dcc_currency")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(plain_decimal("gateway_dcc_amount", "decimal(38,10)")).cast("decimal(18,2)").alias("dcc_amount"),
        F.min(rate).alias("min_rate"), F.max(rate).alias("max_rate"), F.avg(rate).alias("avg_rate"))


def dcc_amount_check(gateway: DataFrame) -> DataFrame:
    """DCC amounts that differ from amount x rate (rounded half up) by more
    than 0.01."""
    rows = gateway.where(~F.col("gateway_record_type").isin("H", "T")
                         & (F.col("gateway_dcc_indicator") == "Y"))
    amt = plain_decimal("gateway_transaction_amount", "decimal(18,2)")
    rate = plain_decimal("gateway_dcc_rate", "decimal(18,6)")
    dcc = plain_decimal("gateway_dcc_amount", "decimal(18,2)")
    checked = rows.select("file_id", "line_no", amt.alias("amount"), rate.alias("rate"), dcc.alias("dcc_amount"))
    checked = checked.where(F.col("amount").isNotNull() & F.col("rate").isNotNull() & F.col("dcc_amount").isNotNull())
    checked = checked.withColumn("expected", F.round(F.col("amount") * F.col("rate"), 2).cast("decimal(18,2)"))
    return checked.where(F.abs(F.col("dcc_amount") - F.col("expected")) > F.lit(0.01).cast("decimal(18,2)"))


def mask_card(card: Column) -> Column:
    """Keep the first six and last four digits of every maximal run of 13 to
    19 digits; the digits between become '*'.  Idempotent."""
    out = card
    for length in range(13, 20):
        middle = length - 10
        out = F.regexp_replace(out, rf"(?<![0-9])([0-9]{{6}})[0-9]{{{middle}}}([0-9]{{4}})(?![0-9])",
                               "$1" + "*" * middle + "$2")
    return out


def mask_card_numbers(gateway: DataFrame) -> DataFrame:
    """Card numbers masked before any output leaves the job."""
    card = F.col("gateway_card_number")
    full = F.coalesce(card.rlike(r"(?<![0-9])[0-9]{13,19}(?![0-9])"), F.lit(False))
    return gateway.select("file_id", "line_no", mask_card(card).alias("card_number"), full.alias("was_full"))


def trailer_count_check(gateway: DataFrame) -> DataFrame:
    """Every file's trailer record count against its body rows."""
    rt = F.col("gateway_record_type")
    is_t = F.coalesce(rt == "T", F.lit(False))
    body = ~F.coalesce(rt.isin("H", "T"), F.lit(False))
    per = gateway.groupBy("file_id").agg(
        F.count_if(F.coalesce(rt == "H", F.lit(False))).alias("header_rows"),
        F.count_if(body).alias("body_rows"),
        F.max(F.when(is_t, F.struct("line_no", "gateway_record_sequence"))).alias("_t"))
    seq = F.col("_t.gateway_record_sequence")
    count = F.when(seq.rlike(r"^[0-9]+\z"), seq.try_cast("bigint"))
    status = (F.when(F.col("_t").isNull(), "missing_trailer")
              .when(F.col("trailer_count").isNull() | (F.col("trailer_count") != F.col("body_rows")), "mismatch")
              .otherwise("ok"))
    return (per.select("file_id", "header_rows", "body_rows", count.alias("trailer_count"), "_t")
            .withColumn("status", status).drop("_t"))


def late_gateway_rows(gateway: DataFrame) -> DataFrame:
    """Detail rows dated at least one day before their file's header date."""
    first_header = (gateway.where(F.col("gateway_record_type") == "H").groupBy("file_id")
                    .agg(F.min(F.struct("line_no", "gateway_local_date")).alias("_h")))
    headers = (first_header.select("file_id", compact_date(F.col("_h.gateway_local_date")).alias("header_date"))
               .where(F.col("header_date").isNotNull()))
    rows = (gateway.where(~F.col("gateway_record_type").isin("H", "T"))
            .select("file_id", "line_no", compact_date("gateway_local_date").alias("local_date"))
            .where(F.col("local_date").isNotNull()))
    late = rows.join(headers, "file_id").where(F.col("local_date") < F.col("header_date"))
    return late.select("file_id", "line_no", "local_date", "header_date",
                       F.datediff("header_date", "local_date").cast("int").alias("days_late"))


def gateway_reasons(gateway: DataFrame) -> DataFrame:
    """Field-by-field validation of gateway body rows, reasons in a fixed order."""
    body = gateway.where(~F.coalesce(F.col("gateway_record_type").isin("H", "T"), F.lit(False)))
    checks = [
        ("bad_record_type", ~F.coalesce(F.col("gateway_record_type") == "D", F.lit(False))),
        ("unknown_type", ~F.coalesce(F.col("gateway_transaction_message_type").isin(*GATEWAY_TYPE_CODES), F.lit(False))),
        ("bad_amount", ~F.coalesce(F.col("gateway_transaction_amount").rlike(r"^[0-9]+\.[0-9]{2}\z"), F.lit(False))),
        ("bad_rrn", ~valid_rrn("gateway_retrieval_reference_number")),
        ("bad_datetime", compact_date("gateway_local_date").isNull() | seconds_of_day("gateway_local_time").isNull()),
        ("no_merchant", is_blank("gateway_merchant_id")),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return body.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def duplicate_line_report(gateway: DataFrame) -> DataFrame:
    """Repeated lines inside one file (equal in every column but the record
    sequence), each with the first line it repeats."""
    rows = gateway.where(~F.col("gateway_record_type").isin("H", "T"))
    group = ["file_id"] + [c for c in GATEWAY_COLUMNS if c != "gateway_record_sequence"]
    first = rows.withColumn("first_line_no", F.min("line_no").over(Window.partitionBy(*group)))
    return (first.where(F.col("line_no") > F.col("first_line_no"))
            .select("file_id", "line_no", "first_line_no").distinct())


def amount_outliers_by_merchant(gateway: DataFrame, factor: int = 10) -> DataFrame:
    """Sales far from their merchant's median amount, by a robust spread.

    Median and spread (median distance from the median) are lower medians.  They
    come from the number of sales per merchant and amount, and only outlying
    amounts are joined back to sales, so a dominant merchant makes no large task.
    """
    sales = sales_with_amounts(gateway).select("file_id", "line_no",
                                               F.col("gateway_merchant_id").alias("merchant_id"), "amount")
    merchant = Window.partitionBy("merchant_id")

    def with_median(counts: DataFrame, value: str, name: str) -> DataFrame:
        upto = F.sum("_n").over(merchant.orderBy(value).rangeBetween(Window.unboundedPreceding, 0))
        reached = counts.withColumn("_half", 2 * upto >= F.sum("_n").over(merchant))
        return reached.withColumn(name, F.min(F.when(F.col("_half"), F.col(value))).over(merchant)).drop("_half")

    counts = sales.groupBy("merchant_id", "amount").agg(F.count(F.lit(1)).alias("_n"))
    spread = with_median(counts, "amount", "median").withColumn("_dev", F.abs(F.col("amount") - F.col("median")))
    far = with_median(spread, "_dev", "mad").where((F.col("mad") > 0) & (F.col("_dev") > factor * F.col("mad")))
    return sales.join(far, ["merchant_id", "amount"]).select("file_id", "line_no", "merchant_id", "amount",
                          F.col("median").cast("decimal(18,2)"), F.col("mad").cast("decimal(18,2)"))
