"""Reconciliation reports: the two feeds against each other and the ledger's state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.feeds import ACQUIRER, ACQUIRER_COLUMNS, GATEWAY, GATEWAY_COLUMNS, Feed
from paymatch.functions.parsing import amount, compact_date, iso_date, plain_decimal, strip_space
from paymatch.operators.transforms import clean_acquirer, clean_gateway


def has_half(columns: list[str]) -> Column:
    """True when any of ``columns`` is non-null."""
    return F.coalesce(*[F.col(c) for c in columns]).isNotNull()


def with_match_state(ledger: DataFrame) -> DataFrame:
    """Add ``status``: matched, gateway_only, acquirer_only or empty."""
    g, a = has_half(GATEWAY_COLUMNS), has_half(ACQUIRER_COLUMNS)
    status = (F.when(g & a, "matched").when(g, "gateway_only")
              .when(a, "acquirer_only").otherwise("empty"))
    return ledger.withColumn("_has_gateway", g).withColumn("_has_acquirer", a).withColumn("status", status)


def match_status_summary(current: DataFrame) -> DataFrame:
    """Current ledger rows and amounts by match state and transaction type."""
    rows = with_match_state(current)
    t = F.when(F.col("_has_gateway"), F.col("gateway_transaction_message_type")).otherwise(
        F.col("acquirer_transaction_type"))
    return rows.groupBy("status", t.alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(amount("gateway_transaction_amount")).cast("decimal(18,2)").alias("gateway_amount"),
        F.sum(amount("acquirer_submitted_amount")).cast("decimal(18,2)").alias("acquirer_amount"))


def amount_mismatch_report(current: DataFrame) -> DataFrame:
    """Ledger rows whose gateway and acquirer amounts both parse and differ."""
    g, a = amount("gateway_transaction_amount"), amount("acquirer_submitted_amount")
    rows = current.select("record_key",
                          F.col("gateway_retrieval_reference_number").alias("rrn"),
                          F.col("gateway_transaction_message_type").alias("transaction_type"),
                          F.col("gateway_merchant_id").alias("merchant_id"),
                          g.alias("gateway_amount"), a.alias("acquirer_amount"))
    return (rows.where(F.col("gateway_amount") != F.col("acquirer_amount"))
            .withColumn("difference", (F.col("acquirer_amount") - F.col("gateway_amount")).cast("decimal(18,2)")))


AGE_BUCKETS = [(0, 2, "0-2"), (3, 7, "3-7"), (8, 14, "8-14")]


def unmatched_gateway_aging(current: DataFrame, as_of: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Gateway sales still awaiting settlement, per merchant and age bucket."""
    rows = with_match_state(current).where(F.col("status") == "gateway_only")
    day = compact_date("gateway_local_date")
    ref = F.lit(as_of.isoformat()).cast("date")
    sales = rows.where((F.col("gateway_transaction_message_type") == "Sale") & day.isNotNull() & (day <= ref))
    age = F.datediff(ref, day)
    bucket = None
    for lo, hi, name in AGE_BUCKETS:
        bucket = F.when(age.between(lo, hi), name) if bucket is None else bucket.when(age.between(lo, hi), name)
    bucket = bucket.otherwise("15+")
    return sales.groupBy(F.col("gateway_merchant_id").alias("merchant_id"), bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(amount("gateway_transaction_amount")).cast("decimal(18,2)").alias("amount"))


def unmatched_acquirer_report(current: DataFrame) -> DataFrame:
    """Settlement rows with no gateway counterpart, per type and deposit date."""
    rows = with_match_state(current).where(F.col("status") == "acquirer_only")
    return rows.groupBy(F.col("acquirer_transaction_type").alias("transaction_type"),
                        F.col("acquirer_deposit_date").alias("deposit_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(amount("acquirer_submitted_amount")).cast("decimal(18,2)").alias("amount"),
        F.count_if(F.col("acquirer_retrieval_reference_number").isNull()).alias("n_null_rrn"))


def ledger_version_history(committed: DataFrame) -> DataFrame:
    """Each key's versions, first and last write, and the batch it matched in."""
    both = has_half(GATEWAY_COLUMNS) & has_half(ACQUIRER_COLUMNS)
    return committed.groupBy("record_key").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("batch_seq").alias("first_batch"), F.max("batch_seq").alias("last_batch"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(F.when(both, F.col("batch_seq"))).alias("matched_batch"))


def ledger_batch_effects(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows held, keys inserted and keys updated by every ledger batch.

    A key counts as updated by a batch when a committed batch with a smaller
    number already held it; the first committed batch of every key comes from
    one aggregation, so no batch is compared with every other.
    """
    done = batches.where(F.col("committed")).select("batch_seq")
    first = (history.join(done, "batch_seq", "left_semi")
             .groupBy("record_key").agg(F.min("batch_seq").alias("_first")))
    keys = history.select("batch_seq", "record_key").distinct().join(first, "record_key", "left")
    older = F.coalesce(F.col("_first") < F.col("batch_seq"), F.lit(False))
    per_key = keys.groupBy("batch_seq").agg(F.count_if(~older).alias("inserted"), F.count_if(older).alias("updated"))
    per_row = history.groupBy("batch_seq").agg(F.count(F.lit(1)).alias("n_rows"))
    out = (batches.select("batch_seq", "committed")
           .join(per_row, "batch_seq", "left").join(per_key, "batch_seq", "left"))
    return out.select("batch_seq", "committed",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "inserted", "updated")])


def _keys(df: DataFrame, feed: Feed, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.col(feed.rrn).alias("rrn"), F.col(feed.type_column).alias("transaction_type"))


def duplicate_match_key_report(gateway: DataFrame, acquirer: DataFrame) -> DataFrame:
    """Match keys occurring in two or more rows of one feed."""
    out = None
    for name, rows, feed in (("gateway", clean_gateway(gateway), GATEWAY),
                             ("acquirer", clean_acquirer(acquirer), ACQUIRER)):
        per = (_keys(rows, feed, ["file_id"]).where(F.col("rrn").isNotNull())
               .groupBy("rrn", "transaction_type")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_id").alias("n_files"))
               .where(F.col("n_rows") >= 2).select(F.lit(name).alias("feed"), "*"))
        out = per if out is None else out.unionByName(per)
    return out


def feed_reconciliation_summary(gateway: DataFrame, acquirer: DataFrame) -> DataFrame:
    """Match keys in both feeds, in one only, and NULL-RRN rows, per type.

    Both feeds' keys are unioned with a presence bit and combined with one
    aggregation, so the result cannot depend on which feed comes first.
    """
    g = _keys(clean_gateway(gateway), GATEWAY, []).withColumn("_bit", F.lit(1))
    a = _keys(clean_acquirer(acquirer), ACQUIRER, []).withColumn("_bit", F.lit(2))
    rows = g.unionByName(a)
    keyed = (rows.where(F.col("rrn").isNotNull()).groupBy("rrn", "transaction_type")
             .agg(F.bit_or("_bit").alias("_seen")))
    per_key = keyed.groupBy("transaction_type").agg(
        F.count_if(F.col("_seen") == 3).alias("keys_both"),
        F.count_if(F.col("_seen") == 1).alias("keys_gateway_only"),
        F.count_if(F.col("_seen") == 2).alias("keys_acquirer_only"))
    nulls = rows.where(F.col("rrn").isNull()).groupBy("transaction_type").agg(
        F.count_if(F.col("_bit") == 1).alias("gateway_null_rrn_rows"),
        F.count_if(F.col("_bit") == 2).alias("acquirer_null_rrn_rows"))
    nulls = nulls.withColumnRenamed("transaction_type", "_t")
    joined = per_key.join(nulls, per_key["transaction_type"].eqNullSafe(nulls["_t"]), "full")
    return joined.select(
        F.coalesce(F.col("transaction_type"), F.col("_t")).alias("transaction_type"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("keys_both", "keys_gateway_only", "keys_acquirer_only", "gateway_null_rrn_rows", "acquirer_null_rrn_rows")])


def resent_files(rows: DataFrame, number: str, columns: list[str], feed: str) -> DataFrame:
    """Files that are exact copies of a file with a smaller id.

    Two files are copies when they hold the same numbered rows with equal
    values (NULL equal to NULL).  Files are grouped by a fingerprint of narrow
    row hashes; only files that share one are then compared row by row with
    the smallest file of their group, so a hash collision cannot produce a
    false copy.
    """
    hashes = rows.select("file_id", F.xxhash64(number, *columns).alias("_h1"),
                         F.hash(F.lit("salt"), number, *columns).cast("bigint").alias("_h2")).distinct()
    prints = hashes.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"), F.bit_xor("_h1").alias("_h1"),
                                           F.bit_xor("_h2").alias("_h2"))
    groups = (prints.groupBy("_n", "_h1", "_h2").agg(F.sort_array(F.collect_set("file_id")).alias("_files"))
              .where(F.size("_files") > 1))
    candidates = groups.select("_n", F.col("_files")[0].alias("original_file_id"),
                               F.explode(F.slice("_files", 2, F.size("_files"))).alias("file_id"))

    def values(name: str) -> DataFrame:
        ids = candidates.select(F.col(name).alias("file_id")).distinct()
        return (rows.join(ids, "file_id", "left_semi")
                .select(F.col("file_id").alias(name), number, F.struct(*columns).alias(f"_{name}")).distinct())

    same = F.col("_file_id").eqNullSafe(F.col("_original_file_id"))
    checked = (values("file_id").join(candidates, "file_id")
               .join(values("original_file_id"), ["original_file_id", number]).where(same)
               .groupBy("file_id", "original_file_id", "_n").agg(F.count(F.lit(1)).alias("_hits"))
               .where(F.col("_hits") == F.col("_n")))
    return checked.select(F.lit(feed).alias("feed"), "file_id", "original_file_id")


def resent_file_detection(gateway: DataFrame, acquirer: DataFrame) -> DataFrame:
    """Feed files delivered twice under different names."""
    return (resent_files(gateway, "line_no", GATEWAY_COLUMNS, "gateway")
            .unionByName(resent_files(acquirer, "row_no", ACQUIRER_COLUMNS, "acquirer")))


def fuzzy_rematch(gateway: DataFrame, acquirer: DataFrame) -> DataFrame:
    """Pair unmatched gateway and acquirer sales on merchant, card ending,
    amount and date, where each side has exactly one candidate.

    Rows sharing a blocking key have the same candidates, so "exactly one on
    each side" means the key holds one row per feed: both feeds are reduced
    to one row per key before the join, and no all-pairs step exists.
    """
    g = clean_gateway(gateway).where(F.col("gateway_transaction_message_type") == "Sale")
    a = clean_acquirer(acquirer).where(F.col("acquirer_transaction_type") == "Sale")
    g_keys = g.where(F.col(GATEWAY.rrn).isNotNull()).select(F.col(GATEWAY.rrn).alias("_r")).distinct()
    a_keys = a.where(F.col(ACQUIRER.rrn).isNotNull()).select(F.col(ACQUIRER.rrn).alias("_r")).distinct()
    g_open = g.join(a_keys, g[GATEWAY.rrn] == a_keys["_r"], "left_anti")
    a_open = a.join(g_keys, a[ACQUIRER.rrn] == g_keys["_r"], "left_anti")

    def blocked(df: DataFrame, merchant: str, card: str, amt: str, day: Column, ids: list[str], rrn: str) -> DataFrame:
        keyed = df.select(strip_space(merchant).alias("_m"), F.substring(F.col(card), -4, 4).alias("_c"),
                          plain_decimal(amt, "decimal(38,10)").alias("_a"), day.alias("_d"),
                          F.struct(*ids, F.col(rrn).alias("rrn")).alias("_row"),
                          F.length(card).alias("_len"))
        keyed = keyed.where(F.col("_m").isNotNull() & (F.col("_len") >= 4) & F.col("_a").isNotNull()
                            & F.col("_d").isNotNull())
        return (keyed.groupBy("_m", "_c", "_a", "_d")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_row"))
                .where(F.col("_n") == 1).drop("_n"))

    gb = blocked(g_open, "gateway_merchant_id", "gateway_card_number", "gateway_transaction_amount",
                 compact_date("gateway_local_date"), ["file_id", "line_no"], GATEWAY.rrn)
    ab = blocked(a_open, "acquirer_merchant_id", "acquirer_card_number", "acquirer_submitted_amount",
                 iso_date("acquirer_transaction_date"), ["file_id", "row_no"], ACQUIRER.rrn)
    pairs = gb.alias("g").join(ab.alias("a"), ["_m", "_c", "_a", "_d"])
    return pairs.select(
        F.col("g._row.file_id").alias("gateway_file_id"), F.col("g._row.line_no").alias("gateway_line_no"),
        F.col("a._row.file_id").alias("acquirer_file_id"), F.col("a._row.row_no").alias("acquirer_row_no"),
        F.col("g._row.rrn").alias("gateway_rrn"), F.col("a._row.rrn").alias("acquirer_rrn"))
