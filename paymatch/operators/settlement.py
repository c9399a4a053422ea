"""Reports over the acquirer settlement feed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymatch.feeds import ACQUIRER_COLUMNS, ACQUIRER_TYPE_LABELS
from paymatch.functions.codes import acquirer_type
from paymatch.functions.parsing import PLACEHOLDER_RRN, AMOUNT_PATTERN, amount, iso_date, plain_decimal, strip_space, valid_rrn

SETTLED = "Settled"
# Statuses the settlement feed may carry.
KNOWN_STATUSES = ("Settled", "Rejected", "Pending")


def distinct_rows(acquirer: DataFrame) -> DataFrame:
    """Rows identical in all 53 acquirer columns count once (re-sent files,
    repeated rows).  Distinct is aggregated partially before the shuffle."""
    return acquirer.select(*ACQUIRER_COLUMNS).dropDuplicates()


def merchant_daily_settlement(acquirer: DataFrame) -> DataFrame:
    """Settled totals per merchant, deposit day and settled currency."""
    rows = distinct_rows(acquirer)
    deposit = iso_date("acquirer_deposit_date")
    settled = rows.where((F.col("acquirer_transaction_status") == SETTLED) & deposit.isNotNull())
    return settled.groupBy(
        strip_space("acquirer_merchant_id").alias("merchant_id"),
        deposit.alias("deposit_date"),
        F.col("acquirer_settled_currency").alias("settled_currency"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(amount("acquirer_settled_amount")).cast("decimal(18,2)").alias("settled_amount"),
        F.sum(amount("acquirer_discount_charged")).cast("decimal(18,2)").alias("discount_charged"),
        F.sum(amount("acquirer_actual_interchange_fee")).cast("decimal(18,2)").alias("interchange_fee"),
    )


def interchange_fee_variance(acquirer: DataFrame) -> DataFrame:
    """Actual against planned interchange fees per fee program and card type."""
    per = distinct_rows(acquirer).groupBy(
        F.col("acquirer_actual_fee_program_indicator").alias("fee_program"),
        F.col("acquirer_card_type").alias("card_type"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(amount("acquirer_actual_interchange_fee")).cast("decimal(18,2)").alias("actual_fee"),
        F.sum(amount("acquirer_planned_interchange_fee")).cast("decimal(18,2)").alias("planned_fee"),
    )
    variance = (F.col("actual_fee") - F.col("planned_fee")).cast("decimal(18,2)")
    ratio = F.when(F.col("planned_fee") != 0, variance.cast("double") / F.col("planned_fee").cast("double"))
    return per.select("fee_program", "card_type", "n_rows", "actual_fee", "planned_fee",
                      variance.alias("variance"), ratio.alias("variance_ratio"))


def chargeback_ratio_by_merchant(acquirer: DataFrame) -> DataFrame:
    """Chargebacks per sale, per merchant."""
    rows = distinct_rows(acquirer)
    t = acquirer_type()
    merchant = strip_space("acquirer_merchant_id")
    per = rows.where(F.col("acquirer_merchant_id").isNotNull()).groupBy(merchant.alias("merchant_id")).agg(
        F.count_if(t == "Sale").alias("sales"),
        F.count_if(t == "Chargeback").alias("chargebacks"),
        F.count_if(t == "Representment").alias("representments"),
    )
    return per.withColumn("ratio", F.when(F.col("sales") > 0,
                                          F.col("chargebacks").cast("double") / F.col("sales")))


def settlement_lag_by_merchant(acquirer: DataFrame) -> DataFrame:
    """Days from transaction to deposit for sales, per merchant.

    The lower median (value at position ceil(n/2)) is ``percentile_disc(0.5)``,
    whose buffer holds one counter per distinct lag, not one per row.
    """
    rows = distinct_rows(acquirer)
    txn, dep = iso_date("acquirer_transaction_date"), iso_date("acquirer_deposit_date")
    sales = rows.where((acquirer_type() == "Sale") & txn.isNotNull() & dep.isNotNull()
                       & F.col("acquirer_merchant_id").isNotNull())
    lagged = sales.select(strip_space("acquirer_merchant_id").alias("merchant_id"),
                          F.datediff(dep, txn).alias("lag"))
    return lagged.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_lag"),
        F.avg("lag").cast("double").alias("avg_lag"),
    )


def batch_total_check(acquirer: DataFrame) -> DataFrame:
    """Stated settlement batch totals against the sum of their rows."""
    rows = distinct_rows(acquirer).where(F.col("acquirer_batch_id").isNotNull())
    stated = amount("acquirer_batch_amount")
    per = rows.groupBy(F.col("acquirer_batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(stated).alias("_n_stated"),
        F.min(stated).alias("_lo"),
        F.max(stated).alias("_hi"),
        F.sum(amount("acquirer_submitted_amount")).cast("decimal(18,2)").alias("computed_amount"),
    )
    stated_amount = F.when((F.col("_n_stated") == F.col("n_rows")) & (F.col("_lo") == F.col("_hi")),
                           F.col("_lo")).cast("decimal(18,2)")
    out = per.select("batch_id", "n_rows", stated_amount.alias("stated_amount"), "computed_amount")
    diff = (F.col("stated_amount") - F.col("computed_amount")).cast("decimal(18,2)")
    status = (F.when(F.col("stated_amount").isNull(), "unknown")
              .when(diff == 0, "ok").otherwise("mismatch"))
    return out.select("batch_id", "n_rows", "stated_amount", "computed_amount",
                      diff.alias("difference"), status.alias("status"))


REVENUE_SHARES = [
    "acquirer_total_acquirer_revenue",
    "acquirer_total_planet_revenue",
    "acquirer_total_merchant_revenue",
    "acquirer_total_other_participant_revenue",
]


def revenue_split_check(acquirer: DataFrame) -> DataFrame:
    """Rows whose four revenue shares do not add up to the stated total."""
    parts = [F.col(c) for c in ["acquirer_total_transaction_revenue"] + REVENUE_SHARES]
    all_parse = F.lit(True)
    for p in parts:
        all_parse = all_parse & F.coalesce(p.rlike(AMOUNT_PATTERN), F.lit(False))
    total = amount("acquirer_total_transaction_revenue")
    shares = amount(REVENUE_SHARES[0])
    for c in REVENUE_SHARES[1:]:
        shares = shares + amount(c)
    checked = acquirer.where(all_parse).select(
        "file_id", "row_no", total.alias("total"), shares.cast("decimal(18,2)").alias("shares_sum"))
    return (checked.where(F.col("total") != F.col("shares_sum"))
            .withColumn("difference", (F.col("total") - F.col("shares_sum")).cast("decimal(18,2)")))


def chargeback_sale_link(acquirer: DataFrame) -> DataFrame:
    """Each chargeback with its original sale and whether it was represented.

    Sales and representments are first reduced to one row per RRN, so a
    repeated or placeholder RRN never forms all pairs.
    """
    rows = acquirer.select("file_id", "row_no", "acquirer_retrieval_reference_number",
                           "acquirer_submitted_amount", acquirer_type().alias("_type"))
    rrn = F.col("acquirer_retrieval_reference_number")
    keyed = rows.where(rrn.isNotNull())
    first_sale = (keyed.where(F.col("_type") == "Sale").groupBy(rrn.alias("rrn"))
                  .agg(F.min(F.struct("file_id", "row_no", "acquirer_submitted_amount")).alias("_s")))
    represented = (keyed.where(F.col("_type") == "Representment").select(rrn.alias("rrn")).distinct()
                   .withColumn("represented", F.lit(True)))
    chargebacks = keyed.where(F.col("_type") == "Chargeback").select(
        "file_id", "row_no", rrn.alias("rrn"), amount("acquirer_submitted_amount").alias("chargeback_amount"))
    linked = chargebacks.join(first_sale, "rrn", "left").join(represented, "rrn", "left")
    return linked.select(
        "file_id", "row_no", "rrn",
        F.col("_s.file_id").alias("sale_file_id"),
        F.col("_s.row_no").alias("sale_row_no"),
        amount(F.col("_s.acquirer_submitted_amount")).alias("sale_amount"),
        "chargeback_amount",
        F.coalesce(F.col("represented"), F.lit(False)).alias("represented"),
    )


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, trimmed, inner white space runs as one space, lower-cased."""
    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).split()).lower()
    return names.map(one)


def merchant_name_variants(acquirer: DataFrame) -> DataFrame:
    """Spellings of each merchant's name and one canonical form.

    Names are normalised once per distinct (merchant, raw name), so the
    Python step sees each spelling once rather than once per row.
    """
    rows = acquirer.where(F.col("acquirer_merchant_id").isNotNull()).select(
        strip_space("acquirer_merchant_id").alias("merchant_id"),
        F.col("acquirer_merchant_name").alias("raw"))
    spellings = rows.groupBy("merchant_id", "raw").agg(F.count(F.lit(1)).alias("n"))
    spellings = spellings.withColumn("name", normalise_name("raw"))
    per = spellings.groupBy("merchant_id").agg(
        F.sum("n").alias("n_rows"),
        F.count("raw").alias("n_raw_names"),
        F.count_distinct("name").alias("n_names"),
    )
    weights = spellings.where(F.col("name").isNotNull()).groupBy("merchant_id", "name").agg(
        F.sum("n").alias("n"))
    best = Window.partitionBy("merchant_id").orderBy(F.col("n").desc(), F.col("name"))
    canonical = (weights.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
                 .select("merchant_id", F.col("name").alias("canonical_name")))
    return per.join(canonical, "merchant_id", "left").select(
        "merchant_id", "n_rows", "n_raw_names", "n_names", "canonical_name")


def repaired_rrn(column: Column | str) -> tuple[Column, Column]:
    """A retrieval reference number as 12 digits, and what had to be done.

    First rule that applies: NULL 'missing'; 12 zeros 'placeholder'; 12
    digits 'ok'; 1-11 digits 'padded' (left-padded to 12); 1-12 digits and
    '.0' 'decimal_suffix'; text with 'E'/'e' 'exponent_lost'; else 'invalid'.
    The number is NULL unless it is ok, padded or had a suffix.
    """
    r = F.col(column) if isinstance(column, str) else column
    digits = F.regexp_extract(r, r"^([0-9]{1,12})\.0\z", 1)
    status = (F.when(r.isNull(), "missing")
              .when(r == PLACEHOLDER_RRN, "placeholder")
              .when(r.rlike(r"^[0-9]{12}\z"), "ok")
              .when(r.rlike(r"^[0-9]{1,11}\z"), "padded")
              .when(r.rlike(r"^[0-9]{1,12}\.0\z"), "decimal_suffix")
              .when(r.rlike("[Ee]"), "exponent_lost")
              .otherwise("invalid"))
    fixed = (F.when(status == "ok", r)
             .when(status == "padded", F.lpad(r, 12, "0"))
             .when(status == "decimal_suffix", F.lpad(digits, 12, "0")))
    return fixed, status


def normalize_rrn(acquirer: DataFrame) -> DataFrame:
    """Repair RRNs damaged by spreadsheet rendering, or say why not."""
    fixed, status = repaired_rrn("acquirer_retrieval_reference_number")
    return acquirer.select("file_id", "row_no", F.col("acquirer_retrieval_reference_number").alias("rrn_raw"),
                           fixed.alias("rrn"), status.alias("rrn_status"))


def currency_exposure(acquirer: DataFrame) -> DataFrame:
    """Settled against cardholder amounts per pair of currencies and transaction type.

    ``fx_difference`` sums, over rows whose three values parse, the settled amount less the
    cardholder amount at the row's conversion rate, rounded half up to cents row by row.
    Sums over nothing are NULL; equal currencies are shown too.
    """
    rows = distinct_rows(acquirer).where(F.col("acquirer_transaction_status") == SETTLED)
    settled, cardholder = amount("acquirer_settled_amount"), amount("acquirer_cardholder_amount")
    rate = plain_decimal("acquirer_conversion_rate", "decimal(19,12)")
    converted = F.round(cardholder * rate, 2)
    as_double = plain_decimal("acquirer_conversion_rate", "double")
    return rows.groupBy(F.col("acquirer_settled_currency").alias("settled_currency"),
                        F.col("acquirer_cardholder_currency").alias("cardholder_currency"),
                        acquirer_type().alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(settled).cast("decimal(18,2)").alias("settled_amount"),
        F.sum(cardholder).cast("decimal(18,2)").alias("cardholder_amount"),
        F.min(as_double).alias("min_rate"), F.max(as_double).alias("max_rate"),
        F.sum(settled - converted).cast("decimal(18,2)").alias("fx_difference"))


def acquirer_reasons(acquirer: DataFrame) -> DataFrame:
    """Field-by-field validation of settlement rows, reasons in a fixed order."""
    t = F.col("acquirer_transaction_type")
    m = F.col("acquirer_merchant_id")
    checks = [
        ("unknown_type", ~F.coalesce(t.isin(*ACQUIRER_TYPE_LABELS), F.lit(False))),
        ("bad_rrn", ~valid_rrn("acquirer_retrieval_reference_number")),
        ("bad_amount", ~F.coalesce(F.col("acquirer_submitted_amount").rlike(AMOUNT_PATTERN), F.lit(False))),
        ("bad_date", iso_date("acquirer_transaction_date").isNull() | iso_date("acquirer_deposit_date").isNull()),
        ("bad_merchant", m.isNull() | m.rlike(r"^\s|\s$")),
        ("bad_status", ~F.coalesce(F.col("acquirer_transaction_status").isin(*KNOWN_STATUSES), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return acquirer.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
