"""Cheap estimates for full-scale gateway logs: distinct cards, quantiles,
heavy terminals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.operators.gateway_reports import sales_with_amounts
from paymatch.operators.transforms import clean_gateway


def approx_distinct_cards_per_merchant(gateway: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct card numbers per merchant.

    HyperLogLog++ with relative standard deviation ``rsd``; sketches merge
    map-side, so a hot merchant costs one small sketch per task.
    """
    clean = clean_gateway(gateway).where(F.col("gateway_merchant_id").isNotNull())
    return clean.groupBy(F.col("gateway_merchant_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("gateway_card_number", rsd).alias("distinct_cards"))


def approx_amount_quantiles(gateway: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile sale amount per merchant.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / ``accuracy``.
    """
    sales = sales_with_amounts(gateway)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per = sales.groupBy(F.col("gateway_merchant_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("n_sales"), q.alias("_q"))
    return per.select("merchant_id", "n_sales",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


#: Tasks whose sketches are merged together before the last merge.
MERGE_GROUPS = 64


def approx_heavy_terminals(gateway: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Terminals carrying at least ``share`` of the clean rows.

    A frequent-items sketch of ``tracked`` items is off by at most 3.5 / ``tracked`` of all
    rows (0.035%): terminals at or above ``share`` always appear, those below it by twice the
    error never do.  Sketches are built before the shuffle and merged in two steps.
    """
    clean = clean_gateway(gateway).select(F.col("gateway_terminal_id").alias("terminal_id"),
                                          F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group"))
    parts = clean.groupBy("_group").agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k_accumulate(terminal_id, {tracked}) filter (where terminal_id is not null)").alias("_sketch"))
    # Grouped by a constant: no rows then give no sketch to merge.
    merged = parts.groupBy(F.lit(0).alias("_all")).agg(
        F.sum("_n").alias("_n"), F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"))
    most = 2 * math.ceil(1 / share)
    found = merged.select("_n", F.explode(F.expr(f"approx_top_k_estimate(_sketch, {most})")).alias("_top"))
    return (found.where(F.col("_top.count") >= (share - 3.5 / tracked) * F.col("_n"))
            .select(F.col("_top.item").alias("terminal_id"), F.col("_top.count").cast("bigint").alias("est_rows")))
