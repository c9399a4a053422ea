"""The life of card transactions across both feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.functions.parsing import amount, event_time, iso_date, strip_space
from paymatch.operators.gateway_reports import APPROVED
from paymatch.operators.settlement import SETTLED, distinct_rows, repaired_rrn
from paymatch.operators.transforms import clean_acquirer, clean_gateway

#: Transaction types that bring money to the merchant (1) or take it back (-1).
MONEY_SIGNS = {"Sale": 1, "Representment": 1, "Refund": -1, "Chargeback": -1}


def _known(rows: DataFrame) -> DataFrame:
    """Rows that name a merchant and carry a usable reference number."""
    return rows.where((F.col("merchant_id") != "") & F.col("rrn").isNotNull())


def transaction_timeline(gateway: DataFrame, acquirer: DataFrame) -> DataFrame:
    """One row per transaction (merchant and repaired RRN): when it was authorised, declined,
    sold, refunded, reversed, settled, charged back or represented, and the money that remained.

    Both feeds become events of one shape and meet in a single aggregation, so a reference
    number with very many rows is combined before the shuffle.  Gateway events count when
    approved, ``declined_at`` when not; settlement events when settled.  Repeated settlement
    rows count once; a row without a valid date still counts as money.
    """
    g_type, approved = F.col("gateway_transaction_message_type"), F.col("gateway_response_code") == APPROVED
    a_type, settled = F.col("acquirer_transaction_type"), F.col("acquirer_transaction_status") == SETTLED
    sign = F.coalesce(*[F.when(a_type == t, F.lit(s)) for t, s in MONEY_SIGNS.items()])
    events = (
        _known(clean_gateway(gateway).select(
            strip_space("gateway_merchant_id").alias("merchant_id"),
            repaired_rrn("gateway_retrieval_reference_number")[0].alias("rrn"),
            F.when(approved, g_type).alias("event"), event_time().alias("at"),
            F.when((g_type == "Authorization") & ~F.coalesce(approved, F.lit(False)), event_time()).alias("declined_at")))
        .unionByName(_known(clean_acquirer(distinct_rows(acquirer)).select(
            strip_space("acquirer_merchant_id").alias("merchant_id"),
            repaired_rrn("acquirer_retrieval_reference_number")[0].alias("rrn"),
            F.when(settled, a_type).alias("settled_event"), iso_date("acquirer_deposit_date").alias("day"),
            F.when(settled, amount("acquirer_settled_amount") * sign).alias("money"))), allowMissingColumns=True))

    def first(what: str, event: str, value: str) -> Column:
        return F.min(F.when(F.col(what) == event, F.col(value)))

    return events.groupBy("merchant_id", "rrn").agg(
        first("event", "Authorization", "at").alias("authorized_at"),
        F.min("declined_at").alias("declined_at"),
        first("event", "Sale", "at").alias("sold_at"),
        first("event", "Refund", "at").alias("refunded_at"),
        first("event", "Reversal", "at").alias("reversed_at"),
        first("settled_event", "Sale", "day").alias("sale_settled_on"),
        first("settled_event", "Refund", "day").alias("refund_settled_on"),
        first("settled_event", "Chargeback", "day").alias("charged_back_on"),
        first("settled_event", "Representment", "day").alias("represented_on"),
        F.sum("money").cast("decimal(18,2)").alias("net_settled"))
