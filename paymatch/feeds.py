"""Feed layouts, code tables and the ledger layout.

Both feeds arrive as text bound by position, so every column is a nullable
string.  The ledger is one wide row per record key: the 20 gateway columns,
the processing time ``ts``, the surrogate ``record_key`` and the 53 acquirer
columns, in that order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Gateway transaction log columns, in file position order.
GATEWAY_COLUMNS = [
    "gateway_record_type",
    "gateway_record_sequence",
    "gateway_transaction_message_type",
    "gateway_card_number",
    "gateway_transaction_amount",
    "gateway_system_trace_no",
    "gateway_local_time",
    "gateway_local_date",
    "gateway_card_expiry_date",
    "gateway_pos_entry_mode",
    "gateway_retrieval_reference_number",
    "gateway_authorization_code",
    "gateway_response_code",
    "gateway_terminal_id",
    "gateway_merchant_id",
    "gateway_acquirer_id",
    "gateway_dcc_indicator",
    "gateway_dcc_amount",
    "gateway_dcc_currency",
    "gateway_dcc_rate",
]

# Acquirer settlement workbook columns, in sheet column order A..BA.
ACQUIRER_COLUMNS = [
    "acquirer_submitted_date",
    "acquirer_merchant_id",
    "acquirer_merchant_name",
    "acquirer_transaction_type",
    "acquirer_transaction_status",
    "acquirer_card_type",
    "acquirer_card_number",
    "acquirer_submitted_currency",
    "acquirer_submitted_amount",
    "acquirer_retrieval_reference_number",
    "acquirer_reject_code",
    "acquirer_actual_fee_program_indicator",
    "acquirer_interchange_differential_currency",
    "acquirer_interchange_differential",
    "acquirer_fx_gain_loss_currency",
    "acquirer_fx_gain_loss",
    "acquirer_planned_interchange_fee_currency",
    "acquirer_planned_interchange_fee",
    "acquirer_actual_interchange_fee_currency",
    "acquirer_actual_interchange_fee",
    "acquirer_discount_charged_currency",
    "acquirer_discount_charged",
    "acquirer_ach_indicator",
    "acquirer_auth_code",
    "acquirer_pos_entry",
    "acquirer_transaction_date",
    "acquirer_deposit_date",
    "acquirer_batch_amount_currency",
    "acquirer_batch_amount",
    "acquirer_batch_id",
    "acquirer_terminal_id",
    "acquirer_acquirer_reference_number",
    "acquirer_transaction_currency_code",
    "acquirer_conversion_rate",
    "acquirer_mark_up_percentage",
    "acquirer_cardholder_currency",
    "acquirer_cardholder_amount",
    "acquirer_settled_currency",
    "acquirer_settled_amount",
    "acquirer_total_transaction_revenue_currency",
    "acquirer_total_transaction_revenue",
    "acquirer_total_acquirer_revenue_currency",
    "acquirer_total_acquirer_revenue",
    "acquirer_total_planet_revenue_currency",
    "acquirer_total_planet_revenue",
    "acquirer_total_merchant_revenue_currency",
    "acquirer_total_merchant_revenue",
    "acquirer_total_other_participant_revenue_currency",
    "acquirer_total_other_participant_revenue",
    "acquirer_ecom_indicator",
    "acquirer_moto_indicator",
    "acquirer_issuer_country",
    "acquirer_card_cd_type",
]

# The 73 carried values, in ledger order; version ties are broken on these.
SOURCE_COLUMNS = GATEWAY_COLUMNS + ACQUIRER_COLUMNS

LEDGER_COLUMNS = GATEWAY_COLUMNS + ["ts", "record_key"] + ACQUIRER_COLUMNS

# Gateway message type codes and their shared transaction types.
GATEWAY_TYPE_CODES = {
    "01": "Authorization",
    "03": "Sale",
    "04": "Refund",
    "05": "Reversal",
}

# Acquirer transaction type labels and their shared transaction types.
ACQUIRER_TYPE_LABELS = {
    "Sale": "Sale",
    "Credit/Return": "Refund",
    "Sale Chargeback": "Chargeback",
    "Sale Representment": "Representment",
}

# Record types of the gateway file framing records.
CONTROL_RECORD_TYPES = ("H", "T")


def _strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


GATEWAY_SCHEMA = _strings(GATEWAY_COLUMNS)
ACQUIRER_SCHEMA = _strings(ACQUIRER_COLUMNS)
LEDGER_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in GATEWAY_COLUMNS]
    + [
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("record_key", T.StringType(), True),
    ]
    + [T.StructField(n, T.StringType(), True) for n in ACQUIRER_COLUMNS]
)


@dataclass(frozen=True)
class Feed:
    """What the shared matching and merging code needs to know about a feed."""

    name: str
    columns: tuple[str, ...]
    rrn: str
    type_column: str
    type_map: dict

    @property
    def other(self) -> "Feed":
        return ACQUIRER if self.name == "gateway" else GATEWAY


GATEWAY = Feed(
    name="gateway",
    columns=tuple(GATEWAY_COLUMNS),
    rrn="gateway_retrieval_reference_number",
    type_column="gateway_transaction_message_type",
    type_map=GATEWAY_TYPE_CODES,
)

ACQUIRER = Feed(
    name="acquirer",
    columns=tuple(ACQUIRER_COLUMNS),
    rrn="acquirer_retrieval_reference_number",
    type_column="acquirer_transaction_type",
    type_map=ACQUIRER_TYPE_LABELS,
)
